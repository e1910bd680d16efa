"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  WORDS\n\n",
    "Ünïcödé İstanbul ΣΟΦΟΣ straße ﬁn ①½ ｶﾞｷﾞ é 中文没有空格 😀𠀀",
    "no\xa0break em　wide\x85next\x1cfile \x00 nul ▁mark▁",
    "it's we're I'LL x'r 'v'll'd ''s <s></s><unk> a<|endoftext|> <|endoftext|><|endoftext|>!<|endof",
    "ha" * 3000,
]


def documents(spark, texts):
    """Create a multi-partition DataFrame from the texts, with ``doc_id`` starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(3)


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def split_lowercase_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split the text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
