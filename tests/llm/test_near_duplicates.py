"""Test that Golay keys find every close pair and that near-duplicate groups match a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    split_lowercase_words,
    generate_random_words,
    reference_components,
)
from tests.support import make_df, collect_tuples
from tickertone.llm import golay, near_duplicates
from tickertone.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickertone.llm.queries import simhash_groups
from tickertone.llm.spreading import HOT_ROWS


def simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return fingerprints, reference_components(fingerprints, edges)


def test_golay_code_is_perfect():
    errors = golay.bit_patterns(golay.WORD_BITS, golay.RADIUS)
    assert sorted(golay.syndromes(errors)) == list(range(2**golay.CHECK_BITS))


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    keys = golay.GolayKeys(distance)
    count = 30_000 if distance < 5 else 2000
    left = rng.integers(-(2**63), 2**63, count)
    right = left ^ np.bitwise_xor.reduce(
        1 << rng.integers(0, 64, (distance, count)), axis=0, initial=0
    )

    def find_matching_rows(queries, indexed):
        (rows, probe_keys, _), (home_rows, home_keys, is_home) = keys(queries), keys(
            indexed
        )
        return rows[
            np.isin(rows << 32 | probe_keys, (home_rows << 32 | home_keys)[is_home])
        ]

    assert (
        len(
            np.union1d(find_matching_rows(left, right), find_matching_rows(right, left))
        )
        == count
    )


def test_report_matches_brute_force(spark, corpus):
    fingerprints, groups = brute_force_groups(
        {row["doc_id"]: row["text"] for row in corpus["documents"]}
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(collect_tuples(simhash_groups(spark, corpus.folder))) == sorted(
        expected
    )


def test_handles_skewed_buckets_exact_duplicates_and_transitive_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_MERGE", 50)
    rng = random.Random(2)
    base_words = generate_random_words(150, 0)
    chain_words = generate_random_words(300, 1)
    texts = ["the same short text"] * 2 * HOT_ROWS
    for word in generate_random_words(120, 2):
        index = rng.randrange(len(base_words))
        texts.append(" ".join([*base_words[:index], word, *base_words[index + 1 :]]))
    texts += [" ".join(chain_words[start : start + 200]) for start in range(25)]
    _, groups = brute_force_groups(dict(enumerate(texts)))
    assert 3 <= len(set(groups.values())) < 100
    assert (
        dict(
            collect_tuples(
                find_near_duplicate_groups(documents(spark, texts)),
                "doc_id",
                "component_id",
            )
        )
        == groups
    )


def test_handles_nulls_duplicates_shared_ids_and_column_collisions(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "b"),
        (5, "A"),
        (5, "b"),
        (3, None),
        (4, " "),
        (6, "c"),
        (None, "d"),
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA | {"component_id": "string", "fingerprint": "string"},
        rows,
    )
    groups = collect_tuples(
        find_near_duplicate_groups(docs).orderBy("doc_id"), "doc_id", "component_id"
    )
    assert groups == [
        *[(None, None)] * 2,
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 1),
        (5, 1),
        (6, 6),
    ]
    deduplicated_df = drop_near_duplicates(docs).orderBy("doc_id")
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (3,),
        (6,),
    ]


def test_handles_string_ids_and_empty_input(spark):
    words = generate_random_words(3000, 3)
    docs = make_df(
        spark,
        {"url": "string", "body": "string"},
        [("b", " ".join(words)), ("a", " ".join(words[10:]))],
    )
    groups = collect_tuples(
        find_near_duplicate_groups(docs, id_column="url", text_column="body")
    )
    assert groups[0][1] != groups[1][1] and groups[0][2] == groups[1][2] == "a"
    assert find_near_duplicate_groups(make_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
