"""Tests that fuzzy line deduplication matches a brute-force comparison of all line pairs."""

import random
from itertools import combinations

import pytest
import regex

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_random_words,
    reference_components,
)
from tests.support import make_df, get_executed_plan, collect_tuples
from tickertone.llm import fuzzy_lines, spreading, storage
from tickertone.llm.fuzzy_lines import (
    WORD_PATTERN,
    LineMatchConfig,
    remove_duplicate_lines,
    find_duplicate_lines,
)
from tickertone.llm.queries import fuzzy_line_dedup
from tickertone.operators.joins import BROADCAST_LIMIT_SETTING
from tickertone.runtime import default_setting


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, config):
    """Return the deduplicated texts and the number of distinct lines removed as near (not exact) duplicates."""
    lines = {
        (doc_id, line_no): tuple(regex.findall(WORD_PATTERN, line.lower()))
        for doc_id, text in sorted(texts.items())
        for line_no, line in enumerate((text or "").split("\n"))
    }
    first_seen = {
        words: position for position, words in reversed(lines.items()) if words
    }
    word_sets = {words: set(words) for words in first_seen}

    def is_similar(a, b, set_a, set_b):
        max_edits = (1 - config.min_similarity) * max(len(a), len(b)) + 1e-9
        # The length difference and the number of words missing from the other line are lower bounds on the edit distance.
        return (
            abs(len(a) - len(b)) <= max_edits
            and len(set_a - set_b) <= max_edits
            and edit_distance(a, b) <= max_edits
        )

    pairs = combinations(word_sets.items(), 2)
    edges = [
        (first_seen[a], first_seen[b])
        for (a, set_a), (b, set_b) in pairs
        if is_similar(a, b, set_a, set_b)
    ]
    roots = reference_components(first_seen.values(), edges)
    retained = {
        position
        for position, words in lines.items()
        if not words or roots[first_seen[words]] == position
    }
    deduplicated = {
        doc_id: text
        and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) in retained
        )
        for doc_id, text in texts.items()
    }
    return deduplicated, len(roots) - len(set(roots.values()))


def generate_similar_lines(seed):
    """Generate texts containing variants of a few base lines: single edits, chained edits and shuffled word order."""
    rng = random.Random(seed)
    word_pool = generate_random_words(2000, seed)
    lines = [generate_random_words(length, seed + length) for length in (5, 12, 20, 30)]
    for _ in range(260):
        words = list(rng.choice(lines[:4] if rng.random() < 0.5 else lines))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [word_pool.pop()]
        lines.append(rng.sample(words, len(words)) if rng.random() < 0.1 else words)
    lines += [[word, "apart"] for word in word_pool[:1500]]
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[start : start + 9]))
        for start in range(0, len(lines), 8)
    ]


def test_report_matches_brute_force_without_python_udfs(spark, corpus, monkeypatch):
    plans, original_write = [], storage._write
    monkeypatch.setattr(
        storage,
        "_write",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_write(df, path),
    )
    report = fuzzy_line_dedup(spark, corpus.folder)
    expected, _ = brute_force_line_dedup(
        {row["doc_id"]: row["text"] for row in corpus["documents"]}, LineMatchConfig()
    )
    assert dict(collect_tuples(report, "doc_id", "text")) == expected
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(report)]),
    )


@pytest.mark.parametrize(
    ("similarity", "seed"), [(0.8, 5), (0.9, 4), (0.65, 3), (0.55, 2)]
)
def test_deduplicates_variant_clusters_in_skewed_buckets(
    spark, monkeypatch, similarity, seed
):
    monkeypatch.setattr(fuzzy_lines, "_PROBE_EVERY", 4)
    monkeypatch.setattr(fuzzy_lines, "TILE_SIDE", 5)
    monkeypatch.setattr(spreading, "HOT_ROWS", 8)
    texts = generate_similar_lines(seed)
    config = LineMatchConfig(min_similarity=similarity)
    expected, n_near_duplicates = brute_force_line_dedup(dict(enumerate(texts)), config)
    assert n_near_duplicates > 40
    assert (
        dict(
            collect_tuples(
                remove_duplicate_lines(documents(spark, texts), config),
                "doc_id",
                "text",
            )
        )
        == expected
    )


def test_compares_long_lines_without_truncation(spark):
    words = generate_random_words(120_000, 7)
    words_to_rotate = generate_random_words(5000, 8)
    texts = [
        words,
        [*words[:50], "inserted", *words[50:-9]],
        words_to_rotate,
        words_to_rotate[2500:] + words_to_rotate[:2500],
    ]
    deduplicated = remove_duplicate_lines(documents(spark, map(" ".join, texts)))
    assert dict(collect_tuples(deduplicated, "doc_id", "removed_lines")) == {
        0: [],
        1: [0],
        2: [],
        3: [],
    }


def test_evenly_spaced_edits_match_only_within_similarity_threshold(spark):
    texts = []
    for size in [*range(3, 27), 50, 100]:
        for edit_type, template in {
            "replaced": "{}x",
            "dropped": "",
            "added": "{0} {0}x",
        }.items():
            for gap in (4, 5):
                words = [f"{edit_type}{size}g{gap}w{i}" for i in range(size)]
                edited = [
                    template.format(word) if i % gap == 2 else word
                    for i, word in enumerate(words)
                ]
                texts += [" ".join(words), " ".join(edited)]
    expected, n_near_duplicates = brute_force_line_dedup(
        dict(enumerate(texts)), LineMatchConfig()
    )
    assert 60 < n_near_duplicates < len(texts) // 2
    assert (
        dict(
            collect_tuples(
                remove_duplicate_lines(documents(spark, texts)), "doc_id", "text"
            )
        )
        == expected
    )


def test_handles_nulls_duplicates_separator_lines_and_column_name_collisions(spark):
    rows = [
        (1, "Sign in!\n\n---\nown words\nsign  IN", "x", "y"),
        *[(2, "SIGN IN.\r\n\n---\nmore", "x", "y")] * 2,
        (3, "sign in", "x", "y"),
        (4, None, "x", "y"),
        (5, "", "x", "y"),
        (None, "sign in", "x", "y"),
    ]
    docs = make_df(
        spark, DOCUMENT_SCHEMA | {"removed_lines": "string", "removed": "string"}, rows
    )
    assert collect_tuples(remove_duplicate_lines(docs).orderBy("doc_id")) == [
        (None, "sign in", "y", []),
        (1, "Sign in!\n\n---\nown words", "y", [4]),
        *[(2, "\n---\nmore", "y", [0])] * 2,
        (3, "", "y", [0]),
        (4, None, "y", []),
        (5, "", "y", []),
    ]
    assert remove_duplicate_lines(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["1000", "0"])
def test_treats_heavily_duplicated_row_as_one_document(spark, broadcast_limit):
    line = " ".join(generate_random_words(300, 9))
    rows = [
        (1, line),
        *[(2, f"{line}\n{line} a\nown words")] * 400,
        (2, "own words\nother words"),
    ]
    with default_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        actual = collect_tuples(
            remove_duplicate_lines(make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3))
        )
    expected = collect_tuples(
        remove_duplicate_lines(make_df(spark, DOCUMENT_SCHEMA, sorted(set(rows))))
    )
    assert len(actual) == len(rows) and set(map(repr, actual)) == set(
        map(repr, expected)
    )
    assert [doc_id for doc_id, text, _ in actual if line in text] == [1]


def count_tiled_members(spark, monkeypatch, texts):
    """Run and verify line deduplication, and return the number of bucket members that reach pairwise comparison."""
    member_counts = []

    def spy_tiled(left, right, *args):
        member_counts.append(right.count())
        return spreading.tiled(left, right, *args)

    monkeypatch.setattr(fuzzy_lines, "tiled", spy_tiled)
    expected, _ = brute_force_line_dedup(dict(enumerate(texts)), LineMatchConfig())
    assert (
        dict(
            collect_tuples(
                remove_duplicate_lines(documents(spark, texts)), "doc_id", "text"
            )
        )
        == expected
    )
    return sum(member_counts)


def test_lines_sharing_a_passage_are_compared_once_not_per_ngram(spark, monkeypatch):
    passage = [f"shared{i}" for i in range(40)]
    texts = [
        " ".join([*(f"own{line}w{i}" for i in range(2 + line % 25)), *passage])
        for line in range(75)
    ]
    assert 0 < count_tiled_members(spark, monkeypatch, texts) <= len(texts)


def test_lines_with_coincidental_short_ngram_overlap_are_not_compared(
    spark, monkeypatch
):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(22)]
    texts = [" ".join(rng.choices(words, k=50 + 2 * line)) for line in range(75)]
    assert count_tiled_members(spark, monkeypatch, texts) == 0


def count_edit_distance_pairs(spark, monkeypatch, texts):
    """Run and verify line deduplication, and return the number of pairs that reach the exact edit distance check."""
    pair_counts = []
    original_join = spreading.HotKeys.join

    def spy_join(hot_keys, df, lookup_df, *args):
        if "other_spelling" in lookup_df.columns:
            pair_counts.append(df.count())
        return original_join(hot_keys, df, lookup_df, *args)

    monkeypatch.setattr(spreading.HotKeys, "join", spy_join)
    expected, _ = brute_force_line_dedup(dict(enumerate(texts)), LineMatchConfig())
    assert (
        dict(
            collect_tuples(
                remove_duplicate_lines(documents(spark, texts)), "doc_id", "text"
            )
        )
        == expected
    )
    return sum(pair_counts)


def test_prunes_dissimilar_repetitive_lines_before_edit_distance(spark, monkeypatch):
    # Synthetic data: every word occurs an even number of times, so all fingerprints are zero.
    lines = [
        ["the"] * 20 + [f"own{line}w{i // 10}" for i in range(30)] for line in range(30)
    ]
    lines.append([*lines[0][:40], *["replaced"] * 10])
    assert (
        0
        < count_edit_distance_pairs(
            spark, monkeypatch, [" ".join(words) for words in lines]
        )
        < 10
    )


def test_stops_comparing_two_groups_once_an_edge_is_verified(spark, keep):
    rows = [
        (0, group, 10 + line, line, 100 * group + line)
        for group in (1, 2, 3)
        for line in range(20)
    ]
    candidates = make_df(
        spark,
        dict.fromkeys(["head", "other_head", "size", "line", "other_line"], "bigint"),
        rows,
    )
    compared_lines = []

    def verify_pairs(pairs):
        compared_lines.extend(
            other_line for (other_line,) in collect_tuples(pairs, "other_line")
        )
        return pairs.where("other_line < 200 OR other_line = 219")

    assert sorted(
        collect_tuples(
            fuzzy_lines._find_cross_group_edges(candidates, verify_pairs, keep)
        )
    ) == [(0, 1), (0, 2)]
    assert sorted(compared_lines) == [100, *range(200, 220), *range(300, 320)]


def capture_stored_tables(spark, monkeypatch, texts):
    """Run and verify line deduplication, and return each stored table's plan and row count, keyed by its columns."""
    tables, original_write = {}, storage._write

    def spy_write(df, path):
        stored = original_write(df, path)
        tables[tuple(df.columns)] = get_executed_plan(df), stored.count()
        return stored

    monkeypatch.setattr(storage, "_write", spy_write)
    expected, _ = brute_force_line_dedup(dict(enumerate(texts)), LineMatchConfig())
    assert (
        dict(
            collect_tuples(
                remove_duplicate_lines(documents(spark, texts)), "doc_id", "text"
            )
        )
        == expected
    )
    return tables


def test_shuffles_ngrams_in_lists_and_merges_buckets_with_identical_lines(
    spark, monkeypatch
):
    words = [f"word{i}" for i in range(300)]
    first = words[:100]
    second = words[100:200]
    third = words[200:]
    lines = [first + second, second + third, third + first]
    tables = capture_stored_tables(
        spark, monkeypatch, [" ".join(line) for line in lines]
    )
    assert regex.findall(
        r"Exchange hashpartitioning\((\w+)", tables["id", "rank"][0]
    ) == ["list"]
    assert 0 < tables["key", "members"][1] <= 3


def test_prunes_lines_with_many_repeated_words_before_edit_distance(spark, monkeypatch):
    # Synthetic data: the lines share two thirds of their words, and all fingerprints are zero.
    lines = [
        ["the"] * 400 + [f"own{line}w{i // 6}" for i in range(200)]
        for line in range(12)
    ]
    assert (
        count_edit_distance_pairs(
            spark, monkeypatch, [" ".join(words) for words in lines]
        )
        == 0
    )


def test_sort_fallback_gives_same_result_when_ngrams_exceed_memory(spark, monkeypatch):
    limits = []
    original_shared_runs = fuzzy_lines._shared_runs

    def spy_shared_runs(*args):
        limits.append(spark.conf.get(fuzzy_lines._LISTS_IN_MEMORY))
        return original_shared_runs(*args)

    monkeypatch.setattr(fuzzy_lines, "_shared_runs", spy_shared_runs)
    monkeypatch.setattr(fuzzy_lines, "_TASK_RUNS", 10)
    texts = generate_similar_lines(6)
    expected, _ = brute_force_line_dedup(dict(enumerate(texts)), LineMatchConfig())
    assert (
        dict(
            collect_tuples(
                remove_duplicate_lines(documents(spark, texts)), "doc_id", "text"
            )
        )
        == expected
    )
    assert limits == ["1"]


def test_reports_duplicates_once_regardless_of_word_separators(spark):
    # Synthetic variants of one line, and two lines that differ from it only in their word boundaries.
    variants = [
        "  ÉTÉ - мир ,  x²\t中文 ",
        "été÷мир×x²\xa0中文",
        "(été)_мир    x²...中文!",
    ]
    non_duplicates = [" ÷ ", "étéмир x² 中文", "été мир x ² 中文"]
    rows = [(1, "été мир x² 中文"), *[(2, "\n".join(variants + non_duplicates))] * 2]
    duplicates = find_duplicate_lines(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert sorted(collect_tuples(duplicates, "doc_id", "line_no")) == [
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_cluster_needs_few_comparisons_even_if_a_much_longer_line_is_more_representative(
    spark, monkeypatch
):
    passage = [f"shared{i}" for i in range(40)]
    lines = [
        passage * 30,
        passage * 31,
        *([f"own{line}", *passage] for line in range(80)),
    ]
    assert (
        0
        < count_edit_distance_pairs(
            spark, monkeypatch, [" ".join(words) for words in lines]
        )
        <= 3 * len(lines)
    )
