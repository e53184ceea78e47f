"""Tests comparing byte- and word-level deduplication, the Jaccard join and their helpers with brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_positions,
    build_suffix_array,
)
from stationflow.llm.components import connected_components
from stationflow.llm.counting import assign_blocks
from stationflow.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    similarity_classes,
)
from stationflow.llm.runtime import settle
from stationflow.llm.substring_dedup import remove_repeated_windows
from stationflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_rows_equal,
    replace_random_words,
    build_edge_case_corpus,
    random_text,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 20))
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    symbols = np.array([*text, 0], np.uint16)
    suffixes = sorted(bytes([*text, 0][start:]) for start in range(len(symbols)))
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert build_lcp_array(
        symbols[build_suffix_array(symbols, limit) - 1], limit
    ).tolist() == [0, *expected, 0]


def test_finds_single_repeat_in_multi_megabyte_input():
    data = np.random.default_rng(0).integers(0, 250, 2_200_000, np.uint8)
    data[2_000_000:2_000_030] = data[100:130]
    data[[99, 130]] = 255
    repeat_mask = find_repeated_positions(data, np.array([0, len(data)]), 30)
    assert np.flatnonzero(repeat_mask).tolist() == [100, 2_000_000]


@pytest.mark.parametrize(("length", "crowd"), [(40, 64), (32, 2), (3, 5)])
def test_removes_repeated_bytes_regardless_of_anchor_splitting(frame, length, crowd):
    rows = build_edge_case_corpus()
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = []
    for row, text, repeat_mask in zip(
        rows,
        encoded_texts,
        brute_force.repeated_ngram_mask(encoded_texts, length),
        strict=True,
    ):
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        expected.append(
            (
                *row,
                brute_force.runs(repeat_mask),
                kept_bytes,
                kept_bytes.decode(errors="replace"),
            )
        )
    assert_rows_equal(
        remove_repeated_bytes(frame(rows, DOCUMENT_SCHEMA), length, crowd), expected
    )


def test_finds_repeats_across_chunk_boundaries(frame):
    text = random_text(random.Random(1), 40_000, "abcdefghijklmnopqrstuvwxyz")
    spans = [(2**16 - 1, 2**16 + 399), (2**17 - 399, 2**17 + 70_000)]
    rows = [(0, text), *((1, f"#{text[start:end]}#") for start, end in spans)]
    removed_spans_df = (
        remove_repeated_bytes(frame(rows, DOCUMENT_SCHEMA))
        .where("doc_id = 0")
        .select("removed_spans")
    )
    assert_rows_equal(removed_spans_df, [(spans,)])


def test_matches_require_min_length_and_do_not_cross_document_boundaries(frame):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "abcdefgh"),
        (4, "-12345678-"),
        (5, "+12345678+"),
        (6, "1234567"),
    ]
    deduped_df = remove_repeated_bytes(
        frame(rows, DOCUMENT_SCHEMA).coalesce(1), 8
    ).select("doc_id", "kept_text")
    assert_rows_equal(deduped_df, [*rows[:3], (4, "--"), (5, "++"), rows[5]])


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 1 << 20), (5, 2000), (25, 1 << 20)]
)
def test_removes_repeated_windows_regardless_of_block_size(frame, window, block_bytes):
    rows = build_edge_case_corpus()
    tokenized_texts = [brute_force.words(text) for _, text in rows]
    expected = []
    for row, words, repeat_mask in zip(
        rows,
        tokenized_texts,
        brute_force.repeated_ngram_mask(tokenized_texts, window),
        strict=True,
    ):
        kept_words = [
            word
            for word, is_repeated in zip(words, repeat_mask, strict=True)
            if not is_repeated
        ]
        expected.append(
            (
                *row,
                len(words),
                sum(repeat_mask),
                brute_force.runs(repeat_mask),
                kept_words,
            )
        )
    deduped_df = remove_repeated_windows(
        frame(rows, DOCUMENT_SCHEMA), window, block_bytes
    )
    assert_rows_equal(
        deduped_df.selectExpr(
            "* EXCEPT (kept_text)", r"regexp_extract_all(kept_text, '\\S+', 0)"
        ),
        expected,
    )


def test_preserves_whitespace_outside_removed_spans(frame):
    rows = [(1, " a\n\nx  y z\tb \n"), (2, "c x y\nz"), (3, "\tx y  q ")]
    deduped_df = remove_repeated_windows(frame(rows, DOCUMENT_SCHEMA), 3).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(deduped_df, [(1, " a\n\nb \n"), (2, "c "), rows[2]])


def test_high_frequency_windows_count_as_repeated(frame):
    deduped_df = remove_repeated_windows(
        frame([(1, "a " * 256), (2, "b " * 65_537), (3, "c")], DOCUMENT_SCHEMA), 1
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "n_removed"), [(1, 256), (2, 65_537), (3, 0)]
    )


@pytest.mark.parametrize("hot_id", ["NULL", "7", "id"])
def test_assign_blocks_avoids_skew_when_a_third_of_rows_are_duplicates(spark, hot_id):
    columns = (
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "if(id % 3 = 0, 'hot', string(id)) AS text",
    )
    docs = spark.range(9000).selectExpr(*columns, "map('n', id) AS other")
    assigned_df, n_blocks = assign_blocks(docs, block_bytes=10_000)
    assert_rows_equal(assigned_df.drop("block"), docs.collect())
    block_sizes = assigned_df.toPandas().block.value_counts()
    assert (
        len(block_sizes) == n_blocks > 30
        and block_sizes.max() < 1.5 * block_sizes.mean()
    )


def test_returns_result_for_every_duplicate_row_across_blocks(frame):
    rng = random.Random(2)
    duplicate_text = random_text(rng, 60)
    unique_text = random_text(rng, 60)
    rows = [
        *[(5, duplicate_text)] * 100,
        (3, f"{duplicate_text} more"),
        (1, unique_text),
    ]
    docs = frame(rows, DOCUMENT_SCHEMA)
    deduped_df = remove_repeated_windows(docs, 35, block_bytes=4000).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(deduped_df, [*[(5, "")] * 100, (3, "more"), (1, unique_text)])
    classes_df = similarity_classes(docs, JaccardConfig(block_bytes=4000)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(classes_df, [*[(5, 3)] * 100, (3, 3), (1, 1)])


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (2, "0.4")])
def test_similarity_classes_match_all_pairs_comparison(frame, width, threshold):
    rows = build_edge_case_corpus()
    classes_df = similarity_classes(
        frame(rows, DOCUMENT_SCHEMA), JaccardConfig(width, float(threshold))
    )
    expected = brute_force.similarity_classes(rows, width, threshold)
    assert_rows_equal(
        classes_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_similarity_classes_match_brute_force_when_candidates_span_many_tiles(frame):
    rng = random.Random(4)
    vocabulary = random_text(rng, 16).split()
    base = random_text(rng, 40)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(7, 9))) for _ in range(150)]
    rows = list(
        enumerate(
            [
                *texts,
                *(
                    replace_random_words(rng, base, rng.randint(1, 7))
                    for _ in range(80)
                ),
            ]
        )
    )
    classes_df = similarity_classes(
        frame(rows, DOCUMENT_SCHEMA),
        JaccardConfig(1, 0.75, tile_sets=5, block_bytes=3000),
    )
    expected = brute_force.similarity_classes(rows, 1, "0.75")
    assert len(rows) / 4 < len({row[2] for row in expected}) < len(rows) * 3 / 4
    assert_rows_equal(
        classes_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_drop_near_duplicates_uses_inclusive_threshold_and_keeps_one_row_per_class(
    frame,
):
    rows = [
        (7, "a b c d e f g h i j"),
        (3, "A b c d e f g h i"),
        (1, "a b c d e f g h"),
        (9, ""),
        (8, ""),
        (5, "x"),
    ]
    rows += [(5, "x"), (5, "X"), (None, "x")]
    deduped_df = drop_near_duplicates(
        frame(rows, DOCUMENT_SCHEMA), JaccardConfig(1, 0.9)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 5, 8, 9]


def test_connected_components_handles_long_chain_star_and_random_edges(frame):
    rng = random.Random(1)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(400, i) for i in range(401, 700)]
        + [(800, 800), (2, 1)]
    )
    edges += [(rng.randrange(900, 1000), rng.randrange(900, 1000)) for _ in range(60)]
    actual = connected_components(frame(edges, "a long, b long"), settle).toPandas()
    expected = {
        frozenset(component)
        for component in brute_force.components(1000, edges)
        if len(component) > 1
    }
    assert (
        actual.node.is_unique
        and {frozenset(nodes) for _, nodes in actual.groupby("component").node}
        == expected
    )
