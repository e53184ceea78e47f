"""Tests for suffix array deduplication of synthetic periodic texts, where a few distinct windows occur very often."""

import random
from collections import Counter

import pyarrow as pa

from stationflow.llm import suffix_dedup


def test_periodic_region_emits_each_distinct_window_once():
    batch = pa.record_batch(
        {"piece": [b"p"], "data": [b"of the " * 500], "copies": [1]}
    )
    (runs,) = suffix_dedup._anchor_runs([batch], length=400, anchor_length=400)
    spans = [
        (run["start"], run["end"], run["anchor"] is None) for run in runs.to_pylist()
    ]
    assert spans == [
        *((start, start + 400, False) for start in range(7)),
        (0, 3500, True),
    ]


def test_spans_per_chunk_merges_overlapping_and_adjacent_spans(frame):
    spans = [
        (b"p", 0, 50),
        (b"p", 1, 21),
        (b"p", 30, 50),
        (b"p", 50, 70),
        (b"p", 71, 91),
    ]
    (row,) = suffix_dedup._spans_per_chunk(
        frame(spans, "piece binary, start int, end int")
    ).collect()
    assert [tuple(span) for span in row.spans] == [(0, 70), (71, 91)]


def test_byte_dedup_matches_brute_force_on_skewed_periodic_texts(frame):
    rng, length = random.Random(3), 32

    def generate_noise():
        return "".join(rng.choices("wxyz", k=rng.randrange(6)))

    def generate_periodic_text():
        return (rng.choice(["a", "ab", "abc", "of the "]) * 90)[
            rng.randrange(3) : rng.randrange(28, 90)
        ]

    texts = [
        generate_noise()
        + generate_periodic_text()
        + generate_noise()
        + generate_periodic_text()
        + generate_noise()
        for _ in range(60)
    ]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )

    def remove_repeats(text):
        removed_indices = {
            i + j
            for i in range(len(text))
            if window_counts[text[i : i + length]] > 1
            for j in range(length)
        }
        return "".join(char for i, char in enumerate(text) if i not in removed_indices)

    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    actual_rows = (
        suffix_dedup.remove_repeated_bytes(docs, length, crowd=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual_rows] == [
        remove_repeats(text) for text in texts
    ]
