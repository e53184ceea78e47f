"""Tests comparing winnowing-based decontamination with brute-force n-gram matching."""

import random
import re

import pytest

from stationflow.llm import decontamination
from stationflow.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_rows_equal,
    build_edge_case_corpus,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("window", "may_broadcast"), [(13, True), (13, False), (4, True), (1, True)]
)
def test_finds_all_benchmark_ngram_occurrences(
    frame, monkeypatch, window, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    rows = build_edge_case_corpus()
    items = [(length, random_text(rng, length)) for length in range(18)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "É"),
        (23, "x y z x"),
        (24, "x " * 20),
        (None, "two words"),
        items[14],
    ]
    items += [(25, items[17][1]), (25, "ONE")]
    for _, item_text in items[1:18]:
        words = item_text.split()
        for excerpt in (words, words[1:], words[:-1]):
            rows.append(
                (
                    100 + len(rows),
                    f"{random_text(rng, rng.randint(0, 3))}({'_-'.join(excerpt).title()}){random_text(rng, 1)}",
                )
            )
        rows.append((100 + len(rows), item_text))
    expected = []
    for row in rows:
        match_mask, matched_ids = brute_force.contamination(row[1], items, window)
        is_contaminated = any(match_mask) and 20 * sum(match_mask) >= len(match_mask)
        expected.append(
            (
                *row,
                len(match_mask),
                sum(match_mask),
                brute_force.runs(match_mask),
                matched_ids,
                is_contaminated,
            )
        )
    assert_rows_equal(
        find_contamination(
            frame(rows, DOCUMENT_SCHEMA), frame(items, ITEM_SCHEMA), window
        ),
        expected,
    )


def test_flags_documents_with_at_least_five_percent_overlap(frame):
    docs = frame(
        [(n_words, "secret" + " w" * (n_words - 1)) for n_words in (20, 21)],
        DOCUMENT_SCHEMA,
    )
    result_df = find_contamination(
        docs, frame([("q1", "Secret")], "item_id string, text string")
    )
    assert_rows_equal(
        result_df.select("doc_id", "item_ids", "contaminated"),
        [(20, ["q1"], True), (21, ["q1"], False)],
    )
    assert_rows_equal(
        find_contamination(docs, frame([], ITEM_SCHEMA)).select(
            "n_hit", "contaminated"
        ),
        [(0, False)] * 2,
    )


def test_winnowing_selects_a_fraction_of_ngrams_without_python_udfs(frame):
    texts_df = frame(
        [(b"k", random_text(random.Random(0), 4000))], "key binary, text string"
    )
    fingerprints_df = decontamination._winnow_fingerprints(texts_df, [13])
    assert 800 < len(fingerprints_df.collect()) < 1200
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
