"""Tests for text statistics and robust estimators, using brute-force reference results."""

import random
from itertools import combinations

import numpy as np
import pytest

from stationflow.llm import robust
from stationflow.llm.quality import judge_quality, text_statistics
from stationflow.llm.runtime import settle
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_rows_equal,
    build_edge_case_corpus,
    random_text,
)


def test_text_statistics_handle_edge_cases(frame):
    rows = [
        *build_edge_case_corpus(),
        *enumerate(
            ["a\n\n \n \na\na \na\r\nb\nb", "#*$%&|<> [x] a|b", "a a a a", "a b c a b"]
        ),
    ]
    stats_df = text_statistics(frame(rows, DOCUMENT_SCHEMA))
    expected = [(*row, *brute_force.base_statistics(row[1])) for row in rows]
    assert_rows_equal(stats_df.drop("n_letters", "n_capitals"), expected)
    assert_rows_equal(
        text_statistics(frame([(1, "Éa1 漢 B!")], DOCUMENT_SCHEMA)).select(
            "n_letters", "n_capitals"
        ),
        [(4, 2)],
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [robust.chi_square_quantile(0.975, dof) for dof in (1, 2, 7)]
    assert quantiles == pytest.approx([5.0239, 7.3778, 16.0128], abs=1e-4)


def test_estimates_minimize_covariance_determinant_and_tolerate_20_percent_outliers(
    frame,
):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    large = np.vstack(
        [
            rng.multivariate_normal([5, -3], covariance, 4000),
            rng.normal([8, -6], 0.3, (1000, 2)),
        ]
    )
    small = np.vstack([rng.normal(size=(9, 2)), rng.normal(9, 1, (3, 2))])
    groups = {
        "large": large,
        "small": small,
        "clean": large[:4000],
        "equal": np.ones((20, 2)),
        "too small": small[:3],
    }
    points_df = frame(
        [(name, x) for name, xs in groups.items() for x in xs.tolist()],
        "group string, x array<double>",
    )
    estimates = {
        row.group: row
        for row in robust.fit_group_estimates(
            points_df, [1e-3, 1e-3], settle, min_points=10
        ).collect()
    }

    best_subset = min(
        map(np.array, combinations(small, 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    assert estimates["small"].centre == pytest.approx(best_subset.mean(axis=0))
    assert (estimates["large"].n, estimates["large"].centre) == (
        5000,
        pytest.approx([5, -3], abs=0.1),
    )
    whitening = np.reshape(estimates["clean"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.12)
    assert estimates["equal"].centre == [1, 1] and "too small" not in estimates


def test_outliers_are_detected_per_source(frame):
    rng = random.Random(3)

    def make_plain_text():
        return random_text(rng, rng.randint(60, 300))

    def make_tabular_text():
        return make_plain_text().replace(" ", " | ")

    rows = [("plain", make_plain_text(), "en", "books") for _ in range(300)] + [
        ("plain", make_tabular_text(), "en", None) for _ in range(60)
    ]
    rows += [
        ("odd", make_tabular_text(), "en", "books"),
        ("odd", make_plain_text(), "en", None),
        ("odd", make_plain_text().upper(), "en", "books"),
    ]
    rows += [
        ("plain", make_plain_text(), None, "tiny"),
        ("odd", make_tabular_text(), "en", "tiny"),
        rows[0],
    ]
    rows += [
        ("short", text, "en", "books")
        for text in (None, "", random_text(rng, 49), f"{random_text(rng, 30)} " * 2)
    ]
    quality_df = judge_quality(
        frame(rows, "doc_id string, text string, lang string, source string")
    )
    flags_df = quality_df.selectExpr(
        "doc_id", "base_failed", "distance IS NULL", "kept"
    )
    assert_rows_equal(
        flags_df,
        [
            (kind, kind == "short", kind == "short", kind == "plain")
            for kind, *_ in rows
        ],
    )


def test_small_corpus_falls_back_to_fixed_rules(frame):
    rng = random.Random(4)
    half_repeated = f"{random_text(rng, 15)} " * 2 + random_text(rng, 30)
    rows = [
        (1, random_text(rng, 50)),
        (2, half_repeated),
        (3, half_repeated.rpartition(" ")[0]),
        (None, random_text(rng, 20_000)),
    ]
    quality_df = judge_quality(
        frame(
            [(*row, None, None) for row in rows],
            f"{DOCUMENT_SCHEMA}, lang string, source string",
        )
    )
    assert_rows_equal(
        quality_df.select("doc_id", "kept"),
        [(1, True), (2, True), (3, False), (None, True)],
    )
