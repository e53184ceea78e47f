"""Quality filtering: two fixed rules, then robust outlier detection within each language and source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import any_true
from stationflow.llm import robust
from stationflow.llm.arrays import group_sums, group_indices, run_starts
from stationflow.llm.frames import (
    digest,
    text_or_empty,
    with_computed_columns,
    with_lookup,
)
from stationflow.llm.runtime import settle, workspace
from stationflow.llm.words import WORD_PATTERN, Words

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_dup_lines",
    "n_repeat_words",
)

# Features for outlier detection. Log and square-root transforms make their distributions roughly symmetric.
# Each maps to its minimum standard deviation, so that negligible differences cannot produce an outlier.
FEATURES = {
    "ln(1 + n_words)": 0.3,
    "ln((1 + word_chars) / (1 + n_words))": 0.03,
    "sqrt(n_symbols / (1 + word_chars))": 0.025,
    "sqrt((word_chars - n_letters) / (1 + word_chars))": 0.025,
    "sqrt(n_capitals / (1 + n_letters))": 0.025,
    "sqrt(n_dup_lines / (1 + n_words))": 0.025,
    "sqrt(n_repeat_words / (1 + n_words))": 0.075,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    Each group's estimate is based on the ``support`` fraction of its documents. A document farther than
    ``max_distance`` from it is an outlier. The default is well above the usual chi-square cutoff of about 4,
    because the statistics of short but valid texts are heavy-tailed. A group with fewer than ``min_group``
    documents falls back to its parent group's estimate, dropping the last ``group_by`` column at each level
    up to the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    group_by: tuple[str, ...] = ("lang", "source")
    min_group: int = 50
    support: float = 0.75
    max_distance: float = 10.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns in ``STATISTICS``, which are all 0 for null or blank text.

    - ``n_words``: the number of words;
    - ``word_chars``, ``n_letters`` and ``n_capitals``: code points, letters and uppercase letters in those words;
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        ", ".join(f"{name} long" for name in STATISTICS),
        _compute_statistics,
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``text_statistics`` columns and the quality check results:

    - ``base_failed``: the document has too few words or too many repeated words;
    - ``distance``: the Mahalanobis distance of ``FEATURES`` from the minimum covariance determinant estimate for
      the document's group, fitted on all of the group's documents that pass the fixed rules;
    - ``kept``: the document passes the fixed rules and is not an outlier.

    ``distance`` is null if the fixed rules fail (e.g. for null text) or the whole corpus is too small for an
    estimate; ``kept`` then depends only on the fixed rules. A null language or source forms its own group.
    Duplicate rows are all counted and get the same result, regardless of ID. Empty input returns an empty result.
    """
    group_keys = _group_keys(rules.group_by)
    join_key = digest(F.hex(F.xxhash64("doc_id", group_keys[0])), text_or_empty())
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with workspace(docs.sparkSession) as store:
        doc_stats = text_statistics(
            docs.select(join_key.alias("key"), group_keys.alias("groups"), "text")
        )
        doc_stats = store(doc_stats.drop("text").withColumn("base_failed", base_failed))
        feature_vector = F.array(*map(F.expr, FEATURES)).alias("x")
        points = doc_stats.filter(~F.col("base_failed")).select(
            "key", "groups", feature_vector
        )
        points = points.select(
            "key", "x", F.posexplode("groups").alias("width", "group")
        )
        estimates = store(
            robust.fit_group_estimates(
                points, list(FEATURES.values()), store, rules.support, rules.min_group
            )
        )
        distance = F.min_by(
            F.sqrt(robust.squared_distance(len(FEATURES))), "width"
        ).alias("distance")
        distances = (
            points.join(robust.broadcast_if_small(estimates), "group")
            .groupBy("key")
            .agg(distance)
        )
        results = settle(
            doc_stats.drop("groups")
            .dropDuplicates(["key"])
            .join(distances, "key", "left")
        )
    results = results.withColumn(
        "kept", ~any_true(["base_failed", F.col("distance") > rules.max_distance])
    )
    return with_lookup(
        docs,
        join_key,
        results,
        lambda matched: {name: matched[name] for name in results.drop("key").columns},
    )


def _group_keys(columns: Sequence[str]) -> Column:
    """Return an array of a document's group keys, from the most specific group to the whole corpus."""
    values = F.array(*(F.col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    return F.array(
        *(
            F.to_json(F.slice(values, 1, length))
            for length in range(len(columns), -1, -1)
        )
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)

    def count_chars(char_class: str) -> np.ndarray:
        counts_per_word = pc.utf8_length(
            pc.replace_substring_regex(words.vocabulary, f"[^{char_class}]+", "")
        )
        return group_sums(counts_per_word.to_numpy()[words.codes], words.offsets)

    word_chars = group_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
    )
    char_counts = map(count_chars, ("#*$%&|<>", r"\p{L}", r"\p{Lu}"))
    return [
        words.counts,
        word_chars,
        *char_counts,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    row_indices = group_indices(lines.value_lengths().to_numpy())[has_word]
    unique_keys = np.unique(
        row_indices << 32
        | lines.values.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(row_indices, minlength=len(texts)) - np.bincount(
        unique_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    starts, group_ids = words.windows(ngram_size)
    # Group n-grams by text, then refine the groups one word at a time, dropping n-grams that become unique.
    for offset in range(ngram_size):
        keys = group_ids << 32 | words.codes[starts + offset]
        order = np.argsort(keys)
        group_sizes = np.diff(run_starts(keys[order]), append=len(order))
        is_duplicate = np.repeat(group_sizes > 1, group_sizes)
        starts = starts[order][is_duplicate]
        group_ids = group_indices(group_sizes)[is_duplicate]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(ngram_size)] = True
    return group_sums(is_repeated, words.offsets)
