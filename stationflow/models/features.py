"""Feature preprocessing: median imputation, standardisation and one-hot encoding.

A fitted ``Preprocessor`` is a small set of statistics rendered as SQL expressions. It is stored inside each model,
so scoring always uses the same preprocessing as training.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.errors import DataQualityError
from stationflow.operators.rows import literal_rows

LABEL = "label"
VECTOR = "features"
LEVEL = "_level"
SCALE_SCHEMA = "feature string, examples bigint, missing bigint, fill_value double, mean double, std double"
MAX_LEVELS = 500_000
# Approximate medians have a rank error of at most 0.05%.
_MEDIAN_ACCURACY = 2000


@dataclass(frozen=True)
class FeatureStats:
    """Training statistics for one numeric feature. ``mean`` and ``std`` are computed after imputation."""

    feature: str
    examples: int
    missing: int
    fill_value: float
    mean: float
    std: float

    @property
    def standardised(self) -> str:
        """SQL expression for the imputed, centred and scaled feature. Constant features become 0."""
        if not self.std:
            return "0D"
        return f"(coalesce({self.feature}, {self.fill_value!r}D) - ({self.mean!r}D)) / {self.std!r}D"


def fit_feature_stats(df: DataFrame, features: Sequence[str]) -> list[FeatureStats]:
    """Compute statistics for all features in one pass. Unlike MLlib's imputer, this accepts an all-null feature."""
    agg_exprs = [
        f"""struct(count({name}), double(approx_percentile({name}, 0.5, {_MEDIAN_ACCURACY})),
                   avg(double({name})), if(min({name}) = max({name}), 0D, var_pop({name})))"""
        for name in features
    ]
    row_count, *summaries = df.selectExpr("count(*)", *agg_exprs).first()
    return [
        _stats_after_imputation(name, row_count, *summary)
        for name, summary in zip(features, summaries, strict=True)
    ]


def _stats_after_imputation(
    feature: str,
    row_count: int,
    non_null_count: int,
    median: float,
    mean: float,
    variance: float,
) -> FeatureStats:
    """Pool the statistics of observed and imputed values, avoiding a second pass once the median is known."""
    null_count = row_count - non_null_count
    if not variance:
        return FeatureStats(
            feature, row_count, null_count, median or 0.0, median or 0.0, 0.0
        )
    offset = median - mean
    sum_squares = (
        non_null_count * variance + offset**2 * non_null_count * null_count / row_count
    )
    return FeatureStats(
        feature,
        row_count,
        null_count,
        median,
        mean + offset * null_count / row_count,
        math.sqrt(sum_squares / (row_count - 1)),
    )


@dataclass(frozen=True)
class Preprocessor:
    """A model's feature transformations, fitted on its training data.

    Attributes:
        scales: Statistics used to impute and standardise the numeric features.
        mark_missing: Whether to add a missing-value indicator for each numeric feature that had nulls in training.
        category: Column to one-hot encode over ``levels``. Unseen values get no indicator.
        levels: Category values seen in training.
        crossed: Columns that form unscaled interaction terms with each other and with each category indicator.
    """

    scales: Sequence[FeatureStats]
    mark_missing: bool = False
    category: str | None = None
    levels: Sequence[str] = ()
    crossed: Sequence[str] = ()

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Preprocessor:
        """Rebuild a preprocessor from the output of ``dataclasses.asdict``."""
        return cls(
            **{
                **fields,
                "scales": [FeatureStats(**stats) for stats in fields["scales"]],
            }
        )

    @property
    def examples(self) -> int:
        """The number of training rows."""
        return self.scales[0].examples

    @property
    def shared_terms(self) -> dict[str, str]:
        """SQL expressions, keyed by name, for the terms whose coefficients are shared by all rows."""
        nullable_features = [
            stats.feature
            for stats in self.scales
            if stats.missing and self.mark_missing
        ]
        return {
            **{stats.feature: stats.standardised for stats in self.scales},
            **{
                f"{name} is missing": f"double({name} IS NULL)"
                for name in nullable_features
            },
            **{f"{a} * {b}": f"{a} * {b}" for a, b in combinations(self.crossed, 2)},
        }

    @property
    def level_terms(self) -> list[str]:
        """SQL expressions for the terms that have one coefficient per category level."""
        return ["1D", *self.crossed] if self.category else []

    @property
    def inputs(self) -> list[str]:
        """Names of the input columns produced by ``vectors``: shared terms first, then per-level terms."""
        return [
            f"_input_{i}" for i in range(len(self.shared_terms) + len(self.level_terms))
        ]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble the shared terms into the ``features`` vector column used by tree models."""
        return df.withColumn(VECTOR, as_vector(self.shared_terms.values()))

    def vectors(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select ``passthrough_cols``, the level index and the ``inputs``. Rows with unseen levels are dropped."""
        terms = zip(
            self.inputs, [*self.shared_terms.values(), *self.level_terms], strict=True
        )
        if self.category:
            schema = f"{LEVEL} int, {self.category} string"
            levels_df = literal_rows(
                df.sparkSession, list(enumerate(self.levels)), schema
            )
            # Safe to broadcast: the lookup table has at most ``MAX_LEVELS`` rows.
            indexed_df = df.join(F.broadcast(levels_df), self.category)
        else:
            indexed_df = df.withColumn(LEVEL, F.lit(0))
        return indexed_df.selectExpr(
            *passthrough_cols, LEVEL, *[f"{term} AS {name}" for name, term in terms]
        )


def as_vector(terms: Iterable[str]) -> Column:
    """Build an MLlib vector column from SQL expressions."""
    # Import lazily: every Python worker loads this module during training, but none needs MLlib or its dependencies.
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.expr(f"array({', '.join(terms)})"))


def category_levels(df: DataFrame, category: str, limit: int = MAX_LEVELS) -> list[str]:
    """Collect a categorical column's sorted distinct values. Raise if its cardinality exceeds ``limit``."""
    levels = df.select(category).distinct().take(limit + 1)
    if len(levels) > limit:
        raise DataQualityError(
            f"{category} has over {limit} values, and each would need a coefficient"
        )
    return sorted(row[0] for row in levels)
