"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the
smallest determinant. It is approximated by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): keep
the points nearest to the current estimate and refit. Each step covers all groups in one pass, using partial
aggregation to sum moments in narrow distance bins ("shells"), so a group's rows are never sorted or collected
in one task. Shells are accumulated from the centre outward, and the last one, 1% wide, gets a partial weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stationflow.llm.runtime import Store
from stationflow.session import ship_package

ESTIMATE_SCHEMA = (
    "n long, log_det double, centre array<double>, whitening array<double>"
)

_SHELLS_PER_E_FOLD = 50
_MAX_BROADCAST_ESTIMATES = 50_000


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of array ``x`` from the estimate in ``centre`` and ``whitening``."""
    whitened_terms = (
        " + ".join(
            f"whitening[{i * n_features + j}] * (x[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms))


def broadcast_if_small(estimates: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized estimates are small, else a sort-merge join so AQE can split skewed groups."""
    return estimates.hint(
        "broadcast" if estimates.count() <= _MAX_BROADCAST_ESTIMATES else "merge"
    )


def fit_group_estimates(
    points: DataFrame,
    min_stddevs: Sequence[float],
    store: Store,
    support_fraction: float = 0.75,
    min_points: int = 1,
    max_steps: int = 30,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit one ``ESTIMATE_SCHEMA`` row for each string ``group`` with at least ``min_points`` finite vectors ``x``.

    The squares of ``min_stddevs`` are added to the covariance diagonal as regularization, since a feature may
    be constant across most points. Each group is initialized twice: from its sample moments and from its
    medians. A run converges when a step reduces the log-determinant by less than ``tolerance``, and the
    estimate with the lower log-determinant is returned.
    """
    ship_package(points.sparkSession)
    n_features = len(min_stddevs)
    estimate_type = to_arrow_type(StructType.fromDDL(ESTIMATE_SCHEMA))
    # For normally distributed data, the nearest points underestimate the full covariance by this factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )

    def refit_estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shells = (
                shells.values.flatten().to_numpy().reshape(len(shells), -1)
                for shells in batch["shells"]
            )
            fractions = np.where(batch["is_plain"], 1.0, support_fraction)
            rows = [
                _estimate_from_shells(
                    *args, np.asarray(min_stddevs), consistency_factor
                )
                for args in zip(shells, fractions, strict=True)
            ]
            yield batch.select(["group", "start", "before"]).append_column(
                "estimate", pa.array(rows, estimate_type)
            )

    def run_c_step(active: DataFrame) -> DataFrame:
        shell = F.floor(
            F.log1p(squared_distance(n_features)) * _SHELLS_PER_E_FOLD
        ).alias("shell")
        products = (
            f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(range(n_features), 2)
        )
        sums = ", ".join(
            f"sum({term})"
            for term in ("1D", *(f"x[{i}]" for i in range(n_features)), *products)
        )
        keys = ["group", "start", "before", "is_plain"]
        shells = (
            points.join(broadcast_if_small(active), "group")
            .groupBy(*keys, shell)
            .agg(F.expr(f"array({sums}) AS sums"))
        )
        shells = shells.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct("shell", "sums"))).sums.alias("shells")
        )
        schema = f"group string, start string, before double, estimate struct<{ESTIMATE_SCHEMA}>"
        return store(shells.mapInArrow(refit_estimates, schema))

    active, history = store(_initial_estimates(points, min_stddevs, min_points)), []
    while not history or (len(history) < max_steps and not active.isEmpty()):
        history.append(run_c_step(active))
        unconverged = history[-1].where(
            F.col("estimate.log_det") < F.col("before") - tolerance
        )
        active = unconverged.select("group", "start", "estimate.*").withColumnRenamed(
            "log_det", "before"
        )
        active = active.withColumn("is_plain", F.lit(False))
    all_estimates = reduce(DataFrame.unionByName, history)
    return (
        all_estimates.groupBy("group")
        .agg(F.min("estimate").alias("estimate"))
        .select("group", "estimate.*")
    )


def _initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Build two initial estimates per group from its medians and quartiles. One uses all points in its first step."""
    n_features = len(min_stddevs)
    # Initial estimates can be approximate, and low accuracy keeps the many sketches merged for a large group small.
    quartiles = [
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 50).alias(f"q{i}")
        for i in range(n_features)
    ]
    groups = (
        points.groupBy("group")
        .agg(F.count("*").alias("n"), *quartiles)
        .where(F.col("n") >= min_points)
    )
    scales = [
        F.hypot(F.expr(f"(q{i}[2] - q{i}[0]) / 1.349"), F.lit(min_stddev))
        for i, min_stddev in enumerate(min_stddevs)
    ]
    diagonal = (
        1 / scales[i] if i == j else F.lit(0.0)
        for i in range(n_features)
        for j in range(n_features)
    )
    return groups.select(
        "group",
        F.expr(
            "inline(array(struct('medians', false), struct('moments', true))) AS (start, is_plain)"
        ),
        F.lit(math.inf).alias("before"),
        F.array(*(F.col(f"q{i}")[1] for i in range(n_features))).alias("centre"),
        F.array(*diagonal).alias("whitening"),
    )


def _estimate_from_shells(
    shells: np.ndarray,
    support_fraction: float,
    min_stddevs: np.ndarray,
    consistency_factor: float,
) -> dict:
    """Fit an estimate to the nearest ``support_fraction`` of points. Each shell holds a count, sums and sums of products."""
    n_features = len(min_stddevs)
    counts = shells[:, 0]
    n_support = math.ceil(support_fraction * counts.sum())
    moments = (
        np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
        @ shells
        / n_support
    )
    centre = moments[1 : n_features + 1]
    products = np.zeros((n_features, n_features))
    products[np.triu_indices(n_features)] = products.T[np.triu_indices(n_features)] = (
        moments[n_features + 1 :]
    )
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * (products - np.outer(centre, centre))
        + np.diag(min_stddevs**2)
    )
    return {
        "n": int(counts.sum()),
        "log_det": 2 * np.log(np.diag(cholesky_factor)).sum(),
        "centre": centre,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
    }


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    if value <= 0:
        return 0.0
    orders = (dof / 2 + k for k in range(int(value) + 100))
    return math.fsum(
        math.exp(order * math.log(value / 2) - value / 2 - math.lgamma(order + 1))
        for order in orders
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
