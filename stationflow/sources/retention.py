"""Retention and compaction for live tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import StationflowError
from stationflow.functions.columns import is_true, to_aliased_columns
from stationflow.operators.checks import require_valid
from stationflow.sources.warehouse import Table

REPORT_SCHEMA = """
    table_name string, rows_before bigint, rows_deleted bigint, rows_kept bigint, null_time_rows bigint,
    oldest_kept timestamp
"""


@dataclass(frozen=True)
class RetentionPolicy:
    """A table's timestamp column, retention period (``None`` retains rows indefinitely) and clustering columns."""

    time: str
    keep: timedelta | None
    cluster_by: Sequence[str] = ()


def apply_retention(
    table: Table, policy: RetentionPolicy, now: datetime, dry_run: bool = False
) -> DataFrame:
    """Publish a table version without expired rows and return a single-row retention report.

    Rows with a null timestamp are retained. If ``cluster_by`` is set, retained rows are compacted into evenly sized,
    sorted ranges to enable data skipping. Nothing is written in a dry run, or if no rows have expired and no
    compaction is needed. The new version's row count is validated before it is published. The previous version's
    files are left for storage cleanup (see ``Table.superseded_folders``).
    """
    if (table.folder / "_spark_metadata").exists():
        raise StationflowError(
            f"table {table.name} is fed by a stream, which would lose track of rewritten files"
        )
    current_df = table.read()
    time_col = F.col(policy.time)
    is_expired = (
        F.lit(False) if policy.keep is None else is_true(time_col < now - policy.keep)
    )
    rows_before, rows_deleted = current_df.agg(
        F.count("*"), F.count_if(is_expired)
    ).first()
    retained_df = current_df.filter(~is_expired)
    sort_cols = list(policy.cluster_by)
    needs_compaction = sort_cols and (
        list(table.layout.sorted_by) != sort_cols or table.has_appended_batches()
    )
    if (rows_deleted or needs_compaction) and not dry_run:
        retained_df = table.replace(
            retained_df,
            replace(table.layout, sorted_by=sort_cols),
            lambda written_df: require_valid(
                written_df, table.name, rows=rows_before - rows_deleted
            ),
        )
    return retained_df.agg(
        *to_aliased_columns(
            table_name=F.lit(table.name),
            rows_before=F.lit(rows_before).cast("bigint"),
            rows_deleted=F.lit(rows_deleted).cast("bigint"),
            rows_kept="count(*)",
            null_time_rows=F.count_if(time_col.isNull()),
            oldest_kept=F.min(time_col),
        )
    )
