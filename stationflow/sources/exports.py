"""Share history between workspaces as plain Parquet, with one immutable partition per local date."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from stationflow.errors import DataQualityError
from stationflow.functions.calendar import NEW_YORK, local_date
from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import DAY, HOUR
from stationflow.operators.bundles import station_day
from stationflow.operators.checks import require_columns, require_valid
from stationflow.operators.cleaning import get_latest_poll_times, valid_polls
from stationflow.operators.compare import reconcile_counts
from stationflow.operators.rows import literal_rows
from stationflow.schemas import BRONZE_LINEAGE, POLL_COLUMNS, POLL_KEY, to_ddl
from stationflow.sources.storage import StoragePath
from stationflow.sources.warehouse import Check, TableLayout, Table, Warehouse

STATUS_TABLE = "station_status"
STATION_TABLE = "station_information"
DAY_COLUMN = "nyc_date"
MAX_POLL_AGE = 26 * HOUR
_LOG_SCHEMA = (
    "export_run int, run_at timestamp, had_recent_poll boolean, days array<date>"
)


class DayPartitionedFolder:
    """An append-only directory of immutable ``nyc_date=YYYY-MM-DD`` partitions."""

    def __init__(self, root: StoragePath) -> None:
        self.root = root

    def days(self) -> list[date]:
        """List the partition dates from directory names, without reading any data."""
        split_names = (name.partition("=") for name in self.root.children())
        return [
            date.fromisoformat(value)
            for key, _, value in split_names
            if key == DAY_COLUMN
        ]

    def read(
        self, days: Iterable[date] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the given date partitions, or all of them by default.

        If there are no partitions to read and a file ``schema`` is provided, return an empty DataFrame.
        """
        spark = self.root.spark
        paths = [
            str(self._folder(day)) for day in (self.days() if days is None else days)
        ]
        if not paths and schema is not None:
            return literal_rows(spark, [], f"{schema}, {DAY_COLUMN} date")
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.option("basePath", str(self.root)).parquet(*paths)

    def add(
        self, df: DataFrame, check: Check | None = None, chronological: bool = False
    ) -> list[date]:
        """Write date partitions, which must not already exist, and return their dates.

        Partitions are written to a hidden staging directory, validated, and then moved into place one at a time,
        so a failed job never leaves a partial partition. Set ``chronological`` to skip the shuffle when rows are
        already clustered by date, such as when they were read from date partitions.
        """
        staged = DayPartitionedFolder(self.root / f"_staged-{uuid.uuid4().hex}")
        # Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
        clustered_df = df if chronological else df.hint("rebalance", DAY_COLUMN)
        clustered_df.write.partitionBy(DAY_COLUMN).parquet(str(staged.root))
        staged.root.discard_at_exit()
        days = staged.days()
        if days and check:
            check(staged.read())
        for day in days:
            staged._folder(day).move_to(self._folder(day))
        return days

    def _folder(self, day: date) -> StoragePath:
        return self.root / f"{DAY_COLUMN}={day.isoformat()}"


def with_local_day(polls: DataFrame, timezone: str = NEW_YORK) -> DataFrame:
    """Add the local date column used to partition exported polls."""
    return polls.withColumn(DAY_COLUMN, local_date("fetched_at", timezone))


def to_export_format(silver_df: DataFrame) -> DataFrame:
    """Drop lineage columns and serialize nested columns as JSON strings for portability."""
    df = silver_df.drop(*BRONZE_LINEAGE, "_silver_processed_at")
    return df.withColumns(
        {
            f.name: F.to_json(f.name)
            for f in df.schema
            if not isinstance(f.dataType, AtomicType)
        }
    )


def _require_unique_polls(staged: DataFrame) -> None:
    require_valid(staged, "the status export", POLL_KEY, bundle=station_day())


def _get_contiguous_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    unique_days = set(days)
    start_dates = sorted(day for day in unique_days if day - DAY not in unique_days)
    end_dates = sorted(day for day in unique_days if day + DAY not in unique_days)
    return list(zip(start_dates, end_dates, strict=True))


class SharedExport:
    """A directory of daily status partitions and station history, exported by one workspace and imported by others."""

    def __init__(self, root: StoragePath, timezone: str = NEW_YORK) -> None:
        self.status = DayPartitionedFolder(root / STATUS_TABLE)
        self.stations = Table(root / STATION_TABLE)
        self.log = Table(root / "export_runs")
        self._zone = timezone

    def export_status(
        self, silver_df: DataFrame, now: datetime, strict: bool = False
    ) -> list[date]:
        """Export valid polls for each missing date before the latest poll's date, and return the exported dates.

        If the source is stale, export nothing, or raise if ``strict`` is set. Each completed run is logged.
        """
        latest_poll_times = get_latest_poll_times(silver_df, 1)
        is_fresh = (
            bool(latest_poll_times) and latest_poll_times[0] >= now - MAX_POLL_AGE
        )
        if strict and not is_fresh:
            raise DataQualityError(f"no valid poll since {now - MAX_POLL_AGE}")
        exported_days = []
        if is_fresh:
            polls = with_local_day(
                valid_polls(self._unexported(silver_df, latest_poll_times[0])),
                self._zone,
            )
            exported_days = self.status.add(polls, _require_unique_polls)
        run_number = self.log.read().count() + 1 if self.log.exists() else 1
        self.log.append(
            literal_rows(
                silver_df.sparkSession,
                [(run_number, now, is_fresh, exported_days)],
                _LOG_SCHEMA,
            )
        )
        return exported_days

    def _unexported(
        self, silver_df: DataFrame, latest_poll_time: datetime
    ) -> DataFrame:
        timezone = ZoneInfo(self._zone)
        fetched_at = F.col("fetched_at")

        def start_of_day(day: date) -> datetime:
            return datetime.combine(day, time(), timezone)

        pending_df = silver_df.filter(
            fetched_at < start_of_day(latest_poll_time.astimezone(timezone).date())
        )
        # Exclude contiguous exported dates as timestamp ranges so predicate pushdown can skip them.
        for start, end in _get_contiguous_date_ranges(self.status.days()):
            pending_df = pending_df.filter(
                (fetched_at < start_of_day(start))
                | (fetched_at >= start_of_day(end + DAY))
            )
        return pending_df

    def reconcile_status(self, polls: DataFrame) -> DataFrame:
        """Compare exported row counts with valid poll counts per date, and report each date's export run."""
        exported_df = self.status.read(schema=to_ddl(POLL_COLUMNS))
        counts = reconcile_counts(
            with_local_day(polls, self._zone), exported_df, DAY_COLUMN
        )
        export_runs = self.log.read().select(
            F.explode("days").alias(DAY_COLUMN), "export_run"
        )
        return counts.join(export_runs, DAY_COLUMN, "left").select(
            DAY_COLUMN, "exported_rows", "source_rows", "export_run", "is_match"
        )

    def export_stations(self, silver_info: DataFrame) -> DataFrame:
        """Replace the station history with a single Parquet dataset of evenly sized files, and read it back."""
        row_count = silver_info.count()
        history = to_export_format(silver_info).hint("rebalance")
        return self.stations.replace(
            history, check=lambda df: require_valid(df, STATION_TABLE, rows=row_count)
        )

    def import_into(self, warehouse: Warehouse) -> DataFrame:
        """Import missing status partitions, replace the station history, and return a summary of both tables."""
        status = warehouse.table(STATUS_TABLE)
        stations = warehouse.table(STATION_TABLE)
        status.declare(
            StructType.fromDDL(to_ddl({**POLL_COLUMNS, DAY_COLUMN: "date"})),
            TableLayout(partition_by=[DAY_COLUMN]),
        )
        target = DayPartitionedFolder(status.folder)
        missing_days = sorted(set(self.status.days()) - set(target.days()))
        if missing_days:
            polls = self.status.read(missing_days)
            require_columns(polls, POLL_COLUMNS, "the exported status")
            target.add(polls, chronological=True)
        history = self.stations.read()
        require_columns(
            history,
            (*POLL_KEY, "name", "capacity", "lat", "lon"),
            "the exported station history",
        )
        stations.replace(history)
        return _summarize_imported_table(status, DAY_COLUMN, len(missing_days)).union(
            _summarize_imported_table(stations, "to_date(fetched_at)", None)
        )


def _summarize_imported_table(
    table: Table, date_expr: str, days_imported: int | None
) -> DataFrame:
    return table.read().agg(
        *to_aliased_columns(
            table_name=F.lit(table.name),
            row_count="count(*)",
            newest_day=f"max({date_expr})",
            days_imported=F.lit(days_imported).cast("bigint"),
        )
    )
