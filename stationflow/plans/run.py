"""Execution context for a job run: input tables, warehouse access, publishing and violation reporting."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationflow.models.store import CHAMPION, ModelStore, StoredModel
from stationflow.operators.checks import require_empty
from stationflow.session import (
    COMPACT_TABLE_CONF,
    PREFERRED_CONF,
    map_concurrently,
    materialize,
    configure_session,
    create_scratch_folder,
    scale_shuffle_partitions,
)
from stationflow.settings import Settings
from stationflow.sources.archive import build_file_stream_reader, read_archive
from stationflow.sources.exports import SharedExport
from stationflow.sources.storage import StoragePath
from stationflow.sources.tables import read_table, stream_table
from stationflow.sources.warehouse import (
    DEFAULT_LAYOUT,
    Check,
    TableLayout,
    Table,
    Warehouse,
)


class RunContext:
    """The Spark session, settings, inputs and storage for a single job run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = configure_session(spark, PREFERRED_CONF | COMPACT_TABLE_CONF)
        self.data_dir = data_dir
        self.settings = settings
        self._inputs: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table. Its files are listed once, so all steps of a run see the same rows."""
        if name not in self._inputs:
            raw_folder = self._raw_folder(name)
            self._inputs[name] = (
                read_archive(self.spark, raw_folder)
                if raw_folder
                else read_table(self.spark, self.data_dir, name)
            )
            scale_shuffle_partitions(
                self.spark,
                StoragePath(self.spark, f"{self.data_dir}/{name}.parquet").size(),
            )
        return self._inputs[name]

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        if raw_folder := self._raw_folder(name):
            return read_archive(
                self.spark,
                raw_folder,
                build_file_stream_reader(self.spark, self.settings.files_per_batch),
            )
        return stream_table(
            self.spark, self.data_dir, name, self.settings.files_per_batch
        )

    def _raw_folder(self, table_name: str) -> str | None:
        return self.settings.archive_folder if table_name == "archive_files" else None

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse for this mode. Uses scratch space in a dry run or if no warehouse is configured."""
        root = None if self.settings.dry_run else self.settings.warehouse_root
        return Warehouse(self.spark, root or str(create_scratch_folder(self.spark)))

    @property
    def _earlier_results(self) -> Warehouse:
        root = self.settings.warehouse_root
        return Warehouse(self.spark, root) if root else self.warehouse

    @property
    def models(self) -> ModelStore:
        """The model store that this run writes to."""
        return ModelStore(self.warehouse)

    def models_by_alias(
        self,
        names: Mapping[str, str],
        train_fn: Callable[[], object],
        alias: str = CHAMPION,
    ) -> dict[str, StoredModel]:
        """Load the models stored under ``alias``, keyed by outcome. If none exist, call ``train_fn`` first."""
        store = ModelStore(self._earlier_results)
        if not any(store.has(name, alias) for name in names.values()):
            train_fn()
            store = self.models
        return {
            outcome: store.load(name, alias)
            for outcome, name in names.items()
            if store.has(name, alias)
        }

    @property
    def export(self) -> SharedExport:
        """The export location used to share historical data."""
        folder = None if self.settings.dry_run else self.settings.export_folder
        root = (
            StoragePath(self.spark, folder)
            if folder
            else self.warehouse.root / "export"
        )
        return SharedExport(root, self.settings.zone)

    def published(self, name: str) -> Table:
        """Resolve a table for reading. A dry run prefers its scratch output and falls back to the real warehouse."""
        output_table = self.warehouse.table(name)
        return (
            output_table if output_table.exists() else self._earlier_results.table(name)
        )

    def stored(self, name: str) -> DataFrame:
        """Read the table resolved by ``published``."""
        table = self.published(name)
        scale_shuffle_partitions(self.spark, table.folder.size())
        return table.read()

    def with_settings(self, **overrides: object) -> RunContext:
        """Return a copy of this context with overridden settings, sharing the same inputs and warehouse."""
        new_run = copy(self)
        new_run.warehouse, new_run.settings = self.warehouse, replace(
            self.settings, **overrides
        )
        return new_run

    def can_reuse(self, *names: str) -> bool:
        """Return whether reuse is enabled and all the named tables are published."""
        return self.settings.reuse and all(
            self.published(name).exists() for name in names
        )

    def stored_or(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the published table if it can be reused; otherwise build it with ``compute_fn``."""
        return self.stored(name) if self.can_reuse(name) else compute_fn()

    def publish(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        check: Check | None = None,
        chronological: bool = False,
    ) -> DataFrame:
        """Validate ``df`` with ``check``, overwrite the table and return its rows. A dry run skips the write."""
        if self.settings.dry_run:
            if check:
                check(df)
            return df
        return self.warehouse.table(name).replace(df, layout, check, chronological)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several independent tables concurrently."""
        targets = [self.warehouse.table(name) for name in tables]
        return map_concurrently(
            self.spark, lambda target: target.replace(tables[target.name]), targets
        )

    def materialize_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently."""
        return map_concurrently(self.spark, materialize, dfs)

    def enforce(self, violations: DataFrame, error_message: str) -> DataFrame:
        """Return ``violations``. In strict mode, raise an error if there are any."""
        if self.settings.strict:
            require_empty(violations, error_message)
        return violations

    def report(self, name: str, violations: DataFrame, error_message: str) -> DataFrame:
        """Publish ``violations`` as a table before calling ``enforce``, so that a failed run can be debugged."""
        return self.enforce(self.publish(name, violations), error_message)
