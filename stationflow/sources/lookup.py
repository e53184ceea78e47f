"""Store the station-to-cell lookup (CSV) and the active cell list (JSON) read by forecast downloaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import AlreadyExistsError, DataQualityError
from stationflow.operators.weather_joins import cell_representatives, lookup_additions
from stationflow.session import materialize
from stationflow.sources.warehouse import TableLayout, Warehouse

# More new locations than this in one update suggest a broken feed rather than network growth.
MAX_NEW_PLACES = 500


class LookupFiles:
    """A warehouse's weather cell lookup and cell list.

    The cell list is written first, so the lookup never references a missing cell.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.lookup = warehouse.table("weather_cell_lookup")
        self.cells = warehouse.table("weather_cells_in_use")

    def write(self, lookup: DataFrame, overwrite: bool = False) -> None:
        """Write a lookup and its cells. Raise if a lookup already exists, unless ``overwrite`` is set."""
        if self.lookup.exists() and not overwrite:
            raise AlreadyExistsError(
                "a weather cell lookup is saved already; extend it, or ask to overwrite it"
            )
        lookup = materialize(lookup)
        self._save(lookup, cell_representatives(lookup))

    def extend(
        self,
        locations: DataFrame,
        cells: DataFrame,
        strict: bool = False,
        max_new: int = MAX_NEW_PLACES,
    ) -> DataFrame:
        """Add new locations and cells, preserving existing entries, and return the lookup with additions flagged.

        If there are more than ``max_new`` additions, set ``over_limit``, or raise if ``strict`` is set.
        Nothing is written when there are no additions.
        """
        existing_lookup = self.lookup.read()
        existing_cells = self.cells.read()
        additions = materialize(lookup_additions(existing_lookup, locations, cells))
        added_count = additions.count()
        if strict and added_count > max_new:
            raise DataQualityError(
                f"{added_count} new station locations exceed the limit of {max_new}"
            )
        if added_count:
            new_cells = cell_representatives(additions).join(
                existing_cells, "location_id", "left_anti"
            )
            self._save(
                existing_lookup.unionByName(additions.drop("is_new_cell")),
                existing_cells.unionByName(new_cells),
            )
        existing_entries = existing_lookup.withColumns(
            {"is_new": F.lit(False), "is_new_cell": F.lit(False)}
        )
        new_entries = additions.withColumn("is_new", F.lit(True))
        return existing_entries.unionByName(new_entries).withColumn(
            "over_limit", F.lit(added_count > max_new)
        )

    def _save(self, lookup: DataFrame, cells: DataFrame) -> None:
        self.cells.replace(cells, TableLayout(file_format="json"))
        self.lookup.replace(lookup, TableLayout(file_format="csv"))
