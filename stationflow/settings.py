"""Job configuration: output locations, reference times and processing rules."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from stationflow.functions.calendar import NEW_YORK
from stationflow.functions.instants import DAY, MICROSECOND, WEEK, Period, utc
from stationflow.models.boosting import BoostingConfig
from stationflow.models.store import CHALLENGER, CHAMPION
from stationflow.operators.cohort import CohortConfig
from stationflow.operators.costs import Budget
from stationflow.operators.grid import GridRules
from stationflow.operators.health import HealthThresholds
from stationflow.operators.onset import OnsetRules
from stationflow.operators.splits import FoldRules, SplitRules
from stationflow.operators.standard import SILVER_STATUS_MAP, ColumnMap

MODES = DEVELOPMENT, PRODUCTION = "development", "production"
ALIASES = (CHAMPION, CHALLENGER)
# Minimum station count for a valid status file: one sample zone in development, a city-wide feed in production.
_MIN_STATIONS_BY_MODE = {DEVELOPMENT: 5, PRODUCTION: 1000}


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs. No job reads the system clock, so runs with the same settings are reproducible.

    In development, the time settings default to match the sample data. Production never uses those defaults:
    ``now`` defaults to the time the settings are created, and the other times are derived from ``now``.

    Attributes:
        warehouse: Folder for tables, models and streaming checkpoints. If unset, jobs write to scratch
            space that lasts for the lifetime of the application.
        mode: Warehouse subfolder, which isolates development from production.
        export_folder: Folder for sharing historical data between workspaces; inside the warehouse by default.
        archive_folder: Folder of raw JSON files to read instead of the ``archive_files`` table.
        dry_run: Compute results without modifying the warehouse or the export folder.
        strict: Fail on violations that are otherwise only reported.
        reuse: Read tables published by earlier jobs instead of recomputing them from the inputs.
        overwrite: Allow the saved weather cell lookup to be overwritten.
        build_id: ID of the immutable build that the forecast and subway context jobs publish.
        base_build_id: ID of the forecast archive build to extend.
        zone: The network's local time zone.
        now: Logical execution time of the job.
        study: Time range covered by the subway and context tables.
        forecast_archive_start: Earliest model run to include in the forecast archive.
        validation_cutoff: Start of the onset models' holdout period.
        risk_as_of: As-of time for the risk map, or ``None`` for the latest batch.
        monitor_since: Evaluate only predictions made at or after this time.
        grid_start: Inclusive lower bound on the grid times to build.
        grid_end: Inclusive upper bound on the grid times to build.
        build_run: Run number recorded on the rows written by an incremental grid build.
        score_at: Score the onset models as of this past time instead of the latest poll.
        model_alias: Alias of the onset models to score with: champion or challenger.
        promote: Allow the model review to promote a challenger that outperforms its champion.
        own_predictions: Monitor the predictions in the warehouse instead of the ``prediction_log`` input.
        stations_as_of: As-of time for the station locations mapped to forecast sites and subway stops.
        min_payload_stations: Minimum station count for a valid status file. Defaults to 1000 in
            production and 5 in development, where feeds are polled per zone.
        files_per_batch: Number of files per micro-batch when processing a stream's backlog.
        status_columns: Mapping from standard status columns to silver columns, where the names differ.
    """

    warehouse: str | None = None
    mode: str = "development"
    export_folder: str | None = None
    archive_folder: str | None = None
    dry_run: bool = False
    strict: bool = False
    reuse: bool = False
    overwrite: bool = False
    promote: bool = False
    own_predictions: bool = False
    model_alias: str = CHAMPION
    build_run: int = 1
    build_id: str = "v1"
    base_build_id: str = "v1"

    zone: str = NEW_YORK
    now: datetime = utc("2025-11-07")
    study: Period = Period(utc("2025-09-22T04:00"), utc("2025-11-06T05:00"))
    forecast_archive_start: datetime = utc("2025-09-22")
    validation_cutoff: datetime = utc("2025-10-31")
    risk_as_of: datetime | None = datetime(
        2025, 11, 6, 16, 30, tzinfo=ZoneInfo(NEW_YORK)
    )
    monitor_since: datetime | None = None
    grid_start: datetime | None = None
    grid_end: datetime | None = None
    score_at: datetime | None = None
    stations_as_of: datetime | None = None
    min_payload_stations: int | None = None
    files_per_batch: int | None = None
    status_columns: ColumnMap = field(default_factory=lambda: SILVER_STATUS_MAP)

    onset: OnsetRules = OnsetRules()
    grid: GridRules = GridRules()
    cohort: CohortConfig = CohortConfig()
    split: SplitRules = SplitRules()
    folds: FoldRules = FoldRules()
    boosting: BoostingConfig = BoostingConfig()
    health: HealthThresholds = HealthThresholds()
    budget: Budget = Budget()

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        if self.model_alias not in ALIASES:
            raise ValueError(
                f"model_alias must be one of {', '.join(ALIASES)}, not {self.model_alias!r}"
            )
        if self.mode == PRODUCTION:
            self._replace_sample_times()

    def _replace_sample_times(self) -> None:
        # Compare by identity so that a caller-supplied time is kept even if it equals the default.
        now = datetime.now(UTC) if self.now is Settings.now else self.now
        midnight = now.astimezone(UTC).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        defaults = {
            "now": now,
            "study": Period(midnight - 45 * DAY, midnight),
            "forecast_archive_start": midnight - 45 * DAY,
            "validation_cutoff": midnight - WEEK,
            "risk_as_of": None,
        }
        for name, value in defaults.items():
            if getattr(self, name) is getattr(Settings, name):
                object.__setattr__(self, name, value)

    @property
    def station_floor(self) -> int:
        """The minimum station count per status file: ``min_payload_stations`` if set, else the mode's default."""
        return (
            _MIN_STATIONS_BY_MODE[self.mode]
            if self.min_payload_stations is None
            else self.min_payload_stations
        )

    @property
    def warehouse_root(self) -> str | None:
        """The warehouse root folder for the current mode."""
        return self.warehouse and f"{self.warehouse}/{self.mode}"

    @property
    def today(self) -> date:
        """The UTC date of ``now``, or the previous date if ``now`` is exactly midnight."""
        return (self.now - MICROSECOND).date()


DEFAULTS = Settings()
