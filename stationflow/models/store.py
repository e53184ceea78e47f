"""Versioned model storage in the warehouse, with lookup by role."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel

from stationflow.errors import NotFoundError
from stationflow.models.calibration import Calibration
from stationflow.models.features import Preprocessor
from stationflow.models.learners import LogisticModel, Model, TreeModel
from stationflow.sources.storage import StoragePath
from stationflow.sources.versions import VersionRecord, VersionLog
from stationflow.sources.warehouse import Warehouse

CHAMPION = "champion"
CHALLENGER = "challenger"
CANDIDATE = "candidate"


@dataclass(frozen=True)
class StoredModel:
    """A loaded model with its version name and optional decision threshold."""

    model: Model
    version: str
    threshold: float | None


class ModelStore:
    """A model registry. Scoring uses the latest champion; a challenger replaces it only when promoted."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._root = warehouse.root / "models"

    def save(
        self, name: str, model: Model, role: str, threshold: float | None = None
    ) -> None:
        """Save a model and its preprocessor as a new version."""
        version_log = VersionLog(self._root / name)
        folder = version_log.new_folder()
        _write_model(model, folder)
        version_log.publish(folder, role=role, threshold=threshold)

    def has(self, name: str, role: str = CHAMPION) -> bool:
        """Return whether a version of the model currently has the given role."""
        return self._holder(name, role) is not None

    def load(self, name: str, role: str = CHAMPION) -> StoredModel | None:
        """Load the latest version with the given role, or return ``None``."""
        record = self._holder(name, role)
        if record is None:
            return None
        model = _read_model(VersionLog(self._root / name).folder(record))
        return StoredModel(model, f"{name}-v{record['version']}", record["threshold"])

    def promote(self, name: str) -> None:
        """Promote the challenger to champion, leaving the model without a challenger."""
        record = self._holder(name, CHALLENGER)
        if record is None:
            raise NotFoundError(f"model {name} has no challenger")
        version_log = VersionLog(self._root / name)
        version_log.publish(
            version_log.folder(record), role=CHAMPION, threshold=record["threshold"]
        )

    def _holder(self, name: str, role: str) -> VersionRecord | None:
        """Return the latest record for the role, or ``None`` if there is none or its model has since changed role."""
        reassigned_folders = set()
        for record in VersionLog(self._root / name).history():
            if record["role"] == role:
                return None if record["folder"] in reassigned_folders else record
            reassigned_folders.add(record["folder"])
        return None


def _write_model(model: Model, folder: StoragePath) -> None:
    (folder / "preparation.json").write_json(asdict(model.preparation))
    if isinstance(model, TreeModel):
        model.trees.save(str(folder / "trees"))
        (folder / "calibration.json").write_json(asdict(model.calibration))
    else:
        weights = {
            "intercept": model.intercept,
            "coefficients": model.coefficients,
            "c": model.c,
        }
        (folder / "weights.json").write_json(weights)


def _read_model(folder: StoragePath) -> Model:
    preprocessor = Preprocessor.from_dict((folder / "preparation.json").read_json())
    if (folder / "trees").exists():
        calibration_path = folder / "calibration.json"
        calibration = (
            Calibration(**calibration_path.read_json())
            if calibration_path.exists()
            else Calibration()
        )
        return TreeModel(
            preprocessor, GBTRegressionModel.load(str(folder / "trees")), calibration
        )
    return LogisticModel(preprocessor, **(folder / "weights.json").read_json())
