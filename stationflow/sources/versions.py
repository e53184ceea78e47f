"""Versioned publishing: write output to a new directory, then commit a numbered record that points to it."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from typing import Any

from stationflow.sources.storage import StoragePath

log = logging.getLogger(__name__)

VersionRecord = dict[str, Any]


class VersionLog:
    """A log of the published versions of a table or model.

    Readers use the latest record, so a job that fails midway leaves the previous version active.
    Nothing is ever overwritten. Concurrent writers are not supported.
    """

    def __init__(self, root: StoragePath) -> None:
        self.home = root
        self._records = root / "versions"

    def new_folder(self) -> StoragePath:
        """Return a unique directory path for the next version's files."""
        return self.home / f"data-{uuid.uuid4().hex[:16]}"

    def publish(self, folder: StoragePath, **details: Any) -> None:
        """Commit a fully written directory as the latest version."""
        latest_record = next(self.history(), {"version": 0})
        record = {
            **details,
            "version": latest_record["version"] + 1,
            "folder": folder.name,
        }
        (self._records / f"{record['version']:08d}.json").write_json(record)
        log.info("published version %d of %s", record["version"], self.home)

    def history(self) -> Iterator[VersionRecord]:
        """Iterate over the version records, newest first."""
        return (
            (self._records / name).read_json()
            for name in reversed(self._records.children())
        )

    def folder(self, record: VersionRecord) -> StoragePath:
        """Return a version's data directory."""
        return self.home / record["folder"]

    def folders(self) -> list[StoragePath]:
        """List all data directories, both published and orphaned."""
        return [
            self.home / name
            for name in self.home.children()
            if name != self._records.name
        ]
