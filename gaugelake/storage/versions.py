"""Table version history, stored as small numbered JSON manifests that list the data folders.

Manifests list folders, never files, so they grow with the number of days, not with data volume.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql.types import StructType

from gaugelake.storage.location import Location

# Folders keyed by ISO date. An unpartitioned table has the single key WHOLE_TABLE.
FoldersByDay = dict[str, list[str]]
WHOLE_TABLE = ""

Days = Iterable[date | str]
Notes = Mapping[str, Any]

# A folder path starts with its write name, which in turn starts with the write's base version.
_WRITE_NAME_PATTERN = re.compile(r"write=(?P<base>\d+)_\w+")


def get_write_names(folders: Iterable[str]) -> set[str]:
    """Return the names of the writes that created ``folders``."""
    return {match[0] for match in map(_WRITE_NAME_PATTERN.match, folders) if match}


class ConcurrentWriteError(RuntimeError):
    """Raised when the table has changed since a write's base version."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a commit.

    ``changed_in`` maps each day to the version number that last changed its rows. ``notes`` holds
    job-defined metadata, committed atomically with the data so that a restarted job can tell which
    input has already been processed.
    """

    number: int
    operation: str
    schema: StructType
    by_day: bool
    added_columns: list[str] = field(default_factory=list)
    folders: FoldersByDay = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folder_names(self, days: Days | None = None) -> list[str]:
        """Return the folders for ``days``, or for the whole table by default."""
        selected_days = (
            self.folders if days is None else sorted({str(day) for day in days})
        )
        return [name for day in selected_days for name in self.folders.get(day, [])]

    def days_changed_since(self, number: int) -> list[str]:
        """Return the days with rows inserted, updated or deleted after version ``number``."""
        return sorted(
            day for day, last_change in self.changed_in.items() if last_change > number
        )

    def new_write(self) -> str:
        """Generate a unique name for a write based on this version."""
        return f"write={self.number}_{uuid.uuid4().hex}"

    def overtaken(self, folders: Iterable[str]) -> set[str]:
        """Return the stale writes among ``folders``.

        A write is stale if this version does not reference it and its base version predates the
        last data change. Stale writes can never be committed, so they are safe to release.
        """
        last_change = max(self.changed_in.values(), default=0)
        unreferenced = get_write_names(folders) - get_write_names(self.folder_names())
        return {
            write
            for write in unreferenced
            if int(_WRITE_NAME_PATTERN.match(write)["base"]) < last_change
        }

    def successor(
        self,
        operation: str,
        added: FoldersByDay,
        dropped: Iterable[str] = (),
        notes: Notes | None = None,
    ) -> Version:
        """Build the next version, removing the ``dropped`` folders and appending ``added``."""
        next_number = self.number + 1
        dropped_folders = set(dropped)
        folders = {
            day: [
                name
                for name in self.folders.get(day, [])
                if name not in dropped_folders
            ]
            + added.get(day, [])
            for day in self.folders | added
        }
        changed_days = [
            day for day, names in folders.items() if names != self.folders.get(day)
        ]
        return replace(
            self,
            number=next_number,
            operation=operation,
            folders={day: names for day, names in folders.items() if names},
            changed_in=self.changed_in | dict.fromkeys(changed_days, next_number),
            notes={**self.notes, **(notes or {})},
        )


class VersionHistory:
    """The commit log of the table at ``location``, and the paths released by version expiry."""

    def __init__(self, location: Location):
        self._versions = location / "versions"
        self._released = location / "released"

    def newest(self) -> int | None:
        """Return the current version number, or None if the table does not exist."""
        return max(_list_file_numbers(self._versions), default=None)

    def retained(self) -> list[int]:
        """Return the unexpired version numbers, oldest first."""
        oldest_retained = max(_list_file_numbers(self._released), default=0)
        return [
            number
            for number in _list_file_numbers(self._versions)
            if number >= oldest_retained
        ]

    def file(self, number: int) -> Location:
        return _numbered_file(self._versions, number)

    def load(self, number: int) -> Version:
        manifest = self.file(number).read_json()
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def add(self, version: Version) -> None:
        """Commit ``version``, failing if another job has committed since its parent version."""
        self.require_none_after(version.number - 1)
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        try:
            self.file(version.number).create_json(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{error} was written by another job") from error

    def require_none_after(self, number: int) -> None:
        """Raise `ConcurrentWriteError` if a version after ``number`` has been committed."""
        latest_number = self.newest()
        if latest_number is not None and latest_number > number:
            raise ConcurrentWriteError(
                f"{self._versions.path} has moved on to {latest_number}"
            )

    def expire_before(self, number: int, released: Iterable[Location]) -> None:
        """Expire the versions before ``number`` and record the paths released for cleanup."""
        _numbered_file(self._released, number).create_json(
            [location.path for location in released]
        )


def _numbered_file(folder: Location, number: int) -> Location:
    return folder / f"{number:010d}.json"


def _list_file_numbers(folder: Location) -> list[int]:
    return [int(name.removesuffix(".json")) for name in folder.names()]
