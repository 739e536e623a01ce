"""Versioned manifests listing the Parquet directories and files that make up a stored table."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from skyhex.sources.files import HadoopFileSystem

# Paths inside the table directory are stored as relative so a warehouse can be moved or copied.
_RELATIVE_PATH_PREFIX = "./"


class Segment(NamedTuple):
    """The data files that a single write added to a single partition.

    Attributes:
        write: The output directory of the write.
        folder: The relative partition path (``dt=.../hour=...``), or empty if unpartitioned.
        files: The names of the live files, or empty if all files are live.
    """

    write: str
    folder: str = ""
    files: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.write}/{self.folder}".rstrip("/")

    @property
    def live_paths(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self.files] or [self.path]

    def moved(self, source: str, target: str) -> Segment:
        """Return the segment with its path prefix ``source``, if present, replaced by ``target``."""
        has_prefix = self.write.startswith(source)
        return (
            self._replace(write=target + self.write.removeprefix(source))
            if has_prefix
            else self
        )


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 represents a table that does not exist yet."""

    number: int = 0
    pieces: tuple[Segment, ...] = ()
    last_id: int | None = None
    properties: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def latest(fs: HadoopFileSystem, table_dir: str) -> TableVersion:
        # Versions are consecutive, so binary search finds the latest without a directory listing.
        low, high = 0, 1
        while fs.exists(_get_version_path(table_dir, high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            exists = fs.exists(_get_version_path(table_dir, mid))
            low, high = (mid, high) if exists else (low, mid)
        return TableVersion.load(fs, table_dir, low)

    @staticmethod
    def load(fs: HadoopFileSystem, table_dir: str, version_number: int) -> TableVersion:
        if not version_number:
            return TableVersion()
        manifest = json.loads(
            fs.read_text(_get_version_path(table_dir, version_number))
        )
        if "pieces" not in manifest:
            raise ValueError(
                f"{table_dir} is in an earlier format. Start anew from an export of it."
            )
        segments = (
            Segment(write_dir, partition, tuple(files))
            for write_dir, partition, files in manifest["pieces"]
        )
        resolved_segments = tuple(
            segment.moved(_RELATIVE_PATH_PREFIX, f"{table_dir}/")
            for segment in segments
        )
        return TableVersion(
            version_number,
            resolved_segments,
            manifest["last_id"],
            manifest["properties"],
        )

    def save(self, fs: HadoopFileSystem, table_dir: str) -> None:
        """Commit this as the current version. Fails if another writer has used its number."""
        segments = [
            segment.moved(f"{table_dir}/", _RELATIVE_PATH_PREFIX)
            for segment in self.pieces
        ]
        manifest = {
            "pieces": segments,
            "last_id": self.last_id,
            "properties": self.properties,
        }
        fs.create_text(_get_version_path(table_dir, self.number), json.dumps(manifest))


def get_versions_dir(table_dir: str) -> str:
    return f"{table_dir}/versions"


def _get_version_path(table_dir: str, version_number: int) -> str:
    return f"{get_versions_dir(table_dir)}/{version_number:010d}.json"
