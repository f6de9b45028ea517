"""Versioned output folders with atomic commits.

Each job writes to a new folder ``v000001``, ``v000002``, ... and commits by creating a
``_PUBLISHED`` marker in it. Readers use the highest version with a marker, so they never see a
partial write, and a failed job leaves the previous version current. Nothing is overwritten or
deleted, so a job may safely read the version that it is about to supersede.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.distributed.actions import run_concurrently
from forecourt.errors import ConcurrentUpdateError
from forecourt.sources.files import SharedPath

# Number of appended parts in the same size tier that are compacted into one.
MERGE_AFTER = 8

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Version:
    """A snapshot of named Parquet tables and JSON metadata (``note``). Version 0 is empty."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return _folder(self.location, self.number)

    def parts(self, name: str) -> list[int]:
        """Return the version numbers whose folders contain the table's data files."""
        return self.tables[name]["parts"] if name in self.tables else []

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(
                f"No table {name} has been published at {self.location}"
            )
        return self._read_parts(name, self.parts(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read it back."""
        self._write_part(name, df, earlier=[], writes=1)
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Like ``write``, for several tables at the same time."""
        return run_concurrently(
            self.spark, *[partial(self.write, *item) for item in tables.items()]
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` to the table without a full rewrite.

        Tiered compaction of the latest parts keeps the part count logarithmic in the number of
        appends. If given, ``compact_fn`` can deduplicate or reduce the rows being compacted.
        """
        parts = self.parts(name)
        writes = self.tables.get(name, {}).get("writes", len(parts)) + 1
        num_retained, tier_writes = len(parts), writes
        while tier_writes % MERGE_AFTER == 0:
            num_retained = num_retained - (MERGE_AFTER - 1)
            tier_writes = tier_writes // MERGE_AFTER
        if parts[num_retained:]:
            df = df.unionByName(self._read_parts(name, parts[num_retained:]))
            df = compact_fn(df) if compact_fn else df
        self._write_part(name, df, parts[:num_retained], writes)

    def _read_parts(self, name: str, parts: list[int]) -> DataFrame:
        paths = [f"{_folder(self.location, part)}/{name}" for part in parts]
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_part(
        self, name: str, df: DataFrame, earlier: list[int], writes: int
    ) -> None:
        df.write.parquet(f"{self.path}/{name}", compression="zstd")
        parts = [*earlier, self.number]
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": parts,
            "writes": writes,
        }


class VersionedFolder:
    """The versions at one location. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        if number == 0:
            return Version(self.spark, self.location)
        marker = self._marker(number)
        if not marker.exists():
            raise FileNotFoundError(
                f"{self.location} has no published version {number}"
            )
        return Version(
            self.spark, self.location, number, **json.loads(marker.read_text())
        )

    def current(self) -> Version:
        return self.version(self._current_number())

    def holds_other_files(self) -> bool:
        """Return whether the location has non-hidden entries other than version folders."""
        names = SharedPath(self.spark, self.location).names()
        return any(
            name[0] not in "._" and not _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in names
        )

    def obsolete_paths(self) -> list[str]:
        """List older paths that the current version does not reference, for the caller to expire.

        Appended tables reference parts in earlier versions, so expiring by age alone is unsafe.
        """
        current, paths = self.current(), []
        for number in self._numbers():
            if number >= current.number:
                break
            folder = _folder(self.location, number)
            if referenced := {
                name for name in current.tables if number in current.parts(name)
            }:
                names = (
                    set(SharedPath(self.spark, folder).names())
                    - referenced
                    - {_COMMIT_MARKER}
                )
                paths += [f"{folder}/{name}" for name in sorted(names)]
            else:
                paths.append(folder)
        return paths

    @contextmanager
    def draft(self, base_version: int | None = None) -> Iterator[Version]:
        """Yield the next version and publish it if the block exits without an error.

        The draft inherits the current tables and metadata. ``base_version`` is the version the
        job read; if another has been published since, ``ConcurrentUpdateError`` aborts the commit.
        """
        previous = (
            self.current() if base_version is None else self.version(base_version)
        )
        draft = replace(previous, number=max(self._numbers(), default=0) + 1)
        yield draft
        if self._current_number() != previous.number:
            raise ConcurrentUpdateError(
                f"{self.location} has moved on from version {previous.number}; run the job again."
            )
        manifest = json.dumps({"tables": draft.tables, "note": draft.note})
        self._marker(draft.number).create_with_text(manifest)

    def publish(
        self, note: dict[str, Any] | None = None, **tables: DataFrame
    ) -> Version:
        """Publish ``tables`` and the ``note`` metadata as the next version."""
        with self.draft() as draft:
            draft.note.update(note or {})
            draft.write_all(**tables)
        return draft

    def _numbers(self) -> list[int]:
        names = SharedPath(self.spark, self.location).names()
        return sorted(
            int(match[1])
            for match in map(_VERSION_FOLDER_PATTERN.fullmatch, names)
            if match
        )

    def _current_number(self) -> int:
        return next(
            (n for n in reversed(self._numbers()) if self._marker(n).exists()), 0
        )

    def _marker(self, number: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{_folder(self.location, number)}/{_COMMIT_MARKER}"
        )


def _folder(location: str, number: int) -> str:
    return f"{location}/v{number:06d}"
