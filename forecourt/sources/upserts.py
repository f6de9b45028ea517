"""Merge-on-read tables in a versioned folder, where each version writes only changed keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from forecourt.distributed.keyed import DIGEST_COLUMN, with_digest
from forecourt.distributed.sieve import bloom_semi_join, bloom_prefilter
from forecourt.sources.versions import Version

_VERSION_COLUMN = "version"


@dataclass(frozen=True)
class KeyedTable:
    """A table that stores upserts as appends and merges them on read.

    By default, the rows a version writes for a key replace all earlier rows for that key. If set,
    ``combine`` reduces the rows for each key instead; it must not depend on arrival order.
    """

    name: str
    keys: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def exists(self, version: Version) -> bool:
        return self.name in version.tables

    def read(self, version: Version, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``wanted`` on the key columns it has."""
        df = version.read(self.name)
        if wanted is not None:
            df = bloom_semi_join(
                df, wanted, [key for key in self.keys if key in wanted.columns]
            )
        return self._current(version, df)

    def sifted(self, version: Version, wanted: DataFrame) -> DataFrame:
        """Bloom-filter current rows by ``wanted`` keys. Avoids a join; allows false positives."""
        return self._current(
            version, bloom_prefilter(version.read(self.name), wanted, self.keys)
        )

    def written_by(self, version: Version) -> DataFrame:
        """Return the rows written by ``version`` itself. Only for tables without ``combine``."""
        return (
            version.read(self.name)
            .filter(col(_VERSION_COLUMN) == version.number)
            .drop(_VERSION_COLUMN)
        )

    def upsert(self, draft: Version, df: DataFrame) -> None:
        """Upsert ``df``, whose rows must already be combined per key."""
        if self.combine is None:
            df = df.withColumn(_VERSION_COLUMN, lit(draft.number))
        draft.append(self.name, df, self._resolve)

    def _current(self, version: Version, df: DataFrame) -> DataFrame:
        return (self._resolve(df) if len(version.parts(self.name)) > 1 else df).drop(
            _VERSION_COLUMN
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(df)
        version_rank = rank().over(
            Window.partitionBy(DIGEST_COLUMN, *self.keys).orderBy(desc(_VERSION_COLUMN))
        )
        ranked_df = with_digest(df, self.keys).withColumn("_recency", version_rank)
        return ranked_df.filter(col("_recency") == 1).select(*df.columns)
