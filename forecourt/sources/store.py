"""The offer store: a versioned table of all offers ever seen."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from forecourt import schema
from forecourt.distributed.actions import run_concurrently
from forecourt.errors import ForecourtError, MissingColumnsError
from forecourt.functions.times import utc_now
from forecourt.operators.merge import append_offers, apply_status_updates
from forecourt.sources.files import SharedPath
from forecourt.sources.tables import conform_to_schema, empty_table
from forecourt.sources.upserts import KeyedTable
from forecourt.sources.versions import Version, VersionedFolder

# Merge-on-read layout: the last full snapshot, plus the added rows and status updates since.
_OFFERS_TABLE_NAME = "offers"
_ADDED_TABLE = KeyedTable("added", ("url",))
_STATUS_UPDATES_TABLE = KeyedTable("verdicts", ("url",))
_ADDED_SCHEMA = StructType([*schema.OFFERS, *schema.struct_type(scrape_id=schema.LONG)])

_log = logging.getLogger("forecourt")


class OfferStore:
    """The versioned offer store at ``location``.

    Until the first version is published, reads fall back to ``seed``, a plain Parquet table of
    offers or another store, which is never modified. For read-only jobs, ``location`` may itself
    be a plain table. A missing store is treated as empty. An unreadable store raises an error,
    since treating it as empty would drop every offer from the next version.
    """

    def __init__(self, spark: SparkSession, location: str, seed: str | None = None):
        self.spark = spark
        self.versions = VersionedFolder(spark, location)
        self._is_plain_table = self.versions.holds_other_files()
        self._seed = (
            self.versions.location if self._is_plain_table else seed and str(seed)
        )
        self._version_read: int | None = None

    def current(self) -> Version:
        """Return the current version and record it as the base of the next ``draft``."""
        version = self.versions.current()
        self._version_read = version.number
        return version

    def read(self, number: int | None = None) -> DataFrame:
        """Read all offers of the current version, or of version ``number`` (0 is the seed)."""
        version = self.current() if number is None else self.versions.version(number)
        df = self.unjudged(version)
        return (
            apply_status_updates(df, _STATUS_UPDATES_TABLE.read(version))
            if _STATUS_UPDATES_TABLE.exists(version)
            else df
        )

    def unjudged(self, version: Version) -> DataFrame:
        """Read all offers without status updates; ``is_active`` and ``last_seen`` may be stale."""
        df = self._base(version)
        return (
            append_offers(df, self._added(version))
            if _ADDED_TABLE.exists(version)
            else df
        )

    def revisable(self, version: Version) -> DataFrame:
        """Return feed rows added since the last snapshot, which late-arriving rows may replace."""
        return self._added(version).filter(col("scrape_id").isNotNull())

    def settled(self, version: Version) -> DataFrame:
        """Return the offers that late-arriving rows cannot replace, without status updates."""
        finalized_df = self._added(version).filter(col("scrape_id").isNull())
        return append_offers(self._base(version), finalized_df)

    def verdicts(self, version: Version, near: DataFrame | None = None) -> DataFrame:
        """Return the status updates that ``read`` applies to the offers.

        If ``near`` is given, prefilter by its URLs with a Bloom filter; false positives may remain.
        """
        if _STATUS_UPDATES_TABLE.exists(version):
            return (
                _STATUS_UPDATES_TABLE.read(version)
                if near is None
                else _STATUS_UPDATES_TABLE.sifted(version, near)
            )
        empty_df = empty_table(self.spark, schema.OFFERS).limit(0)
        return empty_df.select("url", "is_active", "last_seen")

    def update_of(self, version: Version) -> tuple[DataFrame, DataFrame]:
        """Return the added rows and status updates written by ``version``."""
        added_df = _ADDED_TABLE.written_by(version).select(*schema.OFFERS.names)
        return added_df, _STATUS_UPDATES_TABLE.written_by(version)

    def missing_columns(self) -> set[str]:
        """Return the text columns missing from the stored table; ``read`` fills them with nulls."""
        version = self.versions.current()
        if _OFFERS_TABLE_NAME in version.tables:
            return set()
        return set(schema.TEXT_COLUMNS).difference(self._own_seed.columns)

    def writable_location(self) -> str:
        if self._is_plain_table:
            raise ForecourtError(
                f"{self.versions.location} is a plain table and stays unchanged; "
                "pass it as the seed of a store at a new location."
            )
        return self.versions.location

    def draft(self) -> AbstractContextManager[Version]:
        """Open the next version. Publishing fails if the store has changed since it was read."""
        base_version, self._version_read = self._version_read, None
        return VersionedFolder(self.spark, self.writable_location()).draft(base_version)

    def write_offers(
        self,
        draft: Version,
        df: DataFrame,
        ordered: bool = False,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Write a full snapshot of the offers to ``draft`` and read it back.

        With ``ordered``, the most recently seen offers come first, in file name order. This
        requires a global sort, so routine updates skip it. ``extra`` names audit columns that
        record what this job did to each row; they are stored in this version but not in ``read``.
        """
        df = conform_to_schema(
            df, StructType([*schema.OFFERS, *(df.schema[c] for c in extra)])
        )
        if ordered:
            df = df.orderBy(
                desc_nulls_last("last_seen"),
                asc_nulls_last("url"),
                asc_nulls_last("row_id"),
            )
        for table in (_ADDED_TABLE, _STATUS_UPDATES_TABLE):
            draft.tables.pop(table.name, None)
        return draft.write(_OFFERS_TABLE_NAME, df)

    def write_unjudged(self, draft: Version, df: DataFrame) -> None:
        """Replace the snapshot and added rows, keeping status updates separate to avoid a join."""
        draft.tables.pop(_ADDED_TABLE.name, None)
        draft.write(_OFFERS_TABLE_NAME, conform_to_schema(df, schema.OFFERS))

    def write_added(self, draft: Version, added_df: DataFrame) -> None:
        """Upsert rows without rewriting the store, replacing ``revisable`` rows with the same URL.

        The first version also copies the seed, so that the store no longer depends on it.
        """
        actions = [
            lambda: _ADDED_TABLE.upsert(
                draft, conform_to_schema(added_df, _ADDED_SCHEMA)
            )
        ]
        if _OFFERS_TABLE_NAME not in draft.tables:
            actions.append(
                lambda: draft.write(_OFFERS_TABLE_NAME, self._own_seed.offers)
            )
        run_concurrently(self.spark, *actions)

    def write_verdicts(self, draft: Version, updates_df: DataFrame) -> None:
        """Upsert status updates by URL without a full rewrite. All-null ones clear earlier ones."""
        _STATUS_UPDATES_TABLE.upsert(
            draft, updates_df.select("url", "is_active", "last_seen")
        )

    def publish(self, df: DataFrame, ordered: bool = False) -> DataFrame:
        """Publish the offers in ``df`` as the next version and read them back."""
        with self.draft() as draft:
            return self.write_offers(draft, df, ordered)

    def _base(self, version: Version) -> DataFrame:
        if _OFFERS_TABLE_NAME in version.tables:
            return version.read(_OFFERS_TABLE_NAME).select(*schema.OFFERS.names)
        return self._own_seed.offers

    def _added(self, version: Version) -> DataFrame:
        if _ADDED_TABLE.exists(version):
            return _ADDED_TABLE.read(version)
        return empty_table(self.spark, _ADDED_SCHEMA).limit(0)

    @cached_property
    def _own_seed(self) -> "_Seed":
        if self._seed and SharedPath(self.spark, self._seed).exists():
            return _read_seed(self.spark, self._seed)
        _log.warning(
            "No offers at %s; starting with none.", self._seed or self.versions.location
        )
        return _read_seed(self.spark, None)


class _Seed(NamedTuple):
    """A store's initial offers and the columns actually present in their source."""

    offers: DataFrame
    columns: Sequence[str] = schema.OFFERS.names


def _read_seed(spark: SparkSession, path: str | None) -> _Seed:
    if path is None:
        return _Seed(empty_table(spark, schema.OFFERS))
    if VersionedFolder(spark, path).current().number:
        return _Seed(OfferStore(spark, path).read())
    columns = spark.read.parquet(path).columns
    if set(columns).isdisjoint(schema.OFFERS.names):
        raise MissingColumnsError(f"{path} has none of the columns of an offer store.")
    now = utc_now()
    defaults = {"is_active": lit(True), "first_seen": now, "last_seen": now}
    missing = {
        name: default for name, default in defaults.items() if name not in columns
    }
    df = spark.read.schema(schema.OFFERS).parquet(path).withColumns(missing)
    return _Seed(df, columns)
