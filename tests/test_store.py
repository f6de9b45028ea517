"""Tests for versioning, the offer store, store maintenance and scratch space."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from forecourt import schema
from forecourt.errors import ConcurrentUpdateError, ForecourtError, MissingColumnsError
from forecourt.operators import integrity, inventory
from forecourt.plans import maintenance
from forecourt.sources import versions
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.store import OfferStore
from forecourt.sources.tables import read_table
from forecourt.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    day,
    create_df,
    make_offer,
    make_attributes,
    create_seeded_store,
    values,
)


def with_failing_column(df):
    return df.withColumn("title", raise_error("made-up failure").cast("string"))


class TestVersions:
    def test_tables_carry_over_until_overwritten(self, spark, tmp_path):
        folder = VersionedFolder(spark, tmp_path / "new" / "folder")
        folder.publish({"by": "first"}, kept=spark.range(2), log=spark.range(1))
        with folder.draft() as draft:
            draft.append("log", spark.range(5, 7))
            assert folder.current().number == 1
        current = folder.current()
        assert (current.number, current.note) == (2, {"by": "first"})
        assert values(current.read("kept"), "id") == [0, 1]
        assert values(current.read("log"), "id") == [0, 5, 6]
        assert values(folder.version(1).read("log"), "id") == [0]

    def test_parts_of_appended_tables_are_not_obsolete(self, spark, tmp_path):
        folder = VersionedFolder(spark, tmp_path)
        folder.publish(big=spark.range(1))
        for _ in range(2):
            with folder.draft() as draft:
                draft.write("big", spark.range(1))
                draft.append("log", spark.range(1))
        obsolete_paths = values(
            maintenance.list_obsolete_paths(spark, tmp_path).rows, "path"
        )
        assert obsolete_paths == [f"{tmp_path}/v000001", f"{tmp_path}/v000002/big"]

    def test_appended_tables_are_compacted(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(versions, "MERGE_AFTER", 4)
        folder = VersionedFolder(spark, tmp_path)
        for i in range(50):
            with folder.draft() as draft:
                draft.append("log", spark.range(i, i + 1, numPartitions=1))
            assert len(draft.parts("log")) <= 8
        assert sorted(values(folder.current().read("log"), "id")) == list(range(50))

    def test_failed_side_table_write_aborts_publish(self, spark, tmp_path):
        folder = VersionedFolder(spark, tmp_path)
        with pytest.raises(PySparkException, match="made-up failure"):
            folder.publish(
                main=spark.range(1), side=with_failing_column(spark.range(1))
            )
        assert folder.current().number == 0

    def test_failed_publish_keeps_previous_version_current(self, spark, tmp_path):
        store = OfferStore(spark, tmp_path)
        store.publish(create_df(spark, [make_offer(1, "a")]))
        with pytest.raises(PySparkException, match="made-up failure"):
            store.publish(with_failing_column(create_df(spark, [make_offer(2, "b")])))
        assert values(store.read(), "url") == ["a"]
        store.publish(store.read().union(create_df(spark, [make_offer(3, "c")])))
        assert values(store.read(), "url") == ["a", "c"]

    def test_publish_raises_on_concurrent_update(self, spark, tmp_path):
        stale_store = OfferStore(spark, tmp_path)
        concurrent_store = OfferStore(spark, tmp_path)
        stale_df = stale_store.read()
        concurrent_store.publish(create_df(spark, [make_offer(1, "a")]))
        with pytest.raises(ConcurrentUpdateError):
            stale_store.publish(stale_df)
        assert values(stale_store.read(), "url") == ["a"]


class TestLoading:
    def test_missing_store_reads_as_empty(self, spark, tmp_path):
        store = OfferStore(spark, tmp_path / "nothing")
        assert store.read().dtypes == create_df(spark, []).dtypes
        assert tuple(maintenance.compute_store_statistics(store).rows.first()) == (
            0,
            0,
            0,
            0,
        )
        assert not (tmp_path / "nothing").exists()

    def test_corrupt_store_raises_on_read(self, spark, tmp_path):
        # Deliberately corrupt file with synthetic content.
        (tmp_path / "offers.parquet").write_text("this is no Parquet file")
        with pytest.raises(Exception, match="(?i)parquet"):
            OfferStore(spark, tmp_path / "offers.parquet").read()

    def test_missing_tracking_columns_get_defaults(self, spark, tmp_path):
        partial_df = create_df(spark, [make_offer(1, "a", title="t")]).select(
            "url", "title"
        )
        partial_df.write.parquet(f"{tmp_path}/p")
        store = OfferStore(spark, tmp_path / "p")
        row = store.read().first()
        assert (row.title, row.is_active, row.search_url, row.brand) == (
            "t",
            True,
            None,
            None,
        )
        assert row.first_seen == row.last_seen
        assert datetime.now(UTC) - row.last_seen.replace(tzinfo=UTC) < timedelta(
            minutes=5
        )
        assert store.missing_columns() == set(schema.TEXT_COLUMNS) - {"title"}

    def test_unversioned_table_is_read_only(self, spark, tmp_path):
        create_df(spark, [make_offer(1, "a"), make_offer(2, "a")]).write.parquet(
            f"{tmp_path}/plain"
        )
        with pytest.raises(ForecourtError, match="plain table"):
            maintenance.clean_store(OfferStore(spark, tmp_path / "plain"))

    def test_read_table_raises_on_missing_schema_column(self, spark, tmp_path):
        create_df(spark, [], schema.SEARCH_LINKS).drop("url").write.parquet(
            f"{tmp_path}/links"
        )
        with pytest.raises(MissingColumnsError, match="No column url"):
            read_table(spark, f"{tmp_path}/links", schema.SEARCH_LINKS)


class TestUpkeep:
    ROWS = [
        make_offer(1, "a", is_active=False, last_seen=day(5)),
        make_offer(
            2, "a", last_seen=day(1), attributes=make_attributes(("Kolor", "Szary"))
        ),
        make_offer(3, "a", last_seen=None),
        make_offer(4, "b", is_active=None, last_seen=day(9), search_url="t"),
        make_offer(6, "b", is_active=False, last_seen=day(2)),
        make_offer(5, "b", is_active=False, last_seen=day(2)),
        make_offer(7, None),
        make_offer(8, None),
        make_offer(9, "A", last_seen=None, search_url=None),
    ]

    @pytest.fixture
    def store(self, spark, tmp_path):
        return create_seeded_store(spark, tmp_path, self.ROWS)

    def test_statistics(self, store):
        assert tuple(inventory.offer_stats(store.read()).first()) == (9, 5, 3, 2)
        assert values(inventory.urls_for_search(store.read(), "s"), "url") == ["a", "b"]

    def test_verify_and_preview_do_not_modify_store(self, store):
        verification = maintenance.verify_store(store)
        preview = maintenance.preview_cleanup(store)
        assert values(verification.rows, "url", "copies") == [("a", 3), ("b", 3)]
        assert list(verification.figures.values()) == [9, 8, 2, 3]
        assert preview.figures == {"removable_rows": 5}
        assert values(preview.rows.filter("would_remove"), "row_id") == [1, 3, 4, 6, 8]
        assert store.versions.current().number == 0

    def test_cleanup_keeps_whole_rows_and_is_idempotent(self, store):
        first_run = maintenance.clean_store(store)
        second_run = maintenance.clean_store(store)
        assert_rows_equal(
            store.read(), [row for row in self.ROWS if row["row_id"] in (2, 5, 7, 9)]
        )
        assert (
            first_run.figures["removed_rows"],
            second_run.figures["removed_rows"],
        ) == (5, 0)
        assert (second_run.written_to, store.versions.current().number) == (None, 1)

    def test_deduplication_keeps_one_of_identical_new_rows(self, spark):
        preview_df = integrity.cleanup_preview(
            create_df(spark, [make_offer(None, "a")] * 3)
        )
        assert values(preview_df, "would_remove") == [False, True, True]

    def test_new_rows_get_next_sequential_ids(self, spark, many_partitions):
        new_rows = [
            make_offer(None, "b"),
            make_offer(None, "b"),
            make_offer(None, "z", first_seen=day(-20)),
        ]
        result_df = integrity.assign_new_row_ids(
            create_df(spark, [make_offer(4, "a"), *new_rows])
        )
        assert values(result_df, "row_id", "url") == [
            (4, "a"),
            (5, "z"),
            (6, "b"),
            (7, "b"),
        ]

    def test_saved_files_are_ordered_by_name(self, store, many_partitions):
        result = maintenance.save_store(store)
        assert len(store.read().inputFiles()) > 2
        ordered_ids = [row.row_id for row in result.rows.orderBy("place").collect()]
        assert ordered_ids == [4, 1, 5, 6, 2, 7, 8, 9, 3]
        assert values(result.rows, "place") == list(range(1, 10))

    def test_compare_versions_classifies_changes(self, spark, store):
        updated_rows = [
            make_offer(1, "a", is_active=False),
            make_offer(2, "b"),
            make_offer(3, "A"),
            make_offer(4, "c"),
            make_offer(5, None),
        ]
        store.publish(create_df(spark, updated_rows))
        assert dict(
            values(maintenance.compare_versions(store, 0).rows, "url", "change_kind")
        ) == {
            "a": "deactivated",
            "b": "reactivated",
            "A": "restamped",
            "c": "added",
        }
        assert maintenance.compare_versions(store, 1, 1).rows.isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )
        assert scratch_file.exists()
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert scratch_file.parents[2] == Path(urlparse(checkpoint_dir).path)
    assert scratch_file.parents[2].exists() and not scratch_file.parents[1].exists()
