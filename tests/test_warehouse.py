"""Tests for table versioning, the warehouse layout and the shared checkpoint directory."""

import os
import random
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import assert_rows_equal, assert_star_equal, collect_rows
from viewtide import session
from viewtide.reports.rows import report_rows
from viewtide.schemas import CATALOG_TABLE, FACT_TABLE, LATEST_FACT_TABLE, STAR_SCHEMAS
from viewtide.sources import editions, warehouse
from viewtide.sources.editions import ConcurrentWriteError, get_latest_version
from viewtide.sources.tables import read_star_schema


@pytest.fixture
def history(spark):
    return b.make_star(
        spark, [b.video("a")], [b.fact("a", 1), b.fact("a", 2)], [b.link("a")]
    )


def publish_fact(spark, path, snapshot_date, views):
    draft = warehouse.open_warehouse(spark, path).draft()
    records = b.table(
        spark, "staged_facts", [b.staged_fact(1, "s", "a", snapshot_date, views)]
    )
    warehouse.insert_new_facts(draft, records, ["row_id"], F.lit("test"))
    return draft.publish()


class TestEditions:
    def test_writes_stay_invisible_until_published(self, spark, tmp_path):
        draft = get_latest_version(spark, tmp_path).draft()
        draft.append("numbers", spark.range(3))
        assert draft.read("numbers").count() == 3
        with pytest.raises(FileNotFoundError):
            get_latest_version(spark, tmp_path).read("numbers")
        draft.publish()
        assert get_latest_version(spark, tmp_path).read("numbers").count() == 3

    def test_second_concurrent_writer_is_rejected(self, spark, tmp_path):
        first_draft, second_draft = (
            get_latest_version(spark, tmp_path).draft() for _ in range(2)
        )
        first_draft.append("numbers", spark.range(3))
        second_draft.append("numbers", spark.range(5))
        first_draft.publish()
        with pytest.raises(ConcurrentWriteError):
            second_draft.publish()
        current = get_latest_version(spark, tmp_path)
        assert current.read("numbers").count() == 3
        assert current.unused_folders() == [
            str(tmp_path / second_draft.tables["numbers"].folders[0])
        ]

    def test_failed_rewrite_leaves_table_readable(self, spark, tmp_path):
        draft = get_latest_version(spark, tmp_path).draft()
        draft.append("numbers", spark.range(3))
        draft = draft.publish().draft()
        with pytest.raises(Exception, match="on purpose"):
            draft.rewrite(
                "numbers",
                draft.read("numbers").where("raise_error('on purpose') IS NULL"),
            )
        assert get_latest_version(spark, tmp_path).read("numbers").count() == 3

    def test_patches_apply_in_order_across_merges_and_compaction(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(editions, "MAX_FOLDERS", 2)
        rng, expected = random.Random(37), dict.fromkeys(range(10), 0)
        draft = get_latest_version(spark, tmp_path).draft()
        draft.append("values", b.make_df(spark, "key int, value int", expected.items()))
        for step, patch_count in enumerate([1, 2, 1, 2, 0], start=1):
            monkeypatch.setattr(
                editions, "SMALL_PATCH_BYTES", 10**6 if patch_count else 0
            )
            changes = [
                (key, rng.choice([step, None, -1])) for key in rng.sample(range(14), 6)
            ]
            changes_df = b.make_df(spark, "key int, value int", changes)
            draft.patch(
                "values", changes_df, ["key"], removed=F.col("value").eqNullSafe(-1)
            )
            expected = {
                key: n for key, n in (expected | dict(changes)).items() if n != -1
            }
            assert_rows_equal(draft.read("values"), expected.items())
            assert len(draft.tables["values"].patches) == patch_count


class TestWarehouse:
    def test_small_load_does_not_rewrite_tables(self, spark, tmp_path, sample_dir):
        history = read_star_schema(spark, sample_dir)
        before = warehouse.create_warehouse(spark, tmp_path, history)
        draft = before.draft()
        ids = ["a", *(row.video_id for row in history.catalog.take(9))]
        records = [
            b.staged_video(n, "s", video_id, title="merged")
            for n, video_id in enumerate(ids)
        ]
        warehouse.upsert_catalog(
            draft, b.table(spark, "staged_dim", records), ["row_id"]
        )
        draft.publish()
        after = publish_fact(spark, tmp_path, "2026-06-09", views=90)
        for name in (CATALOG_TABLE, LATEST_FACT_TABLE):
            assert after.tables[name].folders == before.tables[name].folders
            assert after.read(name).count() == before.read(name).count() + 1
        assert after.read(CATALOG_TABLE).where("title = 'merged'").count() == 10

        compacted = warehouse.compact_warehouse(spark, tmp_path)
        assert not compacted.tables[CATALOG_TABLE].patches
        assert_rows_equal(
            compacted.read(CATALOG_TABLE), collect_rows(after.read(CATALOG_TABLE))
        )

    def test_empty_warehouse_has_declared_schemas(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            warehouse.open_warehouse(spark, str(tmp_path))
        warehouse.create_warehouse(spark, str(tmp_path))
        for name, table in read_star_schema(spark, str(tmp_path)).tables().items():
            assert (table.schema, table.count()) == (STAR_SCHEMAS[name], 0)

    def test_create_is_idempotent_and_rows_persist_across_sessions(
        self, spark, tmp_path, history
    ):
        first, second = (
            warehouse.create_warehouse(spark, tmp_path / "a", history) for _ in range(2)
        )
        assert second.number == first.number
        copied_dir = shutil.copytree(tmp_path / "a", tmp_path / "b")
        assert_star_equal(
            read_star_schema(spark.newSession(), str(copied_dir)), history
        )

    def test_latest_facts_stay_current_and_reports_skip_fact_scan(
        self, spark, tmp_path, history
    ):
        warehouse.create_warehouse(spark, tmp_path, history)
        publish_fact(spark, tmp_path, "2026-06-09", views=90)
        publish_fact(spark, tmp_path, "2026-06-05", views=50)
        star = read_star_schema(spark, tmp_path)
        assert_rows_equal(star.latest(), [("a", b.day(9), 90, 1, 0)])
        assert not [
            file for file in report_rows(star).inputFiles() if FACT_TABLE in file
        ]

    def test_fact_insert_prunes_other_date_partitions(self, spark, tmp_path, history):
        warehouse.create_warehouse(spark, str(tmp_path), history)
        (other_day_file,) = tmp_path.glob(
            f"{FACT_TABLE}/*/snapshot_date={b.day(1)}/*.parquet"
        )
        other_day_file.write_text("damaged on purpose: reading this file fails")
        facts = publish_fact(spark, str(tmp_path), "2026-06-02", views=20).read(
            FACT_TABLE
        )
        assert_rows_equal(
            facts.where(F.col("snapshot_date") == b.day(2)), [("a", b.day(2), 10, 1, 0)]
        )

    def test_shallow_clone_leaves_source_unchanged(self, spark, tmp_path):
        source = b.write_tables(tmp_path / "in", fact_video_stats=[b.fact("a", 1)])
        files = sorted(Path(source).rglob("*"))
        clone = warehouse.shallow_clone_warehouse(
            spark, os.path.relpath(source), str(tmp_path / "out")
        )
        assert clone.tables[FACT_TABLE].adopted == [
            f"file:{source}/{FACT_TABLE}.parquet"
        ]
        assert (
            publish_fact(spark, str(tmp_path / "out"), "2026-06-05", 5)
            .read(FACT_TABLE)
            .count()
            == 2
        )
        assert sorted(Path(source).rglob("*")) == files
        with pytest.raises(FileExistsError):
            warehouse.shallow_clone_warehouse(spark, source, str(tmp_path / "out"))

    def test_compaction_preserves_rows_and_lineage(self, spark, tmp_path, history):
        warehouse.create_warehouse(spark, str(tmp_path), history)
        before = publish_fact(spark, str(tmp_path), "2026-06-03", views=30)
        after = warehouse.compact_warehouse(spark, str(tmp_path))
        assert len(after.tables[FACT_TABLE].folders) == 1
        assert after.read(FACT_TABLE).schema == STAR_SCHEMAS[FACT_TABLE]
        expected = collect_rows(warehouse.read_with_lineage(before, FACT_TABLE))
        assert_rows_equal(warehouse.read_with_lineage(after, FACT_TABLE), expected)

    def test_upsert_is_idempotent_and_preserves_first_seen_at(
        self, spark, tmp_path, history
    ):
        version = warehouse.create_warehouse(spark, str(tmp_path), history)
        records = [
            b.staged_video(1, "s", "a", title=None, category_id="9"),
            b.staged_video(2, "s", "n"),
        ]
        for loaded_at in (b.at("2026-07-01"), b.at("2026-08-01")):
            draft = version.draft()
            warehouse.upsert_catalog(
                draft, b.table(spark, "staged_dim", records), ["row_id"], loaded_at
            )
            version = draft.publish()
            assert_rows_equal(
                version.read(CATALOG_TABLE).select(
                    "title", "category_id", "first_seen_at"
                ),
                [
                    (None, "27", b.at("2026-01-01")),
                    ("title of n", "27", b.at("2026-07-01")),
                ],
            )


class TestSharedFolder:
    def test_work_tables_are_written_to_checkpoint_dir(self, spark):
        file, *_ = session.work_table(spark.range(3)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file

    def test_job_cleans_up_only_its_own_work_tables(self, spark):
        existing_df = session.work_table(spark.range(3))
        with session.discarding_work_tables():
            file, *_ = session.work_table(existing_df).inputFiles()
            work_dir = Path(urlparse(file).path).parent
            assert work_dir.exists()
        assert not work_dir.exists() and existing_df.count() == 3

    def test_cluster_without_checkpoint_dir_raises(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
