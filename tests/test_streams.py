"""Streaming results match batch results under any batching, ordering, duplication or restart."""

import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders as b
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import EdgeCaseTables
from viewtide.cli import main
from viewtide.jobs.load import read_load_log
from viewtide.jobs.staged import extract
from viewtide.plans import streams_sql
from viewtide.plans.workbench import (
    read_video_inventory,
    restore_staging_dir,
    create_scratch_warehouse,
)
from viewtide.sources import editions
from viewtide.sources.editions import Draft, get_latest_version
from viewtide.sources.files import Folder
from viewtide.sources.landing import write_runs, read_runs
from viewtide.sources.tables import read_star_schema, read_tables, stream_table
from viewtide.streaming import drops, links, loads, monitors

STREAMED_TABLES = ("video_items", "search_pages")


def item_stream_starter(start_query):
    return lambda spark, data_dir, root: start_query(
        stream_table(spark, data_dir, "video_items"), root
    )


def start_new_links(spark, data_dir, root):
    items, pages = (stream_table(spark, data_dir, name) for name in STREAMED_TABLES)
    terms, existing_links = read_tables(spark, data_dir, "search_terms", "video_topic")
    return links.start_new_links(pages, items, terms, existing_links, root)


def published_table_reader(table):
    return lambda spark, root: get_latest_version(spark, root).read(table)


LIVE_TABLES = {
    "latest counters": (
        item_stream_starter(monitors.start_latest_counters),
        monitors.read_latest_counters,
        streams_sql.LATEST_COUNTERS_STREAM,
    ),
    "daily views": (
        item_stream_starter(monitors.start_daily_views),
        published_table_reader(monitors.DAILY_VIEWS_TABLE),
        streams_sql.DAILY_VIEWS_STREAM,
    ),
    "ingest health": (
        item_stream_starter(monitors.start_ingest_health),
        published_table_reader(monitors.INGEST_HEALTH_TABLE),
        streams_sql.INGEST_HEALTH_STREAM,
    ),
    "new links": (
        start_new_links,
        links.read_new_links,
        streams_sql.NEW_TOPIC_LINKS_STREAM,
    ),
    "counter drops": (
        item_stream_starter(drops.start_counter_drops),
        drops.read_counter_drops,
        streams_sql.COUNTER_DROP_STREAM,
    ),
}


def run_until_crash(monkeypatch, start_query, after_publishing: bool):
    """Inject a failure into a stream's first micro-batch, just before or after it publishes."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if after_publishing:
            original_publish(draft)
        raise OSError("crashed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_sql_after_each_batch_despite_crashes(
    spark, tmp_path, monkeypatch, name
):
    start_query, read_result, sql = LIVE_TABLES[name]
    monkeypatch.setattr(editions, "MAX_FOLDERS", 2)
    tables = EdgeCaseTables(seed=2).all()
    streamed_rows = {table: tables.pop(table) for table in STREAMED_TABLES}
    data_dir = b.write_tables(tmp_path / "in", **tables)
    root = str(tmp_path / "out")

    def resume():
        return start_query(spark, data_dir, root)

    for batch in range(3):
        for table, rows in streamed_rows.items():
            b.append_parquet_file(data_dir, table, rows[batch::3])
        if batch:
            run_until_crash(monkeypatch, resume, after_publishing=batch == 2)
        resume().awaitTermination()
        assert_matches_sql(read_result(spark, root), data_dir, sql)


@pytest.mark.parametrize(
    "name", ["daily views", "ingest health", "new links", "counter drops"]
)
def test_rows_written_per_micro_batch_do_not_grow_with_history(
    spark, tmp_path, configure, name
):
    start_query, read_result, sql = LIVE_TABLES[name]
    configure({"spark.sql.shuffle.partitions": "2"})
    data_dir = b.write_tables(tmp_path / "in", search_terms=[b.term(1, "IA")])
    root, rows_written = tmp_path / "out", []
    for batch in range(4):
        ids = {item_id: f"v{item_id}" for item_id in range(40 * batch, 40 * batch + 40)}
        items = [
            b.item(item_id, 1, video_id, kind="discovery")
            for item_id, video_id in ids.items()
        ]
        b.append_parquet_file(data_dir, "video_items", items)
        b.append_parquet_file(
            data_dir, "search_pages", [b.search_page(batch, 1, 1, list(ids.values()))]
        )
        start_query(spark, data_dir, str(root)).awaitTermination()
        total_rows = sum(
            pq.read_metadata(file).num_rows for file in root.rglob("*.parquet")
        )
        rows_written.append(total_rows - sum(rows_written))
    assert len(set(rows_written)) == 1
    assert_matches_sql(read_result(spark, str(root)), data_dir, sql)


@pytest.mark.parametrize("name", ["daily views", "counter drops"])
def test_handles_out_of_order_readings_with_long_gaps(spark, tmp_path, configure, name):
    configure({"spark.sql.shuffle.partitions": "2"})
    rng, (start_query, read_result, sql) = random.Random(41), LIVE_TABLES[name]
    days = [1, 2, 3, 20, 21, 90]
    items = [
        b.item(n, 1, f"v{rng.randrange(25)}", str(rng.randrange(9)), rng.choice(days))
        for n in range(200)
    ]
    data_dir = b.write_tables(tmp_path / "in")
    root = str(tmp_path / "out")
    for latest_day in (90, 3, 21, 90):
        candidates = [
            item for item in items if item["snapshot_date"] <= b.day(latest_day)
        ]
        b.append_parquet_file(data_dir, "video_items", rng.sample(candidates, 60))
        start_query(spark, data_dir, root).awaitTermination()
        assert_matches_sql(read_result(spark, root), data_dir, sql)


def test_late_readings_insert_update_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*readings):
        items = [
            b.item(day, 1, "a", str(views), day_number=day) for day, views in readings
        ]
        b.append_parquet_file(tmp_path, "video_items", items)
        item_stream_starter(drops.start_counter_drops)(
            spark, tmp_path, f"{tmp_path}/out"
        ).awaitTermination()
        alerts = drops.read_counter_drops(spark, f"{tmp_path}/out").collect()
        return sorted((row.item_id, row.previous_views) for row in alerts)

    assert ingest_and_get_alerts((1, 10), (9, 20)) == []
    assert ingest_and_get_alerts((3, 30)) == [(9, 30)]
    assert ingest_and_get_alerts((5, 25)) == [(5, 30), (9, 25)]
    assert ingest_and_get_alerts((7, 15), (10, 19)) == [(5, 30), (7, 25), (10, 20)]


class TestSnapshotStream:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return create_scratch_warehouse(
            spark, b.write_tables(tmp_path, dim_video=list(map(b.video, "ab")))
        )

    def log(self, spark, store):
        entries = read_load_log(get_latest_version(spark, store))
        return entries.select("name", "status", "violations", "facts_added")

    def test_incomplete_run_and_later_runs_wait_for_missing_files(
        self, spark, tmp_path, store
    ):
        landing = tmp_path / "landing"
        items = [
            b.item(1, 9, "a", "5"),
            b.item(2, 9, "b", None),
            b.item(3, 10, "a", "7"),
        ]
        write_runs(
            b.table(spark, "video_items", items).repartitionByRange(3, "item_id"),
            landing,
        )
        invalid_part = max(landing.glob("run_9.json/part-*"))
        delayed_part = invalid_part.rename(tmp_path / "held-back")

        loads.start_snapshot_stream(spark, landing, store).awaitTermination()
        assert self.log(spark, store).isEmpty()

        delayed_part.rename(invalid_part)
        loads.start_snapshot_stream(spark, landing, store).awaitTermination()
        assert_rows_equal(
            self.log(spark, store), [("9", "blocked", 1, 0), ("10", "loaded", 0, 1)]
        )
        assert_rows_equal(
            read_star_schema(spark, store).facts, [("a", b.day(1), 7, 1, 0)]
        )

    def test_large_run_is_compressed_and_fully_loaded(self, spark, tmp_path, store):
        known = b.table(
            spark, "video_items", [b.item(-1, 1, "a", "5"), b.item(-2, 2, "b", None)]
        )
        unknown = b.table(spark, "video_items", [b.item(0, 1, "x")]).drop("item_id")
        items = known.unionByName(
            spark.range(60_000).toDF("item_id").crossJoin(unknown)
        )
        landing = Folder(spark, tmp_path / "landing")
        write_runs(items, landing.path)
        assert landing.size() < 60_000 * 50
        landed = read_runs(landing, ["1", "2"])
        assert landed.count() == 60_002 and items.exceptAll(landed).isEmpty()

        loads.start_snapshot_stream(spark, landing.path, store).awaitTermination()
        assert_rows_equal(
            self.log(spark, store), [("1", "loaded", 0, 1), ("2", "blocked", 1, 0)]
        )

    def test_write_runs_does_not_modify_session_config(
        self, spark, tmp_path, monkeypatch
    ):
        items = b.table(
            spark, "video_items", [b.item(n, n % 2, "a") for n in range(100)]
        )
        original_json = type(items.write).json
        captured_configs = []

        def spy_json(writer, path):
            captured_configs.append(spark.conf.getAll)
            original_json(writer, path)

        monkeypatch.setattr(type(items.write), "json", spy_json)
        write_runs(items, tmp_path / "landing")
        assert captured_configs == [spark.conf.getAll]

    def test_loads_plain_json_files_and_logs_skipped_paths(
        self, spark, tmp_path, store, caplog
    ):
        def make_item(video_id, day):
            return {
                "id": video_id,
                "snapshot_date": day,
                "statistics": {"viewCount": "3"},
            }

        landing = tmp_path / "landing"
        (landing / "run_11.json").mkdir(parents=True)
        lines = [json.dumps(make_item(video_id, "2026-06-01")) for video_id in "ab"]
        (landing / "run_1.json").write_text("\n".join(lines))
        (landing / "run_2.json").write_text(json.dumps([make_item("a", "2026-06-02")]))
        (landing / "run_10.json").write_text(json.dumps(make_item("a", None)))
        (landing / "run_x.json").write_text("[]")
        assert main(["watch-runs", str(landing), store], spark) == 0

        expected = [
            ("1", "loaded", 0, 2),
            ("2", "loaded", 0, 1),
            ("10", "blocked", 1, 0),
        ]
        assert_rows_equal(self.log(spark, store), expected)
        assert (
            "run_x.json is not taken" in caplog.text
            and "11 is not whole" in caplog.text
        )

    def test_crashes_and_replayed_files_create_no_duplicates(
        self, spark, tmp_path, store, monkeypatch
    ):
        landing = tmp_path / "landing"

        def resume():
            return loads.start_snapshot_stream(spark, landing, store)

        for run_id, day_number in ((1, 5), (2, -400)):
            write_runs(
                b.table(
                    spark, "video_items", [b.item(run_id, run_id, "a", "3", day_number)]
                ),
                landing,
            )
            run_until_crash(monkeypatch, resume, after_publishing=run_id == 2)
            (part,) = Path(landing).glob(f"run_{run_id}.json/part-*")
            shutil.copy(part, part.with_name("part-again.json"))
            resume().awaitTermination()
        assert_rows_equal(
            self.log(spark, store), [("1", "loaded", 0, 1), ("2", "loaded", 0, 1)]
        )
        assert read_star_schema(spark, store).facts.count() == 2


def test_staged_batches_split_across_micro_batches_survive_crash(
    spark, odd_dir, monkeypatch
):
    staging = restore_staging_dir(spark, odd_dir)
    store = create_scratch_warehouse(spark, odd_dir)

    def resume():
        return loads.start_staged_stream(spark, staging, store, files_per_trigger=4)

    run_until_crash(monkeypatch, resume, after_publishing=False)
    resume().awaitTermination()
    assert_matches_sql(
        read_video_inventory(spark, store), odd_dir, streams_sql.STAGED_LOAD_STREAM
    )


def test_plain_staged_files_are_loaded_once_batch_is_complete(
    spark, tmp_path, empty_dir
):
    store = create_scratch_warehouse(spark, empty_dir)
    staged_files = {
        "fact_stats_1.json": json.dumps([b.staged_fact(None, None, "a")]),
        "dim_video_1.json": json.dumps(
            b.staged_video(None, None, "a", first_seen_at=None)
        ),
    }
    for name, text in staged_files.items():
        assert read_star_schema(spark, store).facts.isEmpty()
        (tmp_path / name).write_text(text)
        loads.start_staged_stream(spark, tmp_path, store).awaitTermination()
    assert_rows_equal(read_star_schema(spark, store).facts, [("a", b.day(1), 10, 1, 0)])


def test_staged_stream_loads_extract_with_multiple_topics_per_video(spark, tmp_path):
    input_dir = b.write_tables(
        tmp_path / "input",
        search_terms=[b.term(1, "IA"), b.term(2, "DATA")],
        search_pages=[b.search_page(1, 1, 1, ["a"]), b.search_page(2, 1, 2, ["a"])],
        video_items=[b.item(1, 1, "a", kind="discovery")],
    )
    store = create_scratch_warehouse(spark, input_dir)
    extract(spark, input_dir, tmp_path / "staging")
    loads.start_staged_stream(spark, tmp_path / "staging", store).awaitTermination()
    assert_rows_equal(
        read_star_schema(spark, store).links, [("a", "DATA"), ("a", "IA")]
    )
