"""Tests for inbox ingestion, blocked-run recovery and catalog reports. Invalid input is intentional."""

import json

import pytest

from tests import builders as b
from tests.compare import assert_rows_equal, collect_rows
from viewtide.cli import main
from viewtide.jobs import catalog_reports, inbox, quarantine, runs
from viewtide.plans.registry import QUERIES
from viewtide.plans.workbench import create_scratch_warehouse
from viewtide.sources.editions import Draft, get_latest_version
from viewtide.sources.files import Folder
from viewtide.sources.inbox import write_pages, read_pages
from viewtide.sources.tables import read_star_schema
from viewtide.sources.warehouse import open_warehouse

EXISTING_TABLES = {"dim_video": list(map(b.video, "abc"))}


def make_response(**view_counts):
    items = [
        {"id": video_id, "statistics": {"viewCount": n}}
        for video_id, n in view_counts.items()
    ]
    return json.dumps({"items": items})


class TestInbox:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return create_scratch_warehouse(
            spark, b.write_tables(tmp_path / "tables", **EXISTING_TABLES)
        )

    @pytest.fixture
    def folder(self, tmp_path):
        return tmp_path / "the inbox"

    @pytest.fixture
    def save(self, folder):
        def write_file(filename, body, under="run_id=7/snapshot_date=2026-06-01"):
            (folder / under).mkdir(parents=True, exist_ok=True)
            (folder / under / filename).write_text(body)

        return write_file

    def test_loads_late_arriving_pages_incrementally(
        self, spark, store, folder, save, monkeypatch
    ):
        def run_load():
            reports = inbox.load_inbox(spark, folder, store)
            return [
                (report.pages, report.entry.status, report.entry.facts_added)
                for report in reports
            ]

        save("1", make_response(a=5))
        assert (run_load(), run_load()) == ([(1, "loaded", 1)], [])

        save("page 2.json", make_response(b="6", unknown=None))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Draft, "publish", lambda draft: 1 / 0)
            run_load()
        assert run_load() == [(2, "loaded", 1)]

        save("3", make_response(c=-1))
        assert main(["load-inbox", str(folder), store], spark) == 1
        facts_df = read_star_schema(spark, store).facts.select(
            "video_id", "snapshot_date", "view_count"
        )
        assert_rows_equal(facts_df, [("a", b.day(1), 5), ("b", b.day(1), 6)])

    def test_reports_skipped_files(self, spark, store, folder, save, caplog):
        save("good", make_response(a=5))
        save("empty é", "")
        save("cut off", make_response(b=6)[:-1])
        save("_unfinished", "{")
        save("undated", make_response(c=7), under="run_id=7")
        save("stray", make_response(c=7), under=".")
        (report,) = inbox.load_inbox(spark, folder, store)
        inbox.load_inbox(spark, folder, store, run_id=7)

        assert (report[1:], report.entry.facts_added) == ((4, 2, 1), 1)
        assert "stray is not taken" in caplog.text
        partition_path = "run_id=7/snapshot_date=2026-06-01"
        assert_rows_equal(
            open_warehouse(spark, store).read(inbox.SKIPPED_FILES_TABLE).drop("run_id"),
            [
                (f"{partition_path}/empty é", "unreadable"),
                (f"{partition_path}/cut off", "unreadable"),
                ("run_id=7/undated", "misplaced"),
            ],
        )

    def test_packs_small_files_into_few_partitions(
        self, spark, folder, save, configure
    ):
        configure({"spark.sql.files.maxPartitionBytes": "16m"})
        parallelism = spark.sparkContext.defaultParallelism
        for i in range(40 * parallelism):
            save(str(i), make_response(a=i))
        pages_df = read_pages(Folder(spark, folder), ["run_id=7"])
        assert pages_df.count() == 40 * parallelism
        assert pages_df.rdd.getNumPartitions() <= 3 * parallelism

    def test_writes_one_file_per_page_containing_only_the_body(self, spark, folder):
        bodies = [None, "", '{\r\n"é": 1}', make_response(a=5), make_response(a=5)]
        partition_values = {"run_id": 7, "snapshot_date": b.day(1)}
        pages = [
            partition_values | {"page_id": page_id, "body": body}
            for page_id, body in enumerate(bodies)
        ]
        for _ in range(2):
            write_pages(b.table(spark, "detail_pages", pages), str(folder))
        files = (folder / "run_id=7/snapshot_date=2026-06-01").iterdir()
        written_bodies = sorted(file.read_bytes().decode() for file in files)
        assert written_bodies == sorted(body or "" for body in bodies)


def test_recovery_loads_valid_items_and_quarantines_invalid_items_once(spark, tmp_path):
    items = [
        b.item(1, 1, "a", "lots", likeCount="-2"),
        b.item(2, 1, "a", "5"),
        b.item(3, 1, "b", "6"),
        b.item(4, 1, "c", "7"),
        b.item(5, 2, "c", "8"),
        b.item(6, 3, "b", "9"),
        b.item(7, 3, "c", None),
    ]
    input_dir = b.write_tables(tmp_path, **EXISTING_TABLES, video_items=items * 2)
    warehouse_dir = create_scratch_warehouse(spark, input_dir)
    runs.load_runs(spark, input_dir, warehouse_dir)
    assert main(["salvage", input_dir, warehouse_dir], spark) == 0
    assert quarantine.recover_blocked_runs(spark, input_dir, warehouse_dir) == []

    b.append_parquet_file(input_dir, "video_items", [b.item(8, 3, "a", "4")])
    runs.load_runs(spark, input_dir, warehouse_dir)
    quarantine.recover_blocked_runs(spark, input_dir, warehouse_dir)
    version = open_warehouse(spark, warehouse_dir)
    outcomes = dict(
        collect_rows(
            quarantine.recovery_outcomes(version, input_dir)["item_id", "outcome"]
        )
    )
    assert outcomes == dict.fromkeys((1, 2, 7), "quarantined") | {
        3: "added",
        4: "present",
        6: "present",
        8: "added",
    }
    assert_rows_equal(
        version.read(quarantine.QUARANTINE_TABLE)[
            "item_id", "statistics.viewCount", "rules"
        ],
        [
            (1, "lots", "negative,views_missing"),
            (2, "5", "duplicate"),
            (7, None, "views_missing"),
        ],
    )
    facts_df = read_star_schema(spark, warehouse_dir).facts
    assert_rows_equal(
        facts_df["video_id", "view_count"], [("a", 4), ("b", 6), ("c", 8)]
    )


def test_all_catalog_reports_reflect_newly_loaded_video(spark, tmp_path):
    input_dir = b.write_tables(
        tmp_path / "input",
        publication_windows=[{"window_id": 1}],
        search_terms=[b.term(1, "IA")],
        search_pages=[b.search_page(1, 1, 1, ["new"])],
        video_items=[
            b.item(1, 1, "new", kind="discovery", title="machine learning"),
            b.item(2, 2, "new", None, day_number=2, channelId=None),
        ],
        staged_facts=[b.staged_fact(1, "s", "new")],
    )
    warehouse_dir = create_scratch_warehouse(spark, input_dir)
    output_dir = str(tmp_path / "reports")

    def compute_report_metrics():
        assert main(["check-catalog", warehouse_dir, input_dir, output_dir], spark) == 0
        summary_df = catalog_reports.summarize_reports(
            get_latest_version(spark, output_dir)
        )
        return [metric for _, metric in collect_rows(summary_df["report", "figure"])]

    assert compute_report_metrics() == [0, 0, 1, 0, 0, 1, 1]
    runs.load_runs(spark, input_dir, warehouse_dir)
    version_number = open_warehouse(spark, warehouse_dir).number
    assert compute_report_metrics() == [1, 1, 0, 1, 1, 1, 0]
    assert open_warehouse(spark, warehouse_dir).number == version_number
    for report_name in catalog_reports.REPORTS:
        standalone_df = QUERIES[report_name](
            spark, input_dir, warehouse_dir=warehouse_dir
        )
        assert_rows_equal(
            standalone_df,
            collect_rows(get_latest_version(spark, output_dir).read(report_name)),
        )
