"""Test the jobs that load discovery runs, snapshot runs and raw responses."""

import json

import pytest

from tests import builders as b
from tests.compare import assert_rows_equal, assert_star_equal, collect_rows
from viewtide.jobs import load, responses, runs
from viewtide.jobs.load import BlockedBatchError, read_load_log
from viewtide.sources.editions import Draft
from viewtide.sources.tables import read_star_schema
from viewtide.sources.warehouse import shallow_clone_warehouse, open_warehouse

NOW = b.at("2026-07-01")
EXISTING_TABLES = {
    "dim_video": [b.video("old")],
    "fact_video_stats": [b.fact("old", 0, views=1)],
}


def discovery_item(item_id, run_id, video_id, **overrides):
    return b.item(item_id, run_id, video_id, kind="discovery", **overrides)


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return b.write_tables(
        tmp_path_factory.mktemp("runs"),
        **EXISTING_TABLES,
        search_terms=[b.term(1, "IA")],
        search_pages=[
            b.search_page(1, 2, 1, ["old", "new"]),
            b.search_page(2, 3, 1, ["undated"]),
            b.search_page(3, 10, 1, ["new"]),
        ],
        video_items=[
            # Only "old" is in the catalog at run 1, so the invalid record for "new" is ignored.
            b.item(1, 1, "old", "99", day_number=0),
            b.item(2, 1, "new", None),
            discovery_item(3, 2, "old", views="2"),
            discovery_item(4, 2, "new", views="3"),
            discovery_item(5, 3, "undated", publishedAt=None),
            # Run 4 repeats the snapshot date for "old" and ignores the video from blocked run 3.
            b.item(6, 4, "old", "50"),
            b.item(7, 4, "new", "4", day_number=2),
            b.item(8, 4, "undated", "-1"),
            discovery_item(9, 10, "new", views="60", day_number=2, categoryId="1"),
        ],
    )


@pytest.fixture
def new_warehouse(spark, input_dir, tmp_path_factory):
    return lambda: shallow_clone_warehouse(
        spark, input_dir, tmp_path_factory.mktemp("store")
    ).root.path


@pytest.fixture(scope="module")
def all_at_once(spark, input_dir, tmp_path_factory):
    path = shallow_clone_warehouse(
        spark, input_dir, tmp_path_factory.mktemp("store")
    ).root.path
    return path, runs.load_runs(spark, input_dir, path, loaded_at=NOW)


def assert_same_tables(spark, path, other_path):
    assert_star_equal(
        read_star_schema(spark, path), read_star_schema(spark, other_path)
    )


def test_runs_are_applied_in_order(spark, all_at_once):
    path, entries = all_at_once
    assert [
        (e.name, e.status, e.videos_added, e.facts_added, e.views_added)
        for e in entries
    ] == [
        ("1", "loaded", 0, 0, 0),
        ("2", "loaded", 1, 2, 5),
        ("3", "blocked", 0, 0, 0),
        ("4", "loaded", 0, 1, 4),
        ("10", "loaded", 0, 0, 0),
    ]
    assert_rows_equal(
        read_star_schema(spark, path).catalog.select(
            "video_id", "title", "category_id", "first_seen_at"
        ),
        [
            ("old", "title in run 2", "27", b.at("2026-01-01")),
            ("new", "title in run 10", "28", NOW),
        ],
    )


def test_load_runs_is_idempotent(spark, input_dir, all_at_once):
    path, _ = all_at_once
    version_number = open_warehouse(spark, path).number
    assert runs.load_runs(spark, input_dir, path) == []
    assert open_warehouse(spark, path).number == version_number


def test_loads_late_arriving_rows_of_partially_loaded_run(spark, tmp_path):
    items = [
        b.item(1, 1, "old"),
        discovery_item(2, 2, "first"),
        discovery_item(3, 2, "second"),
    ]
    input_dir = b.write_tables(
        tmp_path / "input",
        dim_video=[b.video("old"), b.video("other")],
        search_terms=[b.term(1, "IA")],
        search_pages=[b.search_page(1, 2, 1, ["first"])],
        video_items=items,
    )
    path = shallow_clone_warehouse(spark, input_dir, tmp_path / "store").root.path

    def load_and_count_facts(**options):
        return [
            entry.facts_added
            for entry in runs.load_runs(spark, input_dir, path, **options)
        ]

    assert load_and_count_facts() == [1, 1]
    b.append_parquet_file(input_dir, "video_items", items)
    assert load_and_count_facts() == []
    b.append_parquet_file(input_dir, "video_items", [b.item(4, 1, "other")])
    b.append_parquet_file(
        input_dir, "search_pages", [b.search_page(2, 2, 1, ["second"], page_no=2)]
    )
    assert load_and_count_facts() == [1, 1]

    before_reload = read_star_schema(spark, path)
    assert load_and_count_facts(run_id=2) == [0]
    assert_star_equal(read_star_schema(spark, path), before_reload)


def test_incremental_load_resumed_after_crash_matches_single_load(
    spark, input_dir, all_at_once, new_warehouse, monkeypatch
):
    path = new_warehouse()
    monkeypatch.setattr(load, "MAX_BATCHES_PER_LOAD", 1)
    original_publish = Draft.publish

    def crash_on_second_load(draft):
        if draft.number == 3:
            raise OSError("crashed on purpose")
        return original_publish(draft)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Draft, "publish", crash_on_second_load)
        runs.load_runs(spark, input_dir, path, loaded_at=NOW)
    assert read_star_schema(spark, path).catalog.count() == 1

    assert runs.load_runs(spark, input_dir, path, loaded_at=NOW) == all_at_once[1][1:]
    assert_same_tables(spark, path, all_at_once[0])
    logs = [
        read_load_log(open_warehouse(spark, warehouse_path))
        for warehouse_path in (path, all_at_once[0])
    ]
    assert_rows_equal(logs[0], collect_rows(logs[1]))


def test_blocked_run_raises_with_violation_count_and_examples(
    spark, input_dir, new_warehouse
):
    path = new_warehouse()
    with pytest.raises(
        BlockedBatchError, match=r"discovery/3 blocked: 2 violation\(s\)"
    ) as exc_info:
        runs.run_discovery(spark, input_dir, path, run_id=3)
    assert "required: published_at = null for video undated" in str(exc_info.value)
    assert_same_tables(spark, path, input_dir)


def test_blocked_run_can_be_loaded_after_repair(spark, tmp_path, new_warehouse):
    path = new_warehouse()
    invalid_items = [b.item(item_id, 7, "old", None) for item_id in range(20)]
    with pytest.raises(BlockedBatchError) as exc_info:
        runs.run_snapshot(
            spark, b.write_tables(tmp_path / "a", video_items=invalid_items), path, 7
        )
    (blocked_entry,) = exc_info.value.entries
    assert (blocked_entry.violations, len(blocked_entry.examples)) == (20 + 19, 10)

    repaired_dir = b.write_tables(tmp_path / "b", video_items=[b.item(1, 7, "old")])
    assert runs.load_runs(spark, repaired_dir, path) == []
    assert [
        entry.facts_added for entry in runs.run_snapshot(spark, repaired_dir, path, 7)
    ] == [1]


def test_unknown_run_raises(spark, input_dir, new_warehouse):
    with pytest.raises(FileNotFoundError, match="no snapshot run 2"):
        runs.run_snapshot(spark, input_dir, new_warehouse(), run_id=2)


def test_response_backfill_is_idempotent_and_quarantines_malformed_pages(
    spark, tmp_path, new_warehouse
):
    body = json.dumps(
        {"items": [{"id": "old", "statistics": {"viewCount": 8}}, {"id": "other"}]}
    )
    # The second page is deliberately truncated.
    pages = [
        b.detail_page(1, 30, body),
        b.detail_page(2, 30, body[:-1]),
        b.detail_page(3, 31, body),
    ]
    input_dir = b.write_tables(tmp_path, detail_pages=pages)
    path = new_warehouse()
    entries = responses.backfill_responses(spark, input_dir, path)
    assert [(entry.status, entry.facts_added) for entry in entries] == [
        ("loaded", 1),
        ("loaded", 0),
    ]
    assert responses.backfill_responses(spark, input_dir, path) == []
    b.append_parquet_file(
        input_dir, "detail_pages", [b.detail_page(4, 30, body, day_number=2)]
    )
    (reloaded_entry,) = responses.backfill_responses(spark, input_dir, path)
    assert (reloaded_entry.name, reloaded_entry.facts_added) == ("30", 1)

    version = open_warehouse(spark, path)
    expected = [("old", b.day(day_number), 8, None, None, 30) for day_number in (1, 2)]
    assert_rows_equal(responses.read_recovered_facts(version), expected)
    assert_rows_equal(
        version.read(responses.UNREADABLE_TABLE).select("page_id", "body"),
        [(2, body[:-1])],
    )
