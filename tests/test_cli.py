"""End-to-end CLI tests, from raw input to report output."""

import pytest

from tests import builders as b
from tests.compare import assert_rows_equal
from viewtide.cli import main


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def input_dir(tmp_path):
    return b.write_tables(
        tmp_path / "input",
        search_terms=[b.term(1, "IA")],
        search_pages=[b.search_page(1, 1, 1, ["a"])],
        video_items=[
            b.item(1, 1, "a", kind="discovery"),
            b.item(2, 2, "a", None, day_number=2),
        ],
    )


def test_manual_extract_validate_load_and_query(
    spark, run, input_dir, tmp_path, capsys
):
    staging, store, output = (
        tmp_path / name for name in ("staging", "store", "output")
    )
    assert run("validate", staging) == 1
    assert run("extract", input_dir, staging) == 0
    assert run("validate", staging) == 0
    assert (
        "1 catalog, 1 fact and 1 link records: 0 violation(s)"
        in capsys.readouterr().out
    )
    assert run("load", staging, store) == 1
    assert run("init", store) == 0
    assert run("load", staging, store) == 0
    assert run("run-query", "volume_by_topic_period", store, "--output", output) == 0
    assert_rows_equal(spark.read.parquet(str(output)), [("IA", "after", 1)])


def test_catch_up_fails_on_blocked_run_but_loads_other_runs(
    run, input_dir, tmp_path, capsys
):
    store = tmp_path / "store"
    assert run("init", store, "--history", input_dir, "--in-place") == 0
    assert run("catch-up", input_dir, store) == 1
    assert run("catch-up", input_dir, store) == 0
    assert run("log", store) == 0
    statement = "SELECT title FROM {dim_video} WHERE video_id = :id"
    assert run("sql", store, statement, "--bind", "id", "a") == 0
    stdout = capsys.readouterr().out
    assert "views_missing" in stdout and "title in run 1" in stdout


def test_streaming_query_publishes_table(run, input_dir, tmp_path, capsys):
    assert run("watch-items", "daily-views", input_dir, tmp_path / "live") == 0
    assert run("show", tmp_path / "live", "daily_views") == 0
    assert "2026-06-01" in capsys.readouterr().out


def test_rejects_unsupported_query_option(run, input_dir):
    with pytest.raises(SystemExit, match="takes no channel"):
        run("run-query", "topic_share", input_dir, "--channel", "A")
