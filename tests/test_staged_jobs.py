"""Test the staging area and the extract, validate and load jobs that use it."""

import json
import os

import pytest

from tests import builders as b
from tests.compare import assert_rows_equal, assert_star_equal
from viewtide.jobs import staged
from viewtide.jobs.load import BlockedBatchError
from viewtide.schemas import CATALOG_RECORD
from viewtide.sources.delivery import IncompleteBatchError
from viewtide.sources.staging import StagingArea
from viewtide.sources.tables import read_star_schema
from viewtide.sources.warehouse import create_warehouse


@pytest.fixture
def staging(tmp_path):
    (tmp_path / "staging").mkdir()
    return tmp_path / "staging"


@pytest.fixture
def store(spark, tmp_path):
    return create_warehouse(spark, tmp_path / "store").root.path


def write_json_array(staging_dir, kind, stamp, records):
    """Write records as an external tool would: a single JSON array without metadata fields."""
    metadata_fields = ("row_id", "file_stamp", "first_seen_at")
    payload = [
        {name: value for name, value in record.items() if name not in metadata_fields}
        for record in records
    ]
    path = staging_dir / f"{kind}_{stamp}.json"
    path.write_text(json.dumps(payload, indent=2, ensure_ascii=False), encoding="utf-8")
    return path


def write_staged_batch(staging_dir, stamp, videos=None, facts=None, links=None):
    write_json_array(
        staging_dir, "dim_video", stamp, videos or [b.staged_video(0, "", "a")]
    )
    write_json_array(
        staging_dir, "fact_stats", stamp, facts or [b.staged_fact(0, "", "a")]
    )
    write_json_array(
        staging_dir, "video_topic", stamp, links or [b.staged_link(0, "", "a")]
    )


def test_latest_file_of_each_kind_is_selected_by_name_not_mtime(spark, staging):
    write_staged_batch(staging, "20260101")
    os.utime(write_json_array(staging, "fact_stats", "20260102", []), (0, 0))
    assert StagingArea(spark, staging).newest_stamps() == [
        "20260101",
        "20260102",
        "20260101",
    ]
    assert staged.validate(spark, staging) == staged.ValidationResult(1, 0, 1, 0, [])


def make_json_lines(*view_counts):
    facts = [
        b.staged_fact(None, None, "a", f"2026-06-0{day}", views)
        for day, views in enumerate(view_counts, 1)
    ]
    return "".join(json.dumps(fact) + "\n\n" for fact in facts)


def test_incomplete_batch_raises_until_success_marker_exists(spark, staging, store):
    write_staged_batch(staging, "1")
    (staging / "fact_stats_2.json").mkdir()
    (staging / "fact_stats_2.json" / "part-0").write_text(make_json_lines(4, 5))
    for job in (staged.load_newest, staged.backfill):
        with pytest.raises(IncompleteBatchError, match="batch 2"):
            job(spark, staging, store)
    assert read_star_schema(spark, store).facts.count() == 1

    (staging / "fact_stats_2.json" / "_SUCCESS").touch()
    assert StagingArea(spark, staging).newest_stamps() == ["1", "2", "1"]
    assert staged.validate(spark, staging) == staged.ValidationResult(1, 2, 1, 0, [])


def test_validates_every_record_in_json_lines_file(spark, staging):
    write_staged_batch(staging, "1")
    (staging / "fact_stats_1.json").write_text(
        "\ufeff" + make_json_lines(1, 2, -5), encoding="utf-8"
    )
    example = "negative: view_count = -5 for video a (staged_facts, row 3)"
    assert staged.validate(spark, staging) == staged.ValidationResult(
        1, 3, 1, 1, [example]
    )


# These inputs are deliberately malformed.
@pytest.mark.parametrize(
    "text", ["[{}] x", "[{}]\n[{}]", "[{}", "[{},]", "{} {}", '{}\n{"a":', " "]
)
def test_malformed_file_raises(spark, staging, text):
    (staging / "video_topic_1.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD|whole JSON records|is empty"):
        StagingArea(spark, staging).read(["1"]).links.collect()


def test_json_array_load_preserves_file_order_and_is_idempotent(spark, staging, store):
    videos = [
        b.staged_video(0, "", "a", title=f"é{n}", category_id=str(n)) for n in range(50)
    ]
    write_staged_batch(staging, "1", videos)
    assert staged.load_newest(spark, staging, store).videos_added == 1
    before_reload = read_star_schema(spark, store)
    reload_entry = staged.load_newest(spark, staging, store)

    assert (
        reload_entry.videos_added,
        reload_entry.facts_added,
        reload_entry.links_added,
    ) == (0, 0, 0)
    assert_star_equal(read_star_schema(spark, store), before_reload)
    assert_rows_equal(
        read_star_schema(spark, store).catalog.select("title", "category_id"),
        [("é49", "0")],
    )


def test_single_violation_blocks_entire_batch(spark, staging, store):
    write_staged_batch(staging, "1", links=[b.staged_link(0, "", "a", "COOKING")])
    with pytest.raises(BlockedBatchError, match="topic = COOKING"):
        staged.load_newest(spark, staging, store)
    assert all(df.isEmpty() for df in read_star_schema(spark, store).tables().values())


def test_validation_lists_twenty_violations_and_counts_the_rest(spark, staging):
    write_staged_batch(staging, "1", facts=[b.staged_fact(0, "", "a")] * 24)
    result = staged.validate(spark, staging)
    assert (result.violations, len(result.examples), result.exit_code) == (23, 20, 1)
    assert str(result).endswith("and 3 more")


def test_missing_file_raises(spark, staging, store):
    write_json_array(staging, "dim_video", "1", [])
    with pytest.raises(FileNotFoundError, match="fact_stats"):
        staged.load_newest(spark, staging, store)


def test_type_mismatch_raises_instead_of_loading_null(spark, staging, store):
    write_staged_batch(
        staging, "1", facts=[b.staged_fact(0, "", "a", like_count="many")]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        staged.load_newest(spark, staging, store)
    assert read_star_schema(spark, store).catalog.isEmpty()


def test_backfill_processes_only_new_batches(spark, staging, store):
    write_staged_batch(staging, "1", facts=[b.staged_fact(0, "", "a", views=None)])
    write_staged_batch(staging, "2")
    entries = staged.backfill(spark, staging, store)
    assert [entry.status for entry in entries] == ["blocked", "loaded"]
    write_json_array(
        staging,
        "dim_video",
        "3",
        [b.staged_video(0, "", "a"), b.staged_video(0, "", "b")],
    )
    (entry,) = staged.backfill(spark, staging, store)
    assert (entry.name, entry.videos_added, entry.videos_matched) == ("3", 1, 1)


def test_extract_preserves_existing_files_and_writes_loadable_output(
    spark, tmp_path, staging, store
):
    title = 'a "quoted"\nline\u2028🤖'
    edge_case_fields = {
        "title": title,
        "channelTitle": "",
        "channelId": None,
        "tags": [None, ""],
    }
    input_dir = b.write_tables(
        tmp_path / "input",
        search_terms=[b.term(1, "DATA")],
        search_pages=[b.search_page(1, 1, 1, ["a"])],
        video_items=[
            b.item(1, 1, "a", kind="discovery", **edge_case_fields),
            b.item(2, 2, "unasked", kind="discovery"),
        ],
    )
    assert (
        staged.extract(spark, input_dir, staging, run_id=1, region="FR", stamp="1")
        == "1"
    )
    part_files = staging.glob("dim_video_1.json/part-*")
    (line,) = [
        line for part_file in part_files for line in part_file.read_bytes().splitlines()
    ]
    assert json.loads(line).keys() >= set(CATALOG_RECORD.names)
    with pytest.raises(FileExistsError):
        staged.extract(spark, input_dir, staging, stamp="1")
    staged.load_newest(spark, staging, store)
    catalog_df = read_star_schema(spark, store).catalog.select(
        "title", "channel_title", "region", "tags"
    )
    assert_rows_equal(catalog_df, [(title, "", "FR", [None, ""])])

    # The latest run has no search results. Its empty files must supersede the previous run's files.
    stamp = staged.extract(spark, input_dir, staging)
    assert StagingArea(spark, staging).stamps() == ["1", stamp]
    assert staged.validate(spark, staging) == staged.ValidationResult(0, 0, 0, 0, [])
