"""Test report semantics on a warehouse small enough to verify by hand."""

import pytest

from tests import builders as b
from tests.compare import assert_rows_equal, collect_rows
from viewtide.jobs.dashboard import CONTROL_COLUMNS, refresh_dashboard
from viewtide.plans import reports
from viewtide.sources.editions import get_latest_version


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return b.write_tables(
        tmp_path_factory.mktemp("reports"),
        dim_video=[
            b.video("both", title="Maps", channel_title="A", duration_sec=9),
            b.video(
                "twin",
                title="Maps",
                channel_title="A",
                channel_id="c2",
                duration_sec=27,
            ),
            b.video("hidden", channel_title="B", published_at=b.at("2022-11-30")),
            b.video("nameless", channel_title=None),
            b.video("unlinked"),
            b.video("unmeasured"),
        ],
        fact_video_stats=[
            b.fact("both", 2, 100, likes=None),
            b.fact("both", 1, 90, likes=5),
            b.fact("twin", 1, 1),
            b.fact("hidden", 1, 7),
            b.fact("hidden", 3, None),
            b.fact("nameless", 2, 500),
            b.fact("unlinked", 2, 1000),
        ],
        video_topic=[
            b.link("both", "IA"),
            b.link("both", "DATA"),
            b.link("twin", "IA"),
            b.link("hidden", "IA"),
            b.link("nameless", "GEOMATIQUE"),
            b.link("unmeasured", "IA"),
        ],
    )


def test_latest_snapshot_returns_entire_row_including_nulls(spark, data_dir):
    latest = {
        row[0]: row[1:]
        for row in collect_rows(reports.latest_snapshot(spark, data_dir))
    }
    assert latest["both"] == (b.day(2), 100, None, 0)
    assert latest["hidden"] == (b.day(3), None, 1, 0)


def test_overview_counts_video_once_in_total_and_once_per_topic_in_periods(
    spark, data_dir
):
    assert_rows_equal(
        reports.overview_kpis(spark, data_dir), [(4, 2, 4, 1, "DATA,GEOMATIQUE,IA")]
    )


def test_channel_stats_group_by_title_and_sum_over_video_topic_rows(spark, data_dir):
    expected = [("A", 2, 201, 100.0, 0.2), ("B", 1, 0, None, 1.5)]
    assert_rows_equal(reports.channel_stats(spark, data_dir), expected)
    assert_rows_equal(reports.channel_kpis(spark, data_dir, channel="B"), expected[1:])


def test_medians_interpolate_and_are_null_without_values(spark, data_dir):
    medians_df = reports.median_views_by_topic_period(spark, data_dir).where(
        "topic = 'IA'"
    )
    assert_rows_equal(medians_df, [("IA", "before", 50.5), ("IA", "after", None)])


def test_daily_totals_are_sorted_by_date_and_include_unlinked_videos(spark, data_dir):
    assert collect_rows(reports.total_views_by_day(spark, data_dir)) == [
        (b.day(1), 98, 1, True),
        (b.day(2), 1600, 2, True),
        (b.day(3), None, 3, True),
    ]


def test_list_reports_are_sorted(spark, data_dir):
    topics = collect_rows(reports.distinct_topics(spark, data_dir))
    assert topics == [("DATA",), ("GEOMATIQUE",), ("IA",)]
    channels = collect_rows(reports.top_channels(spark, data_dir))
    assert [row[:2] for row in channels] == [(1, "A"), (2, "B")]
    history = collect_rows(reports.video_history(spark, data_dir, video_id="both"))
    assert [row[1:4] for row in history] == [(1, b.day(1), 90), (2, b.day(2), 100)]


def test_titles_by_views_breaks_ties_by_id_and_topic(spark, data_dir):
    ranked_df = reports.titles_by_views(spark, data_dir, channel="A")
    expected = [(1, "both", "DATA"), (2, "both", "IA"), (3, "twin", "IA")]
    assert_rows_equal(ranked_df.select("place", "video_id", "topic"), expected)


def test_duplicate_title_resolves_to_lowest_video_id(spark, data_dir):
    card_df = reports.video_card(spark, data_dir, title="Maps")
    assert_rows_equal(
        card_df.select("video_id", "topic", "candidates"), [("both", "DATA", 2)]
    )
    assert reports.video_card(spark, data_dir, title="Maps", channel="B").isEmpty()


def test_empty_topic_filter_matches_nothing_and_none_matches_all(spark, data_dir):
    assert reports.filter_topics(spark, data_dir, topics=[]).isEmpty()
    assert reports.filter_topics(spark, data_dir, topics=None).count() == 5


def test_dashboard_refresh_replaces_all_reports_unless_empty(spark, data_dir, tmp_path):
    output_dir = str(tmp_path)
    first_version = refresh_dashboard(spark, data_dir, output_dir)
    refresh_dashboard(
        spark, data_dir, output_dir, cutoff=b.at("2000-01-01"), topics=["IA"]
    )
    assert refresh_dashboard(spark, data_dir, output_dir, topics=["ia"]) is None

    latest_version = get_latest_version(spark, output_dir)
    assert latest_version.tables.keys() == CONTROL_COLUMNS.keys()
    assert_rows_equal(
        latest_version.read("volume_by_topic_period"), [("IA", "after", 3)]
    )
    assert latest_version.read("total_views_by_day").count() == 3
    assert first_version.read("volume_by_topic_period").count() == 4
