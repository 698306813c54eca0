"""Test query boundary conditions on small inputs against hand-computed results."""

from datetime import date

import pytest

from tests import builders as b
from tests.compare import assert_rows_equal
from viewtide.plans import analysis, reports

LAST_MOMENT_BEFORE = "2022-11-29 23:59:59.999999"
CUTOFF = "2022-11-30"


@pytest.fixture
def check(spark, tmp_path_factory):
    def assert_query_result(query, tables, expected, **options):
        data_dir = b.write_tables(tmp_path_factory.mktemp("hand"), **tables)
        assert_rows_equal(query(spark, data_dir, **options), expected)

    return assert_query_result


def make_star_from_videos(*videos):
    """Build a star schema from (publish time, topics, catalog overrides) with IDs v0, v1, etc."""
    tables = {"dim_video": [], "fact_video_stats": [], "video_topic": []}
    for i, (published_at, topics, *overrides) in enumerate(videos):
        video_id = f"v{i}"
        tables["dim_video"].append(
            b.video(video_id, published_at=b.at(published_at), **dict(*overrides))
        )
        tables["fact_video_stats"].append(b.fact(video_id, 1))
        tables["video_topic"] += [b.link(video_id, topic) for topic in topics.split()]
    return tables


def measured(*facts):
    return {"fact_video_stats": [b.fact(*fact) for fact in facts]}


def channel(title):
    return {"channel_title": title}


class TestPublication:
    def test_rates_start_in_2015_and_use_inclusive_date_ranges(self, check):
        tables = make_star_from_videos(
            ("2014-12-31 23:59:59", "IA"),
            ("2015-01-01", "IA GEOMATIQUE"),
            (LAST_MOMENT_BEFORE, "GEOMATIQUE"),
            (CUTOFF, "IA GEOMATIQUE DATA"),
            ("2022-12-09", "IA"),
        )
        expected = [
            ("IA", 1, 2, 1 / 2890, 0.2, 578.0, 4.0),
            ("GEOMATIQUE", 2, 1, 2 / 2890, 0.1, 144.5, 1.0),
            ("DATA", 0, 1, 0.0, 0.1, None, None),
        ]
        check(analysis.publication_rate_change, tables, expected)

    def test_growth_sensitivity_leaves_one_channel_out(self, check):
        tables = make_star_from_videos(
            ("2020-01-01", "IA DATA", channel("A")),
            ("2024-01-01", "IA", channel("A")),
            *[("2024-01-01", "IA", channel("B"))] * 2,
            ("2020-01-01", "IA", channel(None)),
        )
        expected = [
            ("IA", 4, 0.75, 2, 0.25, 0.5, 1.0),
            ("DATA", 1, 0.0, 1, None, None, None),
        ]
        check(analysis.volume_growth_sensitivity, tables, expected)

    def test_moving_average_uses_twelve_month_window(self, check):
        tables = make_star_from_videos(
            *[("2021-01-31 23:59:59", "IA")] * 3, ("2022-01-01", "IA")
        )
        empty_months = [
            ("IA", date(2021, month, 1), 0, 3, 3 / month, None)
            for month in range(2, 13)
        ]
        first_month = ("IA", date(2021, 1, 1), 3, 3, 3.0, None)
        last_month = ("IA", date(2022, 1, 1), 1, 4, 1 / 12, -2)
        check(
            analysis.monthly_volume_trend,
            tables,
            [first_month, *empty_months, last_month],
        )

    def test_topic_overlap_counts_each_pair_within_its_period(self, check):
        tables = make_star_from_videos(
            (CUTOFF, "IA DATA GEO"), (CUTOFF, "IA"), (LAST_MOMENT_BEFORE, "DATA")
        )
        expected = [
            ("after", "DATA", "GEO", 1, 1, 1.0),
            ("after", "DATA", "IA", 1, 2, 0.5),
            ("after", "GEO", "IA", 1, 2, 0.5),
        ]
        check(analysis.topic_overlap, tables, expected)

    def test_channel_cohort_year_is_assigned_per_topic(self, check):
        tables = make_star_from_videos(
            ("2020-12-31 23:59:59", "IA", channel("A")),
            ("2020-01-01", "IA", channel("")),
            *[("2021-01-01", "IA DATA", channel("A"))] * 2,
            ("2019-01-01", "IA", channel(None)),
        )
        expected = [
            ("IA", 2020, 2020, 2, 2, 1.0),
            ("IA", 2020, 2021, 2, 1, 0.5),
            ("DATA", 2021, 2021, 2, 1, 1.0),
        ]
        check(analysis.channel_entry_cohorts, tables, expected)

    def test_upload_interval_is_assigned_to_period_of_later_video(self, check):
        timestamps = ["2022-11-26", "2022-11-26", "2022-11-27 12:00", CUTOFF]
        tables = make_star_from_videos(
            *[(ts, "") for ts in timestamps], (CUTOFF, "", {"channel_id": None})
        )
        expected = [("c1", "before", 2, 0.75, 1.5), ("c1", "after", 1, 2.5, 2.5)]
        check(analysis.channel_upload_cadence, tables, expected)

    def test_rising_tags_deduplicates_per_video_and_requires_three_videos(self, check):
        tables = make_star_from_videos(
            (LAST_MOMENT_BEFORE, "IA", {"tags": ["old"]}),
            (CUTOFF, "IA", {"tags": [" New", "new ", "old", "rare", "RARE", None, ""]}),
            (CUTOFF, "IA", {"tags": ["NEW", "old", "rare"]}),
            (CUTOFF, "IA", {"tags": ["new"]}),
        )
        expected = [("IA", 1, "new", 0, 3, 4.0), ("IA", 2, "old", 1, 2, 1.5)]
        check(analysis.rising_tags, tables, expected)


class TestAudienceAndHistory:
    def test_age_is_at_least_one_day_and_null_views_are_excluded(self, check):
        tables = make_star_from_videos(
            ("2026-06-01 20:00", "IA"), ("2026-05-28 23:59", "IA"), (CUTOFF, "IA")
        )
        tables |= measured(("v0", 1, 10), ("v1", 1, 80), ("v2", 1, 5), ("v2", 2, None))
        check(analysis.age_adjusted_views, tables, [("IA", "after", 2, 2.5, 15.0)])

    def test_medium_bucket_is_inclusive_and_rates_skip_null_counters_and_zero_views(
        self, check
    ):
        durations = [239, 240, 1200, 1201, None]
        tables = make_star_from_videos(
            *[(CUTOFF, "IA", {"duration_sec": duration}) for duration in durations]
        )
        counters = [(10, 1, 2), (100, 5, 1), (300, None, 7), (0, 9, 9), (4, 0, None)]
        tables |= measured(
            *[(f"v{i}", 1, *counts) for i, counts in enumerate(counters)]
        )
        expected = [
            ("IA", "after", "short", 1, 0, 0.1, 0.2),
            ("IA", "after", "medium", 2, 1, 0.05, 0.02),
            ("IA", "after", "long", 1, 0, None, None),
            ("IA", "after", "unknown", 1, 0, 0.0, None),
        ]
        check(analysis.engagement_by_duration, tables, expected)

    def test_gains_span_gaps_and_may_be_negative_or_null(self, check):
        tables = measured(
            ("a", 1, 10, 5, 1), ("a", 5, 4, None, 3), ("a", 6, None, 7, 3), ("b", 6)
        )
        expected = [
            ("a", b.day(5), 4, -6, None, 2, -1.5),
            ("a", b.day(6), 1, None, None, 0, None),
        ]
        check(analysis.daily_counter_gains, tables, expected)

    def test_gain_spanning_null_sunday_snapshot_is_assigned_to_next_week(self, check):
        tables = make_star_from_videos((CUTOFF, "IA"))
        views_by_day = {1: 10, 2: 15, 6: 13, 7: None, 8: 40}
        tables |= measured(*[("v0", *snapshot) for snapshot in views_by_day.items()])
        expected = [(b.day(1), "IA", "after", 1, 3), (b.day(8), "IA", "after", 1, 27)]
        check(analysis.weekly_topic_gains, tables, expected)

    def test_trending_requires_snapshot_exactly_one_week_earlier(self, check):
        tables = make_star_from_videos(*[(CUTOFF, "IA")] * 4)
        earlier_facts = [("v0", 1, 9), ("v1", 1, 5), ("v2", 2, 0), ("v3", 1, 9)]
        tables |= measured(
            *earlier_facts, ("v0", 8, 7), ("v1", 8, 5), ("v2", 8, 99), ("v3", 8, 7)
        )
        ranked_rows = [(1, "v1", 0, 5), (2, "v0", -2, 7), (3, "v3", -2, 7)]
        check(
            analysis.trending_videos,
            tables,
            [(b.day(8), "IA", *row) for row in ranked_rows],
        )

    def test_medians_forward_fill_latest_snapshot_even_if_null(self, check):
        tables = make_star_from_videos(*[(CUTOFF, "IA")] * 3)
        tables |= measured(("v0", 1, 10), ("v1", 1, 21), ("v1", 3, None), ("v2", 3, 40))
        expected = [
            (b.day(1), "IA", "after", 2, 15.5),
            (b.day(3), "IA", "after", 3, 25.0),
        ]
        check(analysis.median_views_as_of_day, tables, expected)

    def test_coverage_ignores_snapshots_before_first_seen_date(self, check):
        first_seen_at = b.at("2026-06-02 23:59")
        videos = [
            b.video("a", first_seen_at=None),
            b.video("b", first_seen_at=first_seen_at),
        ]
        tables = {"dim_video": videos} | measured(("a", 1, None), ("b", 1), ("b", 3))
        expected = [(b.day(1), 1, 1, 1.0), (b.day(2), 2, 0, 0.0), (b.day(3), 2, 1, 0.5)]
        check(analysis.snapshot_coverage, tables, expected)

    def test_gaps_start_after_first_snapshot_and_may_be_ongoing(self, check):
        tables = measured(("a", 1), ("a", 2, None), ("a", 5), ("b", 6))
        expected = [
            ("a", b.day(3), b.day(4), 2, False),
            ("a", b.day(6), b.day(6), 1, True),
        ]
        check(analysis.snapshot_gaps, tables, expected)


class TestCollection:
    def test_drift_uses_latest_complete_item_and_null_safe_comparison(self, check):
        items = [
            b.item(9, 1, "a", day_number=1),
            b.item(2, 2, "a", day_number=2, title=None),
            b.item(3, 3, "a", day_number=3, content_details=None),
        ]
        observed_at = b.at("2026-06-02 06:00")
        expected = [
            ("a", "title", "title of a", None, observed_at, True),
            ("a", "category_id", "27", "28", observed_at, False),
        ]
        check(
            analysis.catalog_drift,
            {"dim_video": [b.video("a")], "video_items": items},
            expected,
        )

    def test_quota_counts_one_call_per_fifty_items_and_ignores_duplicates(self, check):
        tables = {
            "video_items": [
                b.item(item_id, 1 + item_id // 51, "a") for item_id in range(101)
            ]
            * 2,
            "search_pages": [b.search_page(1, 1, 1, None)] * 2,
            "detail_pages": [b.detail_page(1, 3, None)] * 2,
        }
        check(
            analysis.quota_usage, tables, [(1, 1, 2, 102), (2, 0, 1, 1), (3, 0, 1, 1)]
        )

    def test_term_yield_counts_only_first_hundred_hits(self, check):
        pages = [
            b.search_page(1, 1, 1, ["known"] * 50),
            b.search_page(2, 1, 1, ["known"] * 49 + ["shared"], page_no=2),
            b.search_page(3, 1, 1, ["beyond"], page_no=3),
            b.search_page(4, 1, 2, ["shared", "beyond"]),
        ]
        terms = [b.term(term_id, "IA") for term_id in (1, 2, 3)]
        tables = {
            "dim_video": [b.video("known")],
            "search_terms": terms,
            "search_pages": pages,
        }
        expected = [
            (1, "IA", 300, 2, 1, 1),
            (2, "IA", 100, 2, 2, 1),
            (3, "IA", 0, 0, 0, 0),
        ]
        check(analysis.search_term_yield, tables, expected)

    def test_rank_changes_use_first_occurrence_and_include_empty_searches(self, check):
        hits_by_run = {1: list("aabc"), 4: list("bda"), 5: []}
        pages = [
            b.search_page(run_id, run_id, 1, hits)
            for run_id, hits in hits_by_run.items()
        ]
        expected = [(4, 1, 1, 1, 1, 1, 2, 2.0), (5, 1, 1, 4, 0, 3, 0, None)]
        check(analysis.search_rank_changes, {"search_pages": pages}, expected)

    def test_repeating_truncated_search_does_not_make_it_complete(self, check):
        pages = [
            b.search_page(
                10 * run_id + n,
                run_id,
                1,
                [f"v{n}.{k}" for k in range(50)],
                page_no=n + 1,
            )
            for run_id in (1, 2)
            for n in range(10)
        ]
        tables = {"search_terms": [b.term(1, "IA")], "search_pages": pages}
        check(
            analysis.discovery_completeness,
            tables,
            [("IA", 1, 2, 2, 1, 100, 500, 500.0, 0.2)],
        )


class TestReports:
    # The last video has no snapshot, so it produces no report rows.
    TABLES = make_star_from_videos(
        ("2020-12-31 23:59:59", "IA DATA", channel("A")),
        ("2022-01-01", "IA", channel("A")),
        ("2022-06-01", "ia", channel("a ")),
        ("2022-06-01", "IA", channel(None)),
        ("2021-01-01", "IA", channel("A")),
    ) | measured(("v0", 1, 5), ("v1", 1, 99), ("v1", 2, None), ("v2", 1), ("v3", 1))

    def test_yearly_volume_uses_utc_and_omits_empty_years(self, check):
        expected = [
            (2020, "IA", 1),
            (2020, "DATA", 1),
            (2022, "IA", 2),
            (2022, "ia", 1),
        ]
        check(reports.volume_by_year_topic, self.TABLES, expected)
        expected = [("A", 2020, 2), ("A", 2022, 1), ("a ", 2022, 1)]
        check(reports.channel_volume_by_year, self.TABLES, expected)

    def test_shares_count_each_video_once_per_topic(self, check):
        check(
            reports.topic_share,
            self.TABLES,
            [("IA", 3, 0.6), ("DATA", 1, 0.2), ("ia", 1, 0.2)],
        )
        expected = [
            ("A", "IA", 2, 2 / 3),
            ("A", "DATA", 1, 1 / 3),
            ("a ", "ia", 1, 1.0),
        ]
        check(reports.channel_topic_mix, self.TABLES, expected)

    @pytest.mark.parametrize("limit", [20, 5000])
    def test_top_videos_ranks_each_video_topic_pair_with_null_views_last(
        self, check, limit
    ):
        def get_top_videos(spark, data_dir):
            top_videos_df = reports.channel_top_videos(spark, data_dir, limit=limit)
            return top_videos_df.select(
                "channel_title", "place", "video_id", "topic", "view_count"
            )

        channel_a_rows = [
            (1, "v0", "DATA", 5),
            (2, "v0", "IA", 5),
            (3, "v1", "IA", None),
        ]
        check(
            get_top_videos,
            self.TABLES,
            [*[("A", *row) for row in channel_a_rows], ("a ", 1, "v2", "ia", 10)],
        )

    def test_long_format_history_keeps_null_counters(self, check):
        metrics = {"views": 7, "likes": None, "comments": 0}
        expected = [("a", b.day(1), *metric) for metric in metrics.items()]
        check(
            reports.video_history_long, measured(("a", 1, *metrics.values())), expected
        )

    def test_trend_requires_two_snapshots_regardless_of_counter_values(self, check):
        tables = measured(("a", 1), ("a", 9, None), ("b", 2))
        tables["dim_video"] = list(map(b.video, "abc"))
        expected = [
            ("a", 2, b.day(1), b.day(9), True),
            ("b", 1, b.day(2), b.day(2), False),
            ("c", 0, None, None, False),
        ]
        check(reports.trend_ready_series, tables, expected)
