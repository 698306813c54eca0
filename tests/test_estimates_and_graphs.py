"""Test queries that have no SQL equivalent against exact values or brute-force results."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests import builders as b
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from viewtide.analysis import searches, sketches
from viewtide.plans import analysis, estimates
from viewtide.plans.common_sql import HITS, REPORT_ROWS, VIDEO_TAGS
from viewtide.settings import TOPICS


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(df, exact_rows, num_exact_cols):
    """Assert the first `num_exact_cols` columns match exactly and the rest are within 5% or 2."""
    estimated, exact_rows = sorted(collect_rows(df)), sorted(exact_rows)
    assert [row[:num_exact_cols] for row in estimated] == [
        row[:num_exact_cols] for row in exact_rows
    ]
    for row, exact in zip(estimated, exact_rows):
        assert row[num_exact_cols:] == pytest.approx(
            exact[num_exact_cols:], rel=0.05, abs=2
        )


def test_overview_counts(spark, data_dir):
    exact_sql = f"""
        WITH {REPORT_ROWS}
        SELECT coalesce(topic, '*'), coalesce(period, '*'), count(*), count(DISTINCT video_id),
               count(DISTINCT channel_title)
        FROM report_rows GROUP BY CUBE (topic, period) HAVING count(*) > 0"""
    assert_estimates_close(
        estimates.approx_overview_counts(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
        3,
    )


def test_weekly_reach(spark, data_dir):
    exact_sql = """
        SELECT day, count(DISTINCT nullif(id, '')) FILTER (snapshot_date = day),
               count(DISTINCT nullif(id, '')), count(DISTINCT nullif(snippet.channelId, ''))
        FROM (SELECT DISTINCT snapshot_date AS day FROM video_items)
        JOIN video_items ON snapshot_date BETWEEN day - 6 AND day GROUP BY day"""
    assert_estimates_close(
        estimates.approx_weekly_reach(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
        1,
    )


def test_view_quantiles(spark, data_dir):
    exact_sql = """
        SELECT snapshot_date, topic, list(view_count ORDER BY view_count)
        FROM fact_video_stats JOIN video_topic USING (video_id)
        WHERE view_count IS NOT NULL GROUP BY ALL"""
    estimated = sorted(collect_rows(estimates.approx_view_quantiles(spark, data_dir)))
    for row, (day, topic, views) in zip(
        estimated, sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == (day, topic, len(views))
        rank_tolerance = 0.005 * len(views) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(views, estimate) + 1, bisect_right(views, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(views)) <= rank_tolerance for rank in ranks
            )


def test_frequent_tags(spark, data_dir):
    sql = f"""
        WITH {VIDEO_TAGS}, linked AS (FROM video_topic JOIN dim_video USING (video_id))
        SELECT topic, tag, count(*), (SELECT count(*) FROM linked t WHERE t.topic = l.topic)
        FROM linked l JOIN video_tags USING (video_id) GROUP BY topic, tag"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, sql)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_frequent_tags(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.02 * total
    } <= estimated.keys()
    for key, (estimate, topic_total) in estimated.items():
        count, total = exact[key]
        assert topic_total == total and count >= 0.01 * total >= abs(estimate - count)


def test_frequent_tags_finds_heavy_hitters_among_many_rare_tags(spark):
    id_col = F.col("id")
    rare_tags = [F.concat(F.lit(f"rare {i} "), id_col) for i in range(8)]
    seeded_tags = [
        F.when(id_col % step == 0, f"one in {step}") for step in (3, 50, 101)
    ]
    videos_df = spark.range(30_000).select(
        id_col.alias("video_id"), F.array(*rare_tags, *seeded_tags).alias("tags")
    )
    result_df = sketches.frequent_tags(
        videos_df, videos_df.select("video_id", F.lit("IA").alias("topic"))
    )
    counts = dict(collect_rows(result_df.select("tag", "videos")))
    assert counts == pytest.approx({"one in 3": 10_000, "one in 50": 600}, abs=300)


def test_frequent_tags_handles_single_video_with_many_tags(spark):
    catalog_df = b.table(
        spark, "dim_video", [b.video("a", tags=list(map(str, range(1500))))]
    )
    result_df = sketches.frequent_tags(
        catalog_df, b.table(spark, "video_topic", [b.link("a")])
    )
    assert_rows_equal(result_df, [("IA", str(i), 1, 1) for i in range(1500)])


def test_completeness_estimates_population_from_independent_terms_run_twice(spark):
    rng = random.Random(19)
    population = [f"v{i}" for i in range(3000)]
    hits = [rng.sample(population, 50) for _ in range(40)]
    pages = [b.search_page(n, n // 40, n % 40, hits[n % 40]) for n in range(80)]
    terms_df = b.table(
        spark, "search_terms", [b.term(term_id, "IA") for term_id in range(40)]
    )
    (row,) = searches.completeness(
        terms_df, b.table(spark, "search_pages", pages)
    ).collect()
    assert row.videos < 0.6 * len(population)
    assert row.estimated_videos == pytest.approx(len(population), rel=0.1)


def test_search_term_cover(spark, data_dir):
    videos_by_term = brute_force.group_by_key(
        fetch_sql_rows(data_dir, f"WITH {HITS} SELECT term_id, video_id FROM kept_hits")
    )
    assert_rows_equal(
        analysis.search_term_cover(spark, data_dir),
        brute_force.greedy_set_cover(videos_by_term, 20),
    )


def test_topic_propagation(spark, data_dir):
    tags = fetch_sql_rows(data_dir, f"WITH {VIDEO_TAGS} SELECT * FROM video_tags")
    links = fetch_sql_rows(data_dir, "SELECT * FROM video_topic")
    expected = brute_force.propagated_scores(tags, links, TOPICS, steps=10)
    assert_rows_equal(analysis.topic_propagation(spark, data_dir), expected)
