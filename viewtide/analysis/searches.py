"""Search quota usage, yield, coverage and ranking changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.text import filter_non_empty
from viewtide.operators.cover import greedy_cover
from viewtide.operators.discovery import deduplicate_hits, aggregate_search_results
from viewtide.operators.merge import union_by_name
from viewtide.settings import (
    DETAIL_CALL_UNITS,
    HITS_PER_SEARCH,
    IDS_PER_REQUEST,
    SEARCH_CALL_UNITS,
)


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def _term_videos(pages: DataFrame) -> DataFrame:
    return (
        deduplicate_hits(aggregate_search_results(pages))
        .select("term_id", "video_id")
        .distinct()
    )


def quota_usage(
    search_pages: DataFrame, items: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Count API calls and quota units per run. Invalid responses cost quota; duplicates do not."""
    page_count = F.count_distinct("page_id")
    request_count = F.ceil(F.count_distinct("item_id") / IDS_PER_REQUEST)
    call_counts = [
        search_pages.groupBy("run_id").agg(page_count.alias("search_calls")),
        items.groupBy("run_id").agg(request_count.alias("detail_calls")),
        detail_pages.groupBy("run_id").agg(page_count.alias("detail_calls")),
    ]
    units = (
        F.col("search_calls") * SEARCH_CALL_UNITS
        + F.col("detail_calls") * DETAIL_CALL_UNITS
    )
    return (
        union_by_name(call_counts)
        .groupBy("run_id")
        .agg(_sum_or_zero("search_calls"), _sum_or_zero("detail_calls"))
        .withColumn("quota_units", units)
    )


def term_yield(terms: DataFrame, pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each term's quota cost and its counts of total, uncataloged and exclusive videos."""
    term_videos = _term_videos(pages.join(terms, "term_id", "left_semi"))
    exclusive_videos = (
        term_videos.groupBy("video_id")
        .agg(F.count("*").alias("terms"), F.min("term_id").alias("term_id"))
        .where(F.col("terms") == 1)
    )
    videos_by_metric = {
        "videos": term_videos,
        "new_videos": term_videos.join(catalog, "video_id", "left_anti"),
        "sole_videos": exclusive_videos,
    }
    cost = (F.count_distinct("page_id") * SEARCH_CALL_UNITS).alias("quota_units")
    indicator_dfs = [
        df.select("term_id", F.lit(1).alias(name))
        for name, df in videos_by_metric.items()
    ]
    metrics = (
        union_by_name([pages.groupBy("term_id").agg(cost), *indicator_dfs])
        .groupBy("term_id")
        .agg(*map(_sum_or_zero, ["quota_units", *videos_by_metric]))
    )
    return terms.select("term_id", "topic").join(metrics, "term_id", "left").fillna(0)


def completeness(terms: DataFrame, pages: DataFrame) -> DataFrame:
    """Estimate an upper bound on discovery's recall per topic and publication window.

    Search results are truncated, so windows with more videos are undercounted more, which would
    bias comparisons between periods. ``videos`` counts the hits that were kept, and
    ``listed_videos`` counts all videos on the pages, including those past the limit. Many videos
    listed by only one term text imply many listed by none; the bias-corrected Chao (1987)
    estimator uses this to compute ``estimated_videos``.

    Rerunning a search returns mostly the same videos, so only distinct term texts count as
    separate observations. Even then, rankings favour the same videos. The estimate is therefore a
    lower bound and ``found_share`` an upper bound: a low share shows that videos are missing, but
    a high share does not show that coverage is complete.
    """
    group_keys = ["topic", "window_id"]
    terms = terms.select("term_id", "topic", F.lower(F.trim("term")).alias("wording"))
    results = aggregate_search_results(pages).join(terms, "term_id")
    search_stats = results.groupBy(*group_keys).agg(
        F.count("*").alias("searches"),
        F.count_if(F.size("hits") == HITS_PER_SEARCH).alias("full_searches"),
        F.count_distinct("wording").alias("wordings"),
    )
    discovered = deduplicate_hits(results).select(
        *group_keys, "video_id", F.lit(True).alias("taken")
    )
    video_id = F.explode(filter_non_empty(F.col("items.id.videoId"))).alias("video_id")
    listed = pages.join(terms, "term_id").select(*group_keys, video_id, "wording")
    singletons, doubletons = (
        F.count_if(F.col("sightings") == k).cast("double") for k in (1, 2)
    )
    video_stats = (
        union_by_name([discovered, listed])
        .distinct()
        .groupBy(*group_keys, "video_id")
        .agg(F.count("wording").alias("sightings"), F.count("taken").alias("taken"))
        .groupBy(*group_keys)
        .agg(
            F.sum("taken").alias("videos"),
            F.count("*").alias("listed_videos"),
            (singletons * (singletons - 1) / (2 * (doubletons + 1))).alias("unseen"),
        )
    )
    estimate = F.col("listed_videos") + F.col("unseen") * (1 - 1 / F.col("wordings"))
    return (
        search_stats.join(video_stats, group_keys, "left")
        .fillna(0)
        .withColumn("estimated_videos", estimate)
        .withColumn("found_share", F.try_divide("videos", "estimated_videos"))
        .drop("unseen")
    )


def rank_changes(pages: DataFrame) -> DataFrame:
    """Compare each search's videos and ranks with the previous run of the same search.

    Each search is one row with a bounded array of hits, so a window partition holds only one such
    row per run.
    """
    run_window = Window.partitionBy("term_id", "window_id").orderBy("run_id")
    current_hits = F.col("hits")
    previous_hits = F.col("previous_hits")
    common_hits = F.array_intersect(current_hits, previous_hits)

    def add_rank_change(acc: Column, video: Column) -> Column:
        return acc + F.abs(
            F.array_position(current_hits, video)
            - F.array_position(previous_hits, video)
        )

    return (
        aggregate_search_results(pages)
        .withColumn("previous_run_id", F.lag("run_id").over(run_window))
        .withColumn("previous_hits", F.lag("hits").over(run_window))
        .where(F.col("previous_run_id").isNotNull())
        .withColumns(
            {
                "entered": F.size(F.array_except(current_hits, previous_hits)).cast(
                    "long"
                ),
                "dropped": F.size(F.array_except(previous_hits, current_hits)).cast(
                    "long"
                ),
                "stayed": F.size(common_hits).cast("long"),
                "mean_move": F.try_divide(
                    F.aggregate(common_hits, F.lit(0.0), add_rank_change),
                    F.size(common_hits),
                ),
            }
        )
        .drop("hits", "previous_hits")
    )


def greedy_term_cover(pages: DataFrame, limit: int = 20) -> DataFrame:
    """Select up to ``limit`` terms by greedy set cover, each adding the most uncovered videos."""
    column_renames = {
        "set": "term_id",
        "added": "videos_added",
        "covered": "videos_covered",
    }
    return greedy_cover(_term_videos(pages), limit).withColumnsRenamed(column_renames)
