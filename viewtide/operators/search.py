"""Keyword search over the catalog, which finds videos without consuming API quota.

A video's score is the number of distinct query words that appear in its title or tags. Ties are
broken by ascending video id.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import month_number, utc_date, is_within_bounds
from viewtide.functions.text import video_words, words
from viewtide.operators.ordering import Order, top_n, top_n_per_group
from viewtide.settings import HITS_PER_SEARCH

# Windows join videos on month buckets from 2000 to 2059. Other months clamp to the edge buckets.
FIRST_BUCKET = 1999 * 12
LAST_BUCKET = 2059 * 12 - 1


def _relevance_order() -> Order:
    return [F.desc("score"), "video_id"]


def _month_bucket(timestamp_col: str, default_bucket: int) -> Column:
    month = F.coalesce(month_number(utc_date(timestamp_col)), F.lit(default_bucket))
    return F.greatest(F.least(month, F.lit(LAST_BUCKET)), F.lit(FIRST_BUCKET))


def join_publication_windows(videos_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return one row per video and matching publication window, with the ``window_id``.

    The range join runs as an equi-join on month buckets to avoid a cross join.
    """
    buckets = F.sequence(
        _month_bucket("published_after", FIRST_BUCKET),
        _month_bucket("published_before", LAST_BUCKET),
    )
    return (
        videos_df.withColumn("bucket", _month_bucket("published_at", FIRST_BUCKET))
        .join(windows_df.withColumn("bucket", F.explode(buckets)), "bucket")
        .where(
            is_within_bounds(
                F.col("published_at"),
                F.col("published_after"),
                F.col("published_before"),
            )
        )
        .select("window_id", *videos_df.columns)
    )


def search(
    catalog_df: DataFrame,
    query: str,
    limit: int = HITS_PER_SEARCH,
    language: str | None = None,
    region: str | None = None,
    published_after: datetime | None = None,
    published_before: datetime | None = None,
) -> DataFrame:
    """Return the top matches for a query. ``None`` disables a filter; bounds are inclusive."""
    bounds = (
        F.lit(bound).cast("timestamp") for bound in (published_after, published_before)
    )
    candidates_df = catalog_df.where(is_within_bounds(F.col("published_at"), *bounds))
    for column, filter_value in (("default_language", language), ("region", region)):
        if filter_value is not None:
            candidates_df = candidates_df.where(F.col(column) == filter_value)
    score = F.size(F.array_intersect(video_words(), words(F.lit(query))))
    scored_df = candidates_df.select("video_id", "title", score.alias("score"))
    # Zero scores sort last, so filter them after the limit to tokenize each text only once.
    hits_df = top_n(scored_df, _relevance_order(), limit, "hit_rank").where(
        F.col("score") > 0
    )
    return hits_df.select("hit_rank", "video_id", "title", "score")


def search_all(
    catalog_df: DataFrame,
    terms_df: DataFrame,
    windows_df: DataFrame,
    limit: int = HITS_PER_SEARCH,
) -> DataFrame:
    """Search every term and window in one pass, returning each hit's topics and search count."""
    term_words_df = terms_df.select(
        "term_id",
        "topic",
        F.explode(F.array_distinct(words(F.col("term")))).alias("word"),
    )
    scored_df = (
        catalog_df.select(
            "video_id", "published_at", F.explode(video_words()).alias("word")
        )
        .join(term_words_df, "word")
        .groupBy("video_id", "published_at", "term_id", "topic")
        .agg(F.count("*").alias("score"))
    )
    hits_df = top_n_per_group(
        join_publication_windows(scored_df, windows_df),
        ["term_id", "window_id"],
        _relevance_order(),
        limit,
    )
    return hits_df.groupBy("video_id").agg(
        F.sort_array(F.collect_set("topic")).alias("topics"),
        F.count("*").alias("searches"),
    )
