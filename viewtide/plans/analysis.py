"""Analytical queries beyond the dashboard: publication, audience, history and data collection."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.analysis import audience, history, metadata, publication, searches, tags
from viewtide.reports import catalog
from viewtide.reports.rows import read_report_rows
from viewtide.sources.tables import (
    read_catalog,
    read_star_schema,
    read_table,
    read_tables,
)


def publication_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's change in publication rate at the cutoff with the control topic's."""
    return publication.rate_change(read_report_rows(spark, data_dir))


def volume_growth_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each topic's post-cutoff growth is to individual channels."""
    return publication.growth_sensitivity(read_report_rows(spark, data_dir))


def monthly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly publications per topic, with a moving average and year-over-year change."""
    return publication.monthly_trend(read_report_rows(spark, data_dir))


def publication_trend_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level and slope change in each topic's monthly publications at the cutoff."""
    return publication.trend_break(read_report_rows(spark, data_dir))


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared by each pair of topics, before and after the cutoff."""
    return publication.topic_overlap(read_report_rows(spark, data_dir))


def channel_entry_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each topic's growth by channel cohort to compare new and established channels."""
    return publication.entry_cohorts(read_report_rows(spark, data_dir))


def channel_upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's upload intervals before and after the cutoff."""
    return publication.upload_cadence(read_star_schema(spark, data_dir).catalog)


def age_adjusted_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views before and after the cutoff, normalized by video age in days."""
    return audience.age_adjusted_views(read_report_rows(spark, data_dir))


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes and comments per view, by topic, period and video duration."""
    return audience.engagement_by_duration(read_report_rows(spark, data_dir))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated views are in the top videos of each topic and period."""
    return audience.view_concentration(read_report_rows(spark, data_dir))


def daily_counter_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's delta between consecutive snapshots of a video."""
    return history.counter_gains(read_star_schema(spark, data_dir).facts)


def total_views_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily total views, forward-filling missing videos and days to avoid false dips."""
    return history.carried_forward_totals(read_star_schema(spark, data_dir).facts)


def weekly_topic_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly view gains per topic, for videos published before and after the cutoff."""
    return history.weekly_topic_gains(read_star_schema(spark, data_dir))


def trending_videos(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top videos by seven-day view gain for each day and topic."""
    star = read_star_schema(spark, data_dir)
    return history.trending(star.facts, star.links, limit=limit)


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a video's view gain far exceeded its baseline."""
    return history.spikes(read_star_schema(spark, data_dir).facts)


def median_views_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median views per topic and period as of each snapshot date."""
    return history.medians_as_of_day(read_star_schema(spark, data_dir))


def views_at_equal_age(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Estimate each video's views at a fixed age, so that old and new videos are comparable."""
    star = read_star_schema(spark, data_dir)
    return history.views_at_age(star.catalog, star.facts, days)


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of known videos that have a snapshot on each day."""
    star = read_star_schema(spark, data_dir)
    return history.coverage(star.catalog, star.facts)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each video's snapshot history, including gaps that are still ongoing."""
    return history.gaps(read_star_schema(spark, data_dir).facts)


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of video and channel titles, which the catalog overwrites."""
    return metadata.versions(read_table(spark, data_dir, "video_items"))


def catalog_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find catalog values that differ from the latest API response."""
    return catalog.drift(read_catalog(spark, warehouse_dir or data_dir), data_dir)


def channel_identity_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group the channel ids that title-based reports conflate due to shared titles and renames."""
    return catalog.channel_groups(
        read_catalog(spark, warehouse_dir or data_dir), data_dir
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the API quota used by each run."""
    raw_tables = read_tables(
        spark, data_dir, "search_pages", "video_items", "detail_pages"
    )
    return searches.quota_usage(*raw_tables)


def search_term_yield(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each search term's quota cost and its counts of new and exclusively found videos."""
    return catalog.term_yield(read_catalog(spark, warehouse_dir or data_dir), data_dir)


def discovery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an upper bound on the share of videos collected per topic and publication window."""
    return searches.completeness(
        *read_tables(spark, data_dir, "search_terms", "search_pages")
    )


def search_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each search's results between consecutive discovery runs."""
    return searches.rank_changes(read_table(spark, data_dir, "search_pages"))


def search_term_cover(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Greedily select a small set of search terms that covers as many videos as possible."""
    return searches.greedy_term_cover(
        read_table(spark, data_dir, "search_pages"), limit
    )


def rising_tags(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Return each topic's fastest-growing tags after the cutoff."""
    return tags.rising_tags(read_report_rows(spark, data_dir), limit)


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring tags as candidates for new search terms."""
    return tags.cluster_tags(read_star_schema(spark, data_dir).catalog)


def topic_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic scores for unlabeled videos by label propagation over shared tags."""
    star = read_star_schema(spark, data_dir)
    return tags.propagate_topics(star.catalog, star.links)
