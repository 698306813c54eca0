"""Summaries of warehouse contents, used to validate a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.text import joined
from viewtide.operators.merge import union_by_name
from viewtide.reports.overview import volume_by_topic_period
from viewtide.reports.rows import report_rows
from viewtide.sources.tables import StarSchema


def with_flat_tags(rows: DataFrame) -> DataFrame:
    """Convert the ``tags`` array to a pipe-delimited string."""
    return rows.withColumn("tags", joined(F.col("tags"), "|"))


def with_flat_topics(rows: DataFrame) -> DataFrame:
    """Convert the ``topics`` array to a comma-delimited string."""
    return rows.withColumn("topics", joined(F.col("topics"), ","))


def video_inventory(star: StarSchema) -> DataFrame:
    """Return each catalog row with its topics, snapshot count and sum of view counts."""
    topics = star.links.groupBy("video_id").agg(
        F.sort_array(F.collect_set("topic")).alias("topics")
    )
    fact_totals = star.facts.groupBy("video_id").agg(
        F.count("*").alias("snapshots"), F.sum("view_count").alias("view_sum")
    )
    videos = star.catalog.join(topics, "video_id", "left").join(
        fact_totals, "video_id", "left"
    )
    return with_flat_topics(with_flat_tags(videos)).fillna({"snapshots": 0})


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Profile a table, returning each column's position, row count and null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
        )
        for position, column in enumerate(table.columns, start=1)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def table_totals(star: StarSchema) -> DataFrame:
    """Return a single row with each table's row count and the sum of all view counts."""
    totals = union_by_name(
        [
            star.catalog.agg(F.count("*").alias("videos")),
            star.facts.agg(
                F.count("*").alias("facts"), F.sum("view_count").alias("view_sum")
            ),
            star.links.agg(F.count("*").alias("links")),
        ]
    )
    return totals.agg(
        *[F.sum(c).alias(c) for c in ("videos", "facts", "links", "view_sum")]
    )


def find_orphan_video_ids(star: StarSchema) -> DataFrame:
    """Return the ``video_id`` of every fact and link with no matching catalog row."""
    foreign_keys = union_by_name(
        table.select("video_id") for table in (star.facts, star.links)
    )
    return foreign_keys.join(star.catalog, "video_id", "left_anti")


def volume_change(before_load: StarSchema, after_load: StarSchema) -> DataFrame:
    """Compare publication counts per topic and period before and after a load."""

    def count_publications(star: StarSchema, count_col: str) -> DataFrame:
        return volume_by_topic_period(report_rows(star)).withColumnRenamed(
            "n", count_col
        )

    return (
        count_publications(before_load, "n_stored")
        .join(count_publications(after_load, "n_loaded"), ["topic", "period"], "right")
        .fillna({"n_stored": 0})
        .withColumn("n_added", F.col("n_loaded") - F.col("n_stored"))
    )
