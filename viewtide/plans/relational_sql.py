"""DuckDB reference SQL for the round-trip results of :mod:`viewtide.plans.relational`."""

from viewtide.plans.loads_sql import video_inventory_sql

RELATIONAL_EXPORT = video_inventory_sql("dim_video", "fact_video_stats", "video_topic")

RELATIONAL_IMPORT = """
SELECT video_id, snapshot_date, view_count, like_count, comment_count
FROM fact_video_stats WHERE snapshot_date >= DATE '2026-05-01'"""
