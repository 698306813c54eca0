"""DuckDB SQL equivalents of the reports in :mod:`viewtide.plans.reports`."""

from viewtide.plans.common_sql import (
    COUNTERS,
    DURATION_MINUTES,
    PERIOD,
    PUB_DATE,
    REPORT_ROWS,
)

_WIDE_COLUMNS = f"""video_id, topic, title, channel_title, published_at, duration_sec, {COUNTERS},
    pub_year, pub_date, period, duration_min"""
_MOST_VIEWED_ORDER = "view_count DESC NULLS LAST, video_id, topic"
_ALL_TOPICS = f"WITH {REPORT_ROWS}, chosen AS (FROM report_rows)"
_STUDIED_TOPICS = (
    f"WITH {REPORT_ROWS}, chosen AS (FROM report_rows WHERE topic IN ('IA', 'DATA'))"
)
_DEFAULT_CHANNEL = """(
    SELECT channel_title FROM chosen WHERE channel_title IS NOT NULL GROUP BY channel_title
    ORDER BY count(DISTINCT video_id) DESC, channel_title LIMIT 1)"""

_KPIS = """
SELECT count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
       count(*) FILTER (period = 'before') AS n_before,
       count(*) FILTER (period = 'after') AS n_after,
       coalesce(string_agg(DISTINCT topic, ',' ORDER BY topic), '') AS topics
FROM chosen"""
_VOLUME = "SELECT topic, period, count(*) AS n FROM chosen GROUP BY ALL"
_YEARLY_VOLUME = "SELECT pub_year, topic, count(*) AS n FROM chosen GROUP BY ALL"
_TOPIC_SHARE = """
SELECT topic, count(*) AS n, count(*) / (SELECT count(*) FROM chosen) AS share
FROM chosen GROUP BY topic"""
_MEDIAN_VIEWS = (
    "SELECT topic, period, median(view_count) AS median_views FROM chosen GROUP BY ALL"
)
_CHANNEL_STATS = """
SELECT channel_title, count(DISTINCT video_id) AS videos,
       coalesce(sum(view_count), 0)::BIGINT AS total_views, median(view_count) AS median_views,
       median(duration_min) AS median_duration_min
FROM chosen WHERE channel_title IS NOT NULL GROUP BY ALL"""
_TOP_CHANNELS = f"""
SELECT (row_number() OVER (ORDER BY videos DESC, channel_title))::INT AS place,
       * EXCLUDE (median_duration_min)
FROM ({_CHANNEL_STATS}) QUALIFY place <= 15"""
_TOPIC_MIX = """
SELECT channel_title, topic, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_title) AS share
FROM chosen WHERE channel_title IS NOT NULL GROUP BY channel_title, topic"""
_CHANNEL_YEARLY_VOLUME = """
SELECT channel_title, pub_year, count(*) AS n
FROM chosen WHERE channel_title IS NOT NULL GROUP BY ALL"""
_TOP_VIDEOS = f"""
SELECT channel_title,
       (row_number() OVER (PARTITION BY channel_title ORDER BY {_MOST_VIEWED_ORDER}))::INT AS place,
       video_id, title, topic, published_at, {COUNTERS}
FROM chosen WHERE channel_title IS NOT NULL QUALIFY place <= 20"""
_CARDS = f"""
SELECT title, video_id, channel_title, topic, pub_date, {COUNTERS}, duration_min,
       count(DISTINCT video_id) OVER (PARTITION BY title) AS candidates
FROM chosen WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY video_id, topic) = 1"""

DERIVE_CALENDAR_COLUMNS = f"""
SELECT video_id, published_at, year({PUB_DATE})::INT AS pub_year, {PUB_DATE} AS pub_date
FROM dim_video"""
LABEL_PERIOD = f"SELECT video_id, published_at, {PERIOD} AS period FROM dim_video"
DERIVE_DURATION_MINUTES = (
    f"SELECT video_id, duration_sec, {DURATION_MINUTES} AS duration_min FROM dim_video"
)

LATEST_SNAPSHOT = f"WITH {REPORT_ROWS} SELECT * FROM latest"
VIDEO_WIDE = f"{_ALL_TOPICS} SELECT {_WIDE_COLUMNS} FROM chosen"
FILTER_TOPICS = f"{_STUDIED_TOPICS} SELECT {_WIDE_COLUMNS} FROM chosen"
FILTER_CHANNEL = f"{VIDEO_WIDE} WHERE channel_title = {_DEFAULT_CHANNEL}"
DISTINCT_TOPICS = f"{_ALL_TOPICS} SELECT DISTINCT topic FROM chosen"
DISTINCT_CHANNELS = f"""{_ALL_TOPICS}
SELECT DISTINCT channel_title FROM chosen WHERE channel_title IS NOT NULL"""

OVERVIEW_KPIS = f"{_ALL_TOPICS} {_KPIS}"
VOLUME_BY_TOPIC_PERIOD = f"{_ALL_TOPICS} {_VOLUME}"
VOLUME_BY_YEAR_TOPIC = f"{_ALL_TOPICS} {_YEARLY_VOLUME}"
TOPIC_SHARE = f"{_ALL_TOPICS} {_TOPIC_SHARE}"
MEDIAN_VIEWS_BY_TOPIC_PERIOD = f"{_ALL_TOPICS} {_MEDIAN_VIEWS}"
TOTAL_VIEWS_BY_DAY = """
SELECT snapshot_date, sum(view_count)::BIGINT AS total_views,
       (row_number() OVER (ORDER BY snapshot_date))::INT AS day_no,
       count(*) OVER () >= 2 AS trend_ready
FROM fact_video_stats GROUP BY snapshot_date"""

CHANNEL_STATS = f"{_ALL_TOPICS} {_CHANNEL_STATS}"
CHANNEL_KPIS = f"{_ALL_TOPICS} SELECT * FROM ({_CHANNEL_STATS}) WHERE channel_title = {_DEFAULT_CHANNEL}"
TOP_CHANNELS = f"{_ALL_TOPICS} {_TOP_CHANNELS}"
CHANNEL_DRILLDOWN = f"""{_STUDIED_TOPICS}
SELECT video_id, topic, channel_title, title, published_at, {COUNTERS}
FROM chosen WHERE channel_title = {_DEFAULT_CHANNEL}"""
CHANNEL_TOPIC_MIX = f"{_ALL_TOPICS} {_TOPIC_MIX}"
CHANNEL_VOLUME_BY_YEAR = f"{_ALL_TOPICS} {_CHANNEL_YEARLY_VOLUME}"
CHANNEL_TOP_VIDEOS = f"{_ALL_TOPICS} {_TOP_VIDEOS}"

TITLES_BY_VIEWS = f"""{_ALL_TOPICS}
SELECT row_number() OVER (ORDER BY {_MOST_VIEWED_ORDER}) AS place, title, video_id, topic, view_count
FROM chosen"""
VIDEO_CARDS = f"{_ALL_TOPICS} {_CARDS}"
VIDEO_CARD = f"""{_ALL_TOPICS}
SELECT * FROM ({_CARDS})
WHERE title = (SELECT title FROM chosen WHERE title IS NOT NULL ORDER BY {_MOST_VIEWED_ORDER} LIMIT 1)"""
VIDEO_HISTORY = f"""{_ALL_TOPICS}
SELECT video_id, (row_number() OVER (ORDER BY snapshot_date))::INT AS point_no, snapshot_date,
       {COUNTERS}
FROM fact_video_stats
WHERE video_id = (SELECT video_id FROM chosen ORDER BY {_MOST_VIEWED_ORDER} LIMIT 1)"""
VIDEO_HISTORY_LONG = f"""
SELECT video_id, snapshot_date, unnest(['views', 'likes', 'comments']) AS metric,
       unnest([{COUNTERS}]) AS value
FROM fact_video_stats"""
TREND_READY_SERIES = """
SELECT video_id, count(snapshot_date) AS snapshots, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(snapshot_date) >= 2 AS trend_ready
FROM dim_video LEFT JOIN fact_video_stats USING (video_id) GROUP BY ALL"""

DASHBOARD_CONTROL_TOTALS = _STUDIED_TOPICS + " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS n_rows, coalesce(sum({column}), 0)::DOUBLE AS total
    FROM ({query}) HAVING EXISTS (FROM chosen)"""
    for report, column, query in (
        ("overview_kpis", "videos", _KPIS),
        ("volume_by_topic_period", "n", _VOLUME),
        ("volume_by_year_topic", "n", _YEARLY_VOLUME),
        ("topic_share", "n", _TOPIC_SHARE),
        ("median_views_by_topic_period", "median_views", _MEDIAN_VIEWS),
        ("total_views_by_day", "total_views", TOTAL_VIEWS_BY_DAY),
        ("channel_stats", "total_views", _CHANNEL_STATS),
        ("top_channels", "videos", _TOP_CHANNELS),
        ("channel_topic_mix", "n", _TOPIC_MIX),
        ("channel_volume_by_year", "n", _CHANNEL_YEARLY_VOLUME),
        ("channel_top_videos", "view_count", _TOP_VIDEOS),
    )
)
