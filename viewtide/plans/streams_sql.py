"""DuckDB SQL for the final output of each stream in :mod:`viewtide.plans.streams`."""

from viewtide.plans.common_sql import ALLOWED_TOPICS, COUNTERS, HITS, ITEMS
from viewtide.plans.loads_sql import SNAPSHOT_JOB, VIDEOS_AFTER_ALL_BATCHES

SNAPSHOT_STREAM = SNAPSHOT_JOB
STAGED_LOAD_STREAM = VIDEOS_AFTER_ALL_BATCHES

LATEST_COUNTERS_STREAM = f"""
WITH {ITEMS}
SELECT video_id, fetched_at, {COUNTERS} FROM items WHERE video_id <> ''
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, item_id DESC) = 1"""

DAILY_VIEWS_STREAM = f"""
WITH {ITEMS}, counted AS (
    FROM items WHERE video_id <> '' AND view_count >= 0
    QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY item_id) = 1
)
SELECT snapshot_date, count(*) AS videos, sum(view_count)::BIGINT AS total_views
FROM counted GROUP BY ALL"""

INGEST_HEALTH_STREAM = f"""
WITH {ITEMS}
SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, run_kind, count(*) AS n,
       count(*) FILTER (coalesce(video_id, '') = '') AS id_missing,
       count(*) FILTER (view_count IS NULL) AS views_missing,
       count(*) FILTER (view_count < 0 OR like_count < 0 OR comment_count < 0) AS negatives
FROM items GROUP BY ALL"""

NEW_TOPIC_LINKS_STREAM = f"""
WITH {HITS},
answers AS (SELECT run_id, id AS video_id FROM video_items WHERE run_kind = 'discovery')
SELECT video_id, topic, min(run_id) AS first_run_id
FROM hits JOIN search_terms USING (term_id) SEMI JOIN answers USING (run_id, video_id)
ANTI JOIN video_topic USING (video_id, topic)
WHERE topic IN {ALLOWED_TOPICS} GROUP BY ALL"""

COUNTER_DROP_STREAM = f"""
WITH {ITEMS}
SELECT item_id, video_id, fetched_at, view_count,
       lag(view_count) OVER (PARTITION BY video_id ORDER BY fetched_at, item_id) AS previous_views
FROM items WHERE video_id <> '' AND view_count >= 0
QUALIFY view_count < previous_views"""
