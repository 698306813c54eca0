"""DuckDB reference SQL for the results of the jobs in :mod:`viewtide.plans.loads`."""

from viewtide.plans.analysis_sql import (
    CATALOG_DRIFT,
    CHANNEL_IDENTITY_GROUPS,
    SEARCH_TERM_YIELD,
)
from viewtide.plans.checks_sql import (
    CHECK_TABLE_CONSTRAINTS,
    DISCOVERY_BATCHES,
    ROW_COUNTS,
    SNAPSHOT_CHECKS,
    STAGED_BATCHES,
    FILE_STAMPS,
    VIOLATIONS,
    count_in_batch,
)
from viewtide.plans.common_sql import (
    ALLOWED_TOPICS,
    COUNTERS,
    ITEMS,
    PERIOD,
    REPORT_ROWS,
    RESOURCE_COUNTERS,
    RESOURCES,
    flatten_tags_sql,
    parse_date_sql,
    parse_timestamp_sql,
)
from viewtide.plans.ingest_sql import (
    DISCOVER_TOPICS_FROM_CATALOG,
    FILTER_PUBLICATION_WINDOW,
)
from viewtide.plans.reports_sql import DASHBOARD_CONTROL_TOTALS

_CATALOG_COLUMNS = """video_id, title, channel_id, channel_title, published_at, category_id,
    duration_sec, definition, default_language, region"""
_FACT_COLUMNS = f"video_id, snapshot_date, {COUNTERS}"
_STAGED_TABLES = {
    "dims": "staged_dim",
    "facts": "staged_facts",
    "links": "staged_topics",
}

# The catalog after upserting the rows of clean_dims in order.
_MERGED_CATALOG_CTES = f"""
versions AS (
    SELECT *, 0 AS turn FROM dim_video
    UNION ALL BY NAME
    SELECT video_id, title, channel_id, channel_title, {parse_timestamp_sql("published_at")} AS published_at,
           category_id, TRY_CAST(duration_sec AS INT) AS duration_sec, definition, default_language,
           region, tags, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS first_seen_at,
           row_number() OVER (ORDER BY batch, row_id) AS turn
    FROM clean_dims
), final_catalog AS (
    SELECT video_id, l.title, f.channel_id, l.channel_title, f.published_at, f.category_id,
           l.duration_sec, l.definition, l.default_language, f.region, l.tags, f.first_seen_at
    FROM (FROM versions QUALIFY turn = min(turn) OVER (PARTITION BY video_id)) f
    JOIN (FROM versions QUALIFY turn = max(turn) OVER (PARTITION BY video_id)) l USING (video_id)
)"""


def _added_facts_cte(source_sql: str, order_by: str = "batch, row_id") -> str:
    return f"""
added_facts AS (
    FROM ({source_sql}) ANTI JOIN fact_video_stats USING (video_id, snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY {order_by}) = 1
), final_facts AS (
    SELECT {_FACT_COLUMNS} FROM fact_video_stats UNION ALL SELECT {_FACT_COLUMNS} FROM added_facts
)"""


_VALIDATED_BATCHES_CTES = f"""{VIOLATIONS},
blocked AS (SELECT batch FROM quality_faults UNION SELECT batch FROM constraint_faults),
clean_dims AS (FROM dims ANTI JOIN blocked USING (batch)),
clean_facts AS (
    SELECT * REPLACE (TRY_CAST(snapshot_date AS DATE) AS snapshot_date)
    FROM facts ANTI JOIN blocked USING (batch)
), added_videos AS (
    SELECT video_id, min(batch) AS batch FROM clean_dims ANTI JOIN dim_video USING (video_id)
    GROUP BY ALL
), added_links AS (
    SELECT video_id, topic, min(batch) AS batch
    FROM links ANTI JOIN blocked USING (batch) ANTI JOIN video_topic USING (video_id, topic)
    GROUP BY ALL
), final_links AS (FROM video_topic UNION ALL SELECT video_id, topic FROM added_links)"""
_LOAD_CTES = f"{_VALIDATED_BATCHES_CTES}, {_MERGED_CATALOG_CTES}, {_added_facts_cte('FROM clean_facts')}"

# Batch-level quality gate. Expects a `readings` relation with a `batch` column.
_VALIDATED_READINGS_CTES = """
blocked_readings AS (
    SELECT DISTINCT batch FROM readings GROUP BY batch, video_id, snapshot_date
    HAVING count(*) > 1
        OR bool_or(view_count IS NULL OR view_count < 0 OR like_count < 0 OR comment_count < 0)
), clean_readings AS (FROM readings ANTI JOIN blocked_readings USING (batch))"""


def video_inventory_sql(catalog_table: str, fact_table: str, link_table: str) -> str:
    return f"""
SELECT {_CATALOG_COLUMNS}, {flatten_tags_sql("tags")} AS tags, first_seen_at,
       coalesce(topics, '') AS topics, coalesce(snapshots, 0) AS snapshots, view_sum
FROM {catalog_table}
LEFT JOIN (
    SELECT video_id, string_agg(DISTINCT topic, ',' ORDER BY topic) AS topics
    FROM {link_table} GROUP BY ALL
) USING (video_id)
LEFT JOIN (
    SELECT video_id, count(*) AS snapshots, sum(view_count)::BIGINT AS view_sum
    FROM {fact_table} GROUP BY ALL
) USING (video_id)"""


_LOADED_VIDEOS = f"""
SELECT * EXCLUDE (first_seen_at)
FROM ({video_inventory_sql("final_catalog", "final_facts", "final_links")})"""

_LATEST_FILES_CTES = ", ".join(
    f"""{alias} AS (
        SELECT 1 AS batch, * FROM {table}
        WHERE file_stamp = (SELECT max(file_stamp) FROM {table}))"""
    for alias, table in _STAGED_TABLES.items()
)
_FILES_AS_OF_CTES = ", ".join(
    f"""{alias} AS (
        SELECT batch, t.* FROM stamps, {table} t
        WHERE t.file_stamp = (SELECT max(file_stamp) FROM {table} WHERE file_stamp <= batch))"""
    for alias, table in _STAGED_TABLES.items()
)
_STAGED_RECORDS = f"""
SELECT 'dim_video' AS file_kind, * EXCLUDE (batch) REPLACE ({flatten_tags_sql("tags")} AS tags) FROM dims
UNION ALL BY NAME SELECT 'fact_stats' AS file_kind, * EXCLUDE (batch) FROM facts
UNION ALL BY NAME SELECT 'video_topic' AS file_kind, * EXCLUDE (batch) FROM links"""

CREATE_STAR_SCHEMA = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
           count(*) AS row_count, count(*) - count({column}) AS null_count
    FROM {table}"""
    for table, columns in (
        ("dim_video", f"{_CATALOG_COLUMNS}, tags, first_seen_at"),
        ("fact_video_stats", _FACT_COLUMNS),
        ("video_topic", "video_id, topic"),
    )
    for position, column in enumerate(map(str.strip, columns.split(",")), start=1)
)

DISCOVERY_JOB = f"WITH {DISCOVERY_BATCHES}, {_LOAD_CTES} {_LOADED_VIDEOS}"

SNAPSHOT_JOB = f"""
WITH {ITEMS}, readings AS (
    SELECT run_id AS batch, item_id AS row_id, {_FACT_COLUMNS}
    FROM items SEMI JOIN dim_video USING (video_id) WHERE run_kind = 'snapshot'
), {_VALIDATED_READINGS_CTES}, {_added_facts_cte("FROM clean_readings")}
SELECT * FROM final_facts"""

_DISCOVERY_AND_SNAPSHOT_FACTS = """
    SELECT *, 'discovery' AS run_kind FROM clean_facts
    UNION ALL BY NAME SELECT *, 'snapshot' AS run_kind FROM clean_readings"""

SCHEDULED_RUNS_JOB = f"""
WITH {DISCOVERY_BATCHES}, {_VALIDATED_BATCHES_CTES}, readings AS (
    SELECT run_id AS batch, item_id AS row_id, {_FACT_COLUMNS} FROM items i
    WHERE run_kind = 'snapshot' AND (
        video_id IN (SELECT video_id FROM dim_video)
        OR EXISTS (FROM added_videos a WHERE a.video_id = i.video_id AND a.batch <= i.run_id))
), {_VALIDATED_READINGS_CTES}, {_added_facts_cte(_DISCOVERY_AND_SNAPSHOT_FACTS, "batch, run_kind")}, runs AS (
    SELECT DISTINCT run_id AS batch, run_kind FROM video_items
), run_log AS (
    SELECT *, {count_in_batch("dims")} AS batch_items, {count_in_batch("blocked")} AS faults,
           {count_in_batch("added_videos")} AS videos_added,
           {count_in_batch("added_links")} AS links_added
    FROM runs b WHERE run_kind = 'discovery'
    UNION ALL
    SELECT *, {count_in_batch("readings")}, {count_in_batch("blocked_readings")}, 0, 0
    FROM runs b WHERE run_kind = 'snapshot'
)
SELECT batch AS run_id, run_kind, batch_items,
       CASE WHEN faults = 0 THEN 'loaded' ELSE 'blocked' END AS status, videos_added,
       count(video_id) AS facts_added, links_added,
       coalesce(sum(view_count), 0)::BIGINT AS views_added
FROM run_log LEFT JOIN added_facts USING (batch, run_kind) GROUP BY ALL"""

DISCOVERY_TO_VOLUME_REPORT = f"""
WITH {DISCOVERY_BATCHES}, {_LOAD_CTES}, {REPORT_ROWS}
SELECT topic, period, coalesce(n, 0) AS n_stored, n_loaded, n_loaded - coalesce(n, 0) AS n_added
FROM (
    SELECT topic, {PERIOD} AS period, count(*) AS n_loaded
    FROM final_catalog JOIN final_links USING (video_id) SEMI JOIN final_facts USING (video_id)
    GROUP BY ALL
)
LEFT JOIN (SELECT topic, period, count(*) AS n FROM report_rows GROUP BY ALL)
    USING (topic, period)"""

RESPONSE_BACKFILL_JOB = f"""
WITH {RESOURCES}, readings AS (
    FROM (
        SELECT run_id AS batch, resource ->> '$.id' AS video_id, snapshot_date, {RESOURCE_COUNTERS}
        FROM resources
    ) SEMI JOIN dim_video USING (video_id)
), {_VALIDATED_READINGS_CTES}, {_added_facts_cte("FROM clean_readings", "batch")}
SELECT {_FACT_COLUMNS}, batch AS run_id FROM added_facts"""

SNAPSHOT_INBOX_JOB = f"""
WITH {RESOURCES}, landed AS (
    SELECT page_id, {{'run_id': run_id, 'delivery': unnest(deliveries)}} AS batch, readable
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.items'), 'NULL') IN ('ARRAY', 'NULL')
                  END AS readable,
               CASE WHEN ntile(2) OVER (PARTITION BY run_id ORDER BY page_id) = 1 THEN [1, 2]
                    ELSE [2] END AS deliveries
        FROM (SELECT DISTINCT ON (page_id) * FROM detail_pages)
    )
), readings AS (
    FROM (
        SELECT batch, resource ->> '$.id' AS video_id, snapshot_date, {RESOURCE_COUNTERS}
        FROM resources JOIN landed USING (page_id)
    ) SEMI JOIN dim_video USING (video_id)
), {_VALIDATED_READINGS_CTES}, {_added_facts_cte("FROM clean_readings", "batch")}, faults AS (
    SELECT batch, count(*) AS items,
           2 * count(*) - count(view_count) - count(DISTINCT (video_id, snapshot_date))
           + sum(len([n FOR n IN [{COUNTERS}] IF n < 0])) AS found
    FROM readings GROUP BY batch
), additions AS (
    SELECT batch, count(*) AS n, sum(view_count) AS views FROM added_facts GROUP BY ALL
)
SELECT batch.run_id, batch.delivery, count(*) AS pages,
       count(*) FILTER (readable IS NOT true) AS unreadable, coalesce(items, 0) AS batch_items,
       coalesce(found, 0)::BIGINT AS violations,
       CASE WHEN found > 0 THEN 'blocked' ELSE 'loaded' END AS status,
       coalesce(n, 0) AS facts_added, coalesce(views, 0)::BIGINT AS views_added
FROM landed LEFT JOIN faults USING (batch) LEFT JOIN additions USING (batch) GROUP BY ALL"""

BLOCKED_RUN_RECOVERY_JOB = f"""
WITH {ITEMS}, faults AS (
    SELECT run_id, item_id, string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules
    FROM ({SNAPSHOT_CHECKS}) GROUP BY ALL
), loaded AS (SELECT DISTINCT video_id, snapshot_date, true AS is_loaded FROM ({SNAPSHOT_JOB}))
SELECT item_id, run_id, {_FACT_COLUMNS}, coalesce(faults.rules, '') AS rules,
       CASE WHEN faults.rules IS NOT NULL THEN 'quarantined'
            WHEN is_loaded OR run_id > min(run_id) FILTER (faults.rules IS NULL)
                OVER (PARTITION BY video_id, snapshot_date) THEN 'present'
            ELSE 'added' END AS outcome
FROM items SEMI JOIN dim_video USING (video_id)
LEFT JOIN faults USING (run_id, item_id) LEFT JOIN loaded USING (video_id, snapshot_date)
WHERE run_kind = 'snapshot' AND run_id IN (SELECT run_id FROM faults)"""

_CATALOG_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS n_rows, coalesce({total_expr}, 0)::BIGINT AS figure
    FROM ({report_sql})"""
    for name, total_expr, report_sql in (
        (
            "filter_publication_window",
            "count(DISTINCT video_id)",
            FILTER_PUBLICATION_WINDOW,
        ),
        ("discover_topics_from_catalog", "sum(searches)", DISCOVER_TOPICS_FROM_CATALOG),
        (
            "check_table_constraints",
            "count(DISTINCT video_id)",
            CHECK_TABLE_CONSTRAINTS,
        ),
        ("snapshot_checks", "count(DISTINCT video_id)", SNAPSHOT_CHECKS),
        ("catalog_drift", "count(DISTINCT video_id)", CATALOG_DRIFT),
        (
            "channel_identity_groups",
            "count(DISTINCT group_id)",
            CHANNEL_IDENTITY_GROUPS,
        ),
        ("search_term_yield", "sum(new_videos)", SEARCH_TERM_YIELD),
    )
)
LIVE_CATALOG_JOB = f"""
WITH live AS MATERIALIZED (WITH {DISCOVERY_BATCHES}, {_LOAD_CTES} FROM final_catalog)
FROM (WITH dim_video AS (FROM live) {_CATALOG_CONTROL_TOTALS})"""

EXTRACT_JOB = f"""
WITH {DISCOVERY_BATCHES}
SELECT * EXCLUDE (batch) FROM (
    SELECT batch, 'dim_video' AS file_kind, video_id, title, published_at, duration_sec,
           default_language, {flatten_tags_sql("tags")} AS tags
    FROM dims
    UNION ALL BY NAME SELECT batch, 'fact_stats' AS file_kind, {_FACT_COLUMNS} FROM facts
    UNION ALL BY NAME SELECT batch, 'video_topic' AS file_kind, video_id, topic FROM links
)
WHERE batch = (SELECT max(run_id) FROM video_items WHERE run_kind = 'discovery')"""

SINK_STAGED_JSON = f"WITH {STAGED_BATCHES} {_STAGED_RECORDS}"
SCAN_LATEST_BATCH = f"WITH {_LATEST_FILES_CTES} {_STAGED_RECORDS}"

VALIDATE_JOB = f"""
WITH {FILE_STAMPS}, {_FILES_AS_OF_CTES}, {VIOLATIONS}, counted AS (
    SELECT batch, {ROW_COUNTS}, {count_in_batch("quality_faults")} AS faults FROM stamps b
), judged AS (SELECT *, least(dim_rows, fact_rows, topic_rows) > 0 AS complete FROM counted)
SELECT batch AS as_of, nullif(dim_rows, 0) AS dim_rows, nullif(fact_rows, 0) AS fact_rows,
       nullif(topic_rows, 0) AS topic_rows, CASE WHEN complete THEN faults END AS violations,
       CASE WHEN complete THEN greatest(faults - 20, 0) END AS unlisted,
       CASE WHEN complete AND faults = 0 THEN 0 ELSE 1 END AS exit_code
FROM judged"""

STAGED_LOAD_JOB = f"WITH {_LATEST_FILES_CTES}, {_LOAD_CTES} {_LOADED_VIDEOS}"
VIDEOS_AFTER_ALL_BATCHES = f"WITH {STAGED_BATCHES}, {_LOAD_CTES} {_LOADED_VIDEOS}"

STAGED_BACKFILL_JOB = f"""
WITH {FILE_STAMPS}, {STAGED_BATCHES}, {_LOAD_CTES},
offered_videos AS (SELECT DISTINCT batch, video_id FROM clean_dims)
SELECT batch AS file_stamp,
       CASE WHEN {count_in_batch("blocked")} = 0 THEN 'loaded' ELSE 'blocked' END AS status,
       {" + ".join(map(count_in_batch, _STAGED_TABLES))} AS rows_offered,
       {count_in_batch("added_videos")} AS videos_added,
       {count_in_batch("offered_videos")} - {count_in_batch("added_videos")} AS videos_matched,
       {count_in_batch("added_facts")} AS facts_added,
       {count_in_batch("clean_facts")} - {count_in_batch("added_facts")} AS facts_skipped,
       {count_in_batch("added_links")} AS links_added
FROM stamps b"""

LOAD_RESTART_JOB = f"""
WITH {_LATEST_FILES_CTES}, {_LOAD_CTES}
SELECT unnest(['catalog', 'facts', 'links']) AS stopped_after, 0::BIGINT AS orphans_at_stop,
       (SELECT count(*) FROM final_catalog) AS videos, (SELECT count(*) FROM final_facts) AS facts,
       (SELECT count(*) FROM final_links) AS links,
       (SELECT sum(view_count)::BIGINT FROM final_facts) AS view_sum"""

UPSERT_DIM = f"""
WITH {STAGED_BATCHES}, clean_dims AS (
    FROM dims
    WHERE video_id <> '' AND coalesce(duration_sec, 0) BETWEEN -2147483648 AND 2147483647
      AND ({parse_timestamp_sql("published_at")}) IS NOT NULL
), {_MERGED_CATALOG_CTES}
SELECT * REPLACE ({flatten_tags_sql("tags")} AS tags) FROM final_catalog"""

INSERT_SNAPSHOTS = f"""
WITH {STAGED_BATCHES}, dated AS (
    SELECT * REPLACE ({parse_date_sql("snapshot_date")} AS snapshot_date)
    FROM facts SEMI JOIN dim_video USING (video_id)
), {_added_facts_cte("FROM dated WHERE snapshot_date IS NOT NULL")}
SELECT * FROM final_facts"""

INSERT_TOPIC_LINKS = f"""
SELECT video_id, topic, false AS is_new FROM video_topic
UNION ALL
SELECT DISTINCT video_id, topic, true
FROM staged_topics SEMI JOIN dim_video USING (video_id)
ANTI JOIN video_topic USING (video_id, topic)
WHERE topic IN {ALLOWED_TOPICS}"""

DASHBOARD_REFRESH_JOB = DASHBOARD_CONTROL_TOTALS
