"""DuckDB reference SQL for the queries in :mod:`viewtide.plans.ingest`."""

from viewtide.plans.common_sql import (
    COUNTERS,
    HITS,
    ITEMS,
    RESOURCE_COUNTERS,
    RESOURCES,
    REQUESTED_VIDEOS,
    flatten_tags_sql,
    parse_duration_sql,
    words,
)

_VIDEO_WORDS = words("concat_ws(' ', title, array_to_string(tags, ' '))")
_IN_WINDOW = """published_at >= coalesce(published_after, published_at)
    AND published_at <= coalesce(published_before, published_at)"""

SCAN_DETAIL_PAGES = f"""
WITH {RESOURCES}
SELECT page_id, item_no, run_id, resource ->> '$.id' AS video_id,
       resource ->> '$.snippet.title' AS title,
       resource ->> '$.snippet.channelTitle' AS channel_title,
       resource ->> '$.snippet.publishedAt' AS published_at,
       resource ->> '$.contentDetails.duration' AS duration,
       resource ->> '$.statistics.viewCount' AS view_text,
       resource ->> '$.statistics.likeCount' AS like_text,
       coalesce(json_array_length(resource, '$.snippet.tags'), 0)::INT AS tag_count
FROM resources"""

SCAN_VIDEO_ITEMS = f"""
WITH {RESOURCES}
SELECT page_id, item_no, snapshot_date, resource ->> '$.id' AS video_id,
       resource ->> '$.snippet.title' AS title, resource ->> '$.snippet.channelId' AS channel_id,
       resource ->> '$.snippet.channelTitle' AS channel_title,
       resource ->> '$.snippet.publishedAt' AS published_at,
       resource ->> '$.snippet.categoryId' AS category_id,
       {parse_duration_sql("resource ->> '$.contentDetails.duration'")} AS duration_sec,
       resource ->> '$.contentDetails.definition' AS definition,
       coalesce(nullif(resource ->> '$.snippet.defaultAudioLanguage', ''),
                resource ->> '$.snippet.defaultLanguage') AS default_language,
       NULL::VARCHAR AS region, {flatten_tags_sql("resource ->> '$.snippet.tags[*]'")} AS tags,
       {RESOURCE_COUNTERS}
FROM resources"""

SCAN_SEARCH_HITS = f"""
WITH {HITS} SELECT run_id, term_id, window_id, hit_rank, page_no, video_id FROM hits"""

DISCOVER_VIDEO_TOPICS = f"""
WITH {REQUESTED_VIDEOS} SELECT * REPLACE (array_to_string(topics, ',') AS topics) FROM wanted"""

LOOKUP_VIDEO_DETAILS = f"""
WITH {REQUESTED_VIDEOS}, {ITEMS}, answered AS (
    SELECT run_id, video_id, count(*) AS answers, first(title ORDER BY item_id) AS title
    FROM items WHERE run_kind = 'discovery' AND video_id <> '' GROUP BY ALL
)
SELECT run_id, video_id,
       CASE WHEN topics IS NULL THEN 'unasked' WHEN answers IS NULL THEN 'unanswered'
            ELSE 'found' END AS outcome,
       coalesce(answers, 0) AS answers, title
FROM wanted FULL JOIN answered USING (run_id, video_id)"""

KNOWN_VIDEO_IDS = "SELECT video_id FROM dim_video"

FILTER_PUBLICATION_WINDOW = f"""
SELECT window_id, video_id, published_at FROM dim_video, publication_windows WHERE {_IN_WINDOW}"""

SEARCH_CATALOG = f"""
SELECT (row_number() OVER (ORDER BY score DESC, video_id))::INT AS hit_rank, video_id, title, score
FROM (
    SELECT *, len(list_intersect({_VIDEO_WORDS},
                                 ['sig', 'système', 'information', 'géographique']))::INT AS score
    FROM dim_video
    WHERE default_language = 'fr' AND published_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
)
WHERE score >= 1 QUALIFY hit_rank <= 100"""

DISCOVER_TOPICS_FROM_CATALOG = f"""
WITH terms (term, topic) AS (
    VALUES ('SIG système information géographique', 'GEOMATIQUE'),
           ('GIS geographic information system', 'GEOMATIQUE'), ('géomatique', 'GEOMATIQUE'),
           ('intelligence artificielle', 'IA'), ('artificial intelligence', 'IA'),
           ('machine learning', 'IA'), ('data engineering', 'DATA'), ('data science', 'DATA')
), scored AS (
    SELECT *, len(list_intersect({_VIDEO_WORDS}, {words("term")})) AS score
    FROM dim_video, terms, publication_windows WHERE {_IN_WINDOW}
), kept AS (
    FROM scored WHERE score >= 1
    QUALIFY row_number() OVER (PARTITION BY term, window_id ORDER BY score DESC, video_id) <= 100
)
SELECT video_id, string_agg(DISTINCT topic, ',' ORDER BY topic) AS topics, count(*) AS searches
FROM kept GROUP BY ALL"""

BUILD_DIM_ROWS = f"""
WITH {ITEMS}
SELECT item_id, video_id, title, channel_id, channel_title, published_at, category_id, duration_sec,
       definition, default_language, region, {flatten_tags_sql("tags")} AS tags
FROM items"""

BUILD_FACT_ROWS = (
    f"WITH {ITEMS} SELECT item_id, video_id, snapshot_date, {COUNTERS} FROM items"
)

BUILD_TOPIC_ROWS = f"""
WITH {REQUESTED_VIDEOS}, {ITEMS}
SELECT item_id, unnest(topics) AS topic, run_id, video_id
FROM items JOIN wanted USING (run_id, video_id) WHERE run_kind = 'discovery'"""

NORMALIZE_DURATIONS = f"""
WITH {ITEMS}
SELECT item_id, video_id, content_details.duration AS duration, duration_sec FROM items"""

NORMALIZE_COUNTERS = f"""
WITH {ITEMS}
SELECT item_id, video_id, statistics.viewCount AS view_text, statistics.likeCount AS like_text,
       statistics.commentCount AS comment_text, {COUNTERS}
FROM items"""

RESOLVE_LANGUAGE = f"WITH {ITEMS} SELECT item_id, video_id, default_language FROM items"

EXTRACT_NESTED_DEFAULTS = f"""
WITH {ITEMS}
SELECT item_id, video_id, snippet IS NOT NULL AS has_snippet,
       content_details IS NOT NULL AS has_content_details, statistics IS NOT NULL AS has_statistics,
       coalesce(len(tags), 0)::INT AS tag_count
FROM items"""

RAW_FIELD_PROFILE = f"""
WITH {ITEMS}, conversions AS (
    SELECT run_id, unnest(['duration', 'viewCount', 'likeCount', 'commentCount']) AS field,
           unnest([content_details.duration, statistics.viewCount, statistics.likeCount,
                   statistics.commentCount]) AS raw,
           unnest([duration_sec, {COUNTERS}]) AS value
    FROM items
)
SELECT run_id, field, count(*) - count(raw) AS missing, count(raw) - count(value) AS malformed,
       count(value) AS parsed, min(value) AS min_value, max(value) AS max_value
FROM conversions GROUP BY ALL"""
