"""Shared DuckDB SQL fragments.

Constants are hardcoded rather than imported, so that the SQL remains an independent
specification of the expected query results.
"""

CUTOFF = "TIMESTAMPTZ '2022-11-30 00:00:00+00'"
PERIOD = f"CASE WHEN published_at < {CUTOFF} THEN 'before' ELSE 'after' END"
PUB_DATE = "timezone('UTC', published_at)::DATE"
DURATION_MINUTES = "round_even(duration_sec / 6, 0) / 10"
ALLOWED_TOPICS = "('GEOMATIQUE', 'IA', 'DATA')"
COUNTERS = "view_count, like_count, comment_count"


def flatten_tags_sql(tags: str) -> str:
    return f"coalesce(array_to_string({tags}, '|'), '')"


def counter(expr: str) -> str:
    digits = rf"regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1)"
    return f"TRY_CAST({digits} AS BIGINT)"


def parse_duration_sql(expr: str) -> str:
    total_seconds = " + ".join(
        f"TRY_CAST('0' || regexp_extract({expr}, '([0-9]+){unit}', 1) AS BIGINT)"
        f"::HUGEINT * {seconds_per_unit}"
        for unit, seconds_per_unit in (("D", 86400), ("H", 3600), ("M", 60), ("S", 1))
    )
    pattern = "P([0-9]+D)?T([0-9]+H)?([0-9]+M)?([0-9]+S)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({total_seconds} AS BIGINT) END"


def parse_date_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def parse_timestamp_sql(expr: str) -> str:
    pattern = r".{10}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]+)?(Z|[+-][01][0-9]:[0-5][0-9])"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND ({parse_date_sql(f"left({expr}, 10)")}) IS NOT NULL
        THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"""


def words(expr: str) -> str:
    return rf"list_distinct(regexp_extract_all(lower({expr}), '[\p{{L}}\p{{M}}\p{{Nd}}]+'))"


REPORT_ROWS = f"""
latest AS (
    SELECT video_id, snapshot_date, {COUNTERS} FROM fact_video_stats
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC) = 1
), report_rows AS (
    SELECT *, {PUB_DATE} AS pub_date, year({PUB_DATE})::INT AS pub_year, {PERIOD} AS period,
           {DURATION_MINUTES} AS duration_min
    FROM dim_video JOIN video_topic USING (video_id) JOIN latest USING (video_id)
)"""

VIDEO_TAGS = """
video_tags AS (
    SELECT DISTINCT video_id, tag
    FROM (SELECT video_id, lower(trim(unnest(tags), ' ')) AS tag FROM dim_video)
    WHERE tag <> ''
)"""

ITEMS = f"""
items AS (
    SELECT *, id AS video_id, snippet.title AS title, snippet.channelId AS channel_id,
           snippet.channelTitle AS channel_title, snippet.publishedAt AS published_at,
           snippet.categoryId AS category_id, {parse_duration_sql("content_details.duration")} AS duration_sec,
           content_details.definition AS definition,
           CASE WHEN snippet.defaultAudioLanguage <> '' THEN snippet.defaultAudioLanguage
                ELSE snippet.defaultLanguage END AS default_language,
           NULL::VARCHAR AS region, snippet.tags AS tags,
           {counter("statistics.viewCount")} AS view_count,
           {counter("statistics.likeCount")} AS like_count,
           {counter("statistics.commentCount")} AS comment_count
    FROM (SELECT DISTINCT ON (item_id) * FROM video_items)
)"""

HITS = """
hits AS (
    SELECT run_id, term_id, window_id, page_no, entry.id.videoId AS video_id,
           (row_number() OVER (PARTITION BY run_id, term_id, window_id
                               ORDER BY page_no, page_id, entry_no))::INT AS hit_rank
    FROM (
        SELECT *, unnest(p.items) AS entry, generate_subscripts(p.items, 1) AS entry_no
        FROM (SELECT DISTINCT ON (page_id) * FROM search_pages) p
    )
    WHERE entry.id.videoId <> ''
), kept_hits AS (SELECT * FROM hits WHERE hit_rank <= 100)"""

REQUESTED_VIDEOS = f"""{HITS},
wanted AS (
    SELECT run_id, video_id, list_sort(list(DISTINCT topic)) AS topics,
           count(DISTINCT (term_id, window_id)) AS searches, min(hit_rank) AS best_rank
    FROM kept_hits JOIN search_terms USING (term_id) GROUP BY ALL
)"""

RESOURCES = """
resources AS (
    SELECT page_id, run_id, snapshot_date, unnest(entries) AS resource,
           generate_subscripts(entries, 1)::INT AS item_no
    FROM (
        SELECT DISTINCT ON (page_id) *,
               CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END AS entries
        FROM detail_pages
    )
)"""

RESOURCE_COUNTERS = f"""
    {counter("resource ->> '$.statistics.viewCount'")} AS view_count,
    {counter("resource ->> '$.statistics.likeCount'")} AS like_count,
    {counter("resource ->> '$.statistics.commentCount'")} AS comment_count"""
