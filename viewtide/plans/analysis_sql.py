"""DuckDB SQL equivalents of the queries in :mod:`viewtide.plans.analysis`.

These implement the definitions naively, including pairwise joins, and are meant for small tables.
"""

from viewtide.plans.common_sql import (
    HITS,
    ITEMS,
    PERIOD,
    PUB_DATE,
    REPORT_ROWS,
    VIDEO_TAGS,
)

_PERIOD_COUNTS = """
    count(*) FILTER (period = 'before') AS n_before,
    count(*) FILTER (period = 'after') AS n_after"""
_VIEWS = "views AS (FROM fact_video_stats WHERE view_count IS NOT NULL)"
_CALENDAR = """
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
           AS report_date
    FROM fact_video_stats
)"""
_OVER_VIDEO_BY_DAY = "OVER (PARTITION BY video_id ORDER BY snapshot_date)"


def _monthly_counts_sql(start_expr: str, end_expr: str) -> str:
    return f"""{REPORT_ROWS},
published AS (SELECT topic, date_trunc('month', pub_date)::DATE AS pub_month FROM report_rows),
months AS (
    SELECT unnest(generate_series({start_expr}, {end_expr}, INTERVAL 1 MONTH))::DATE AS pub_month
    FROM published
), topics AS (SELECT DISTINCT topic FROM published),
monthly AS (
    SELECT topic, pub_month,
           (SELECT count(*) FROM published p
            WHERE p.topic = t.topic AND p.pub_month = m.pub_month) AS n
    FROM topics t, months m
)"""


def _connected_components_sql(nodes_query: str, edges_table: str) -> str:
    return f"""
reach (node, other) AS (
    SELECT node, node FROM ({nodes_query}) t (node)
    UNION SELECT node, b FROM reach JOIN {edges_table} ON other = a
), components AS (
    SELECT node, min(other) AS lowest, count(*) AS members FROM reach GROUP BY ALL
)"""


PUBLICATION_RATE_CHANGE = f"""
WITH {REPORT_ROWS}, kept AS (FROM report_rows WHERE pub_year >= 2015),
span AS (SELECT max(pub_date) - DATE '2022-11-30' + 1 AS days FROM kept),
rates AS (
    SELECT topic, n_before, n_after, n_before / 2890 AS rate_before,
           CASE WHEN days > 0 THEN n_after / days END AS rate_after,
           rate_after / nullif(rate_before, 0) AS rate_ratio
    FROM (SELECT topic, {_PERIOD_COUNTS} FROM kept GROUP BY ALL), span
)
SELECT *, rate_ratio / nullif((SELECT rate_ratio FROM rates WHERE topic = 'GEOMATIQUE'), 0)
          AS ratio_vs_control
FROM rates"""

VOLUME_GROWTH_SENSITIVITY = f"""
WITH {REPORT_ROWS}, kept AS (
    SELECT topic, channel_title, (period = 'after')::INT AS is_after
    FROM report_rows WHERE channel_title IS NOT NULL
), left_out AS (
    SELECT topic, (SELECT avg(is_after) FROM kept k
                   WHERE k.topic = c.topic AND k.channel_title <> c.channel_title) AS share
    FROM (SELECT DISTINCT topic, channel_title FROM kept) c
)
SELECT topic, n, after_share, count(*) AS channels,
       sqrt((count(*) - 1) * var_pop(share)) AS standard_error, min(share) AS lowest_share,
       max(share) AS highest_share
FROM (SELECT topic, count(*) AS n, avg(is_after) AS after_share FROM kept GROUP BY ALL)
JOIN left_out USING (topic) GROUP BY ALL"""

MONTHLY_VOLUME_TREND = f"""
WITH {_monthly_counts_sql("min(pub_month)", "max(pub_month)")}
SELECT *, (sum(n) OVER series)::BIGINT AS running_n,
       avg(n) OVER (series ROWS 11 PRECEDING) AS avg_12m, n - lag(n, 12) OVER series AS year_change
FROM monthly WINDOW series AS (PARTITION BY topic ORDER BY pub_month)"""

PUBLICATION_TREND_BREAK = f"""
WITH {_monthly_counts_sql("DATE '2015-01-01'", "max(pub_month) - 1")},
timed AS (SELECT *, date_diff('month', DATE '2022-12-01', pub_month) AS t FROM monthly),
lines AS (
    SELECT topic, t >= 0 AS is_after, regr_intercept(n, t) AS level, regr_slope(n, t) AS slope
    FROM timed GROUP BY ALL HAVING count(*) >= 2
), fits AS (
    SELECT topic, b.level AS base_level, b.slope AS base_slope, a.level - b.level AS level_change,
           a.slope - b.slope AS slope_change
    FROM lines b JOIN lines a USING (topic) WHERE a.is_after AND NOT b.is_after
)
SELECT topic, (SELECT count(*) FROM months)::INT AS months, fits.* EXCLUDE (topic)
FROM topics LEFT JOIN fits USING (topic)"""

TOPIC_OVERLAP = f"""
WITH {REPORT_ROWS}, pairs AS (
    SELECT period, a.topic AS topic_a, b.topic AS topic_b, count(DISTINCT video_id) AS n_both
    FROM report_rows a JOIN report_rows b USING (video_id, period)
    WHERE a.topic < b.topic GROUP BY ALL
)
SELECT *, n_both / n_either AS jaccard FROM (
    SELECT *, (SELECT count(DISTINCT video_id) FROM report_rows r
               WHERE r.period = p.period AND r.topic IN (p.topic_a, p.topic_b)) AS n_either
    FROM pairs p
)"""

CHANNEL_ENTRY_COHORTS = f"""
WITH {REPORT_ROWS}, entered AS (
    SELECT *, min(pub_year) OVER (PARTITION BY topic, channel_title) AS entry_year
    FROM report_rows WHERE channel_title IS NOT NULL
), cohorts AS (
    SELECT topic, entry_year, count(DISTINCT channel_title) AS entrants FROM entered GROUP BY ALL
)
SELECT topic, entry_year, pub_year, count(*) AS n, count(DISTINCT channel_title) AS channels,
       count(DISTINCT channel_title) / min(entrants) AS retention
FROM entered JOIN cohorts USING (topic, entry_year) GROUP BY ALL"""

CHANNEL_UPLOAD_CADENCE = f"""
WITH paused AS (
    SELECT channel_id, {PERIOD} AS period,
           (epoch_us(published_at) - lag(epoch_us(published_at))
               OVER (PARTITION BY channel_id ORDER BY published_at, video_id)) / 86400e6 AS days
    FROM dim_video WHERE channel_id IS NOT NULL
)
SELECT channel_id, period, count(*) AS pauses, median(days) AS median_days,
       max(days) AS longest_days
FROM paused WHERE days IS NOT NULL GROUP BY ALL"""

AGE_ADJUSTED_VIEWS = f"""
WITH {REPORT_ROWS}
SELECT topic, period, count(*) AS n, median(age) AS median_age_days,
       median(view_count / age) AS median_views_per_day
FROM (SELECT *, greatest(snapshot_date - pub_date, 1) AS age FROM report_rows)
WHERE view_count IS NOT NULL GROUP BY ALL"""

ENGAGEMENT_BY_DURATION = f"""
WITH {REPORT_ROWS}
SELECT topic, period,
       CASE WHEN duration_sec IS NULL THEN 'unknown' WHEN duration_sec < 240 THEN 'short'
            WHEN duration_sec <= 1200 THEN 'medium' ELSE 'long' END AS length_band,
       count(*) AS n, count(*) - count(like_count) AS likes_hidden,
       sum(like_count) FILTER (view_count > 0)
           / sum(view_count) FILTER (view_count > 0 AND like_count IS NOT NULL) AS like_rate,
       sum(comment_count) FILTER (view_count > 0)
           / sum(view_count) FILTER (view_count > 0 AND comment_count IS NOT NULL) AS comment_rate
FROM report_rows GROUP BY ALL"""

VIEW_CONCENTRATION = f"""
WITH {REPORT_ROWS}, kept AS (
    SELECT topic, period, view_count,
           row_number() OVER (audience ORDER BY view_count DESC)
               <= ceil(count(*) OVER audience / 100) AS is_top
    FROM report_rows WHERE view_count >= 0 WINDOW audience AS (PARTITION BY topic, period)
), spread AS (
    SELECT topic, period, avg(abs(a.view_count - b.view_count)) AS difference
    FROM kept a JOIN kept b USING (topic, period) GROUP BY ALL
)
SELECT topic, period, count(*) AS n, avg(view_count) AS mean_views,
       sum(view_count) FILTER (is_top) / nullif(sum(view_count), 0) AS top_percent_share,
       min(difference) / nullif(2 * avg(view_count), 0) AS gini
FROM kept JOIN spread USING (topic, period) GROUP BY ALL"""

DAILY_COUNTER_GAINS = f"""
SELECT *, view_gain / days AS views_per_day FROM (
    SELECT video_id, snapshot_date, (snapshot_date - lag(snapshot_date) {_OVER_VIDEO_BY_DAY})::INT AS days,
           view_count - lag(view_count) {_OVER_VIDEO_BY_DAY} AS view_gain,
           like_count - lag(like_count) {_OVER_VIDEO_BY_DAY} AS like_gain,
           comment_count - lag(comment_count) {_OVER_VIDEO_BY_DAY} AS comment_gain
    FROM fact_video_stats
) WHERE days IS NOT NULL"""

TOTAL_VIEWS_CARRIED_FORWARD = f"""
WITH {_CALENDAR}, {_VIEWS}, standing AS (
    FROM calendar JOIN views ON snapshot_date <= report_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY report_date, video_id)
)
SELECT report_date, count(video_id) AS videos,
       count(*) FILTER (snapshot_date < report_date) AS carried,
       coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM calendar LEFT JOIN standing USING (report_date) GROUP BY ALL"""

WEEKLY_TOPIC_GAINS = f"""
WITH {_VIEWS}, gains AS (SELECT *, view_count - lag(view_count) {_OVER_VIDEO_BY_DAY} AS gain FROM views)
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, topic, {PERIOD} AS period,
       count(DISTINCT video_id) AS videos, sum(gain)::BIGINT AS views_gained
FROM gains JOIN video_topic USING (video_id) JOIN dim_video USING (video_id)
WHERE gain IS NOT NULL GROUP BY ALL"""

TRENDING_VIDEOS = f"""
WITH {_VIEWS}, gains AS (
    SELECT later.*, later.view_count - earlier.view_count AS view_gain
    FROM views later JOIN views earlier
      ON later.video_id = earlier.video_id AND later.snapshot_date = earlier.snapshot_date + 7
)
SELECT snapshot_date, topic,
       (row_number() OVER (PARTITION BY snapshot_date, topic
                           ORDER BY view_gain DESC, video_id))::INT AS place,
       video_id, view_gain, view_count
FROM gains JOIN video_topic USING (video_id) QUALIFY place <= 10"""

VIEW_SPIKES = f"""
WITH {_VIEWS}, gains AS (
    SELECT later.video_id, later.snapshot_date, later.view_count - earlier.view_count AS view_gain
    FROM views later JOIN views earlier
      ON later.video_id = earlier.video_id AND later.snapshot_date = earlier.snapshot_date + 1
)
SELECT g.*, median(u.view_gain) AS baseline, count(*)::INT AS baseline_days
FROM gains g JOIN gains u
  ON u.video_id = g.video_id AND g.snapshot_date - u.snapshot_date BETWEEN 1 AND 7
GROUP BY ALL HAVING baseline_days >= 3 AND g.view_gain >= 50 AND g.view_gain > 5 * baseline"""

MEDIAN_VIEWS_AS_OF_DAY = f"""
WITH standing AS (
    FROM (SELECT DISTINCT snapshot_date AS as_of FROM fact_video_stats)
    JOIN fact_video_stats ON snapshot_date <= as_of
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY as_of, video_id)
)
SELECT as_of, topic, {PERIOD} AS period, count(*) AS n, median(view_count) AS median_views
FROM standing JOIN video_topic USING (video_id) JOIN dim_video USING (video_id) GROUP BY ALL"""

VIEWS_AT_EQUAL_AGE = f"""
WITH {_VIEWS}, targets AS (SELECT video_id, {PUB_DATE} + 30 AS target_date FROM dim_video)
SELECT t.video_id, target_date, b.snapshot_date AS date_before, a.snapshot_date AS date_after,
       b.view_count + (a.view_count - b.view_count) * (target_date - date_before)
           / greatest(date_after - date_before, 1) AS views_day_30
FROM targets t
ASOF JOIN views b ON t.video_id = b.video_id AND t.target_date >= b.snapshot_date
ASOF JOIN views a ON t.video_id = a.video_id AND t.target_date <= a.snapshot_date"""

SNAPSHOT_COVERAGE = f"""
WITH {_CALENDAR}
SELECT report_date, count(d.video_id) AS known, count(f.video_id) AS measured,
       count(f.video_id) / nullif(count(d.video_id), 0) AS coverage
FROM calendar
LEFT JOIN dim_video d ON coalesce(timezone('UTC', first_seen_at)::DATE <= report_date, true)
LEFT JOIN fact_video_stats f ON f.video_id = d.video_id AND snapshot_date = report_date
GROUP BY ALL"""

SNAPSHOT_GAPS = f"""
WITH {_CALENDAR}, missed AS (
    SELECT v.video_id, report_date,
           report_date - (row_number() OVER (PARTITION BY v.video_id ORDER BY report_date))::INT
               AS stretch
    FROM (SELECT video_id, min(snapshot_date) AS first_day FROM fact_video_stats GROUP BY ALL) v
    JOIN calendar ON report_date >= first_day
    ANTI JOIN fact_video_stats f ON f.video_id = v.video_id AND snapshot_date = report_date
)
SELECT video_id, min(report_date) AS gap_start, max(report_date) AS gap_end, count(*)::INT AS days,
       max(report_date) = (SELECT max(snapshot_date) FROM fact_video_stats) AS ongoing
FROM missed GROUP BY video_id, stretch"""

METADATA_HISTORY = f"""
WITH {ITEMS}, sightings AS (
    SELECT *, row_number() OVER seen = 1 OR title IS DISTINCT FROM lag(title) OVER seen
              OR channel_title IS DISTINCT FROM lag(channel_title) OVER seen AS is_change
    FROM items WHERE snippet IS NOT NULL AND video_id <> ''
    WINDOW seen AS (PARTITION BY video_id ORDER BY fetched_at, item_id)
), numbered AS (
    SELECT *,
           sum(is_change::INT) OVER (PARTITION BY video_id ORDER BY fetched_at, item_id) AS number
    FROM sightings
)
SELECT video_id, number::INT AS version_no, title, channel_title, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY video_id ORDER BY number) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY video_id, number, title, channel_title"""

CATALOG_DRIFT = f"""
WITH {ITEMS}, seen AS (
    FROM items WHERE snippet IS NOT NULL AND content_details IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, item_id DESC) = 1
), compared AS (
    SELECT video_id,
           unnest(['title', 'channel_id', 'channel_title', 'category_id', 'definition']) AS field,
           unnest([d.title, d.channel_id, d.channel_title, d.category_id, d.definition])
               AS stored_value,
           unnest([s.title, s.channel_id, s.channel_title, s.category_id, s.definition])
               AS seen_value,
           fetched_at AS seen_at, unnest([true, false, true, false, true]) AS merge_repairs
    FROM dim_video d JOIN seen s USING (video_id)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM seen_value"""

CHANNEL_IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (
    FROM (SELECT channel_id, channel_title FROM dim_video
          UNION SELECT snippet.channelId, snippet.channelTitle FROM video_items)
    WHERE channel_id <> '' AND channel_title <> ''
), namesakes AS (
    SELECT x.channel_id AS a, y.channel_id AS b FROM named x JOIN named y USING (channel_title)
), {_connected_components_sql("SELECT channel_id FROM named", "namesakes")}
SELECT channel_id, lowest AS group_id, members AS group_size, count(*) AS titles
FROM named JOIN components ON node = channel_id GROUP BY ALL"""

QUOTA_USAGE = """
WITH runs AS (
    SELECT run_id FROM search_pages UNION SELECT run_id FROM video_items
    UNION SELECT run_id FROM detail_pages
), calls AS (
    SELECT run_id,
           (SELECT count(DISTINCT page_id) FROM search_pages WHERE run_id = r.run_id)
               AS search_calls,
           (SELECT (count(DISTINCT item_id) + 49) // 50 FROM video_items WHERE run_id = r.run_id)
           + (SELECT count(DISTINCT page_id) FROM detail_pages WHERE run_id = r.run_id)
               AS detail_calls
    FROM runs r
)
SELECT *, 100 * search_calls + detail_calls AS quota_units FROM calls"""

SEARCH_TERM_YIELD = f"""
WITH {HITS}, found AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS terms
    FROM (SELECT DISTINCT term_id, video_id FROM kept_hits SEMI JOIN search_terms USING (term_id))
)
SELECT term_id, topic,
       (SELECT 100 * count(DISTINCT page_id) FROM search_pages p WHERE p.term_id = t.term_id)
           AS quota_units,
       count(f.video_id) AS videos, count(f.video_id) - count(d.video_id) AS new_videos,
       count(*) FILTER (terms = 1) AS sole_videos
FROM search_terms t LEFT JOIN found f USING (term_id) LEFT JOIN dim_video d USING (video_id)
GROUP BY term_id, topic"""

DISCOVERY_COMPLETENESS = f"""
WITH {HITS}, terms AS (SELECT *, lower(trim(term, ' ')) AS wording FROM search_terms), effort AS (
    SELECT topic, window_id, count(*) AS searches, count(hit_rank) AS full_searches,
           count(DISTINCT wording) AS wordings
    FROM (SELECT DISTINCT run_id, term_id, window_id FROM search_pages) JOIN terms USING (term_id)
    LEFT JOIN (FROM hits WHERE hit_rank = 100) USING (run_id, term_id, window_id) GROUP BY ALL
), sightings AS (
    SELECT topic, window_id, video_id, count(DISTINCT wording) AS times, min(hit_rank) AS best
    FROM hits JOIN terms USING (term_id) GROUP BY ALL
), counted AS (
    SELECT effort.*, count(*) FILTER (best <= 100) AS videos, count(video_id) AS listed_videos,
           count(*) FILTER (times = 1) AS once, count(*) FILTER (times = 2) AS twice
    FROM effort LEFT JOIN sightings USING (topic, window_id) GROUP BY ALL
)
SELECT * EXCLUDE (once, twice),
       listed_videos + (wordings - 1) / wordings * once * (once - 1) / (2 * twice + 2)
           AS estimated_videos,
       videos / nullif(estimated_videos, 0) AS found_share
FROM counted"""

SEARCH_RANK_CHANGES = f"""
WITH {HITS}, successive AS (
    SELECT *, lag(run_id) OVER (PARTITION BY term_id, window_id ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id, term_id, window_id FROM search_pages)
    QUALIFY previous_run_id IS NOT NULL
), ranks AS (
    SELECT s.*, video_id, min(hit_rank) FILTER (h.run_id = s.run_id) AS rank_now,
           min(hit_rank) FILTER (h.run_id = previous_run_id) AS rank_before
    FROM successive s LEFT JOIN kept_hits h USING (term_id, window_id) GROUP BY ALL
)
SELECT run_id, term_id, window_id, previous_run_id,
       count(rank_now) FILTER (rank_before IS NULL) AS entered,
       count(rank_before) FILTER (rank_now IS NULL) AS dropped,
       count(rank_now - rank_before) AS stayed, avg(abs(rank_now - rank_before)) AS mean_move
FROM ranks GROUP BY ALL"""

RISING_TAGS = f"""
WITH {REPORT_ROWS}, {VIDEO_TAGS}, counted AS (
    SELECT topic, tag, {_PERIOD_COUNTS}, (n_after + 1) / (n_before + 1) AS growth
    FROM report_rows JOIN video_tags USING (video_id) GROUP BY topic, tag HAVING count(*) >= 3
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY growth DESC, tag))::INT AS place,
       tag, n_before, n_after, growth
FROM counted QUALIFY place <= 25"""

TAG_FAMILIES = f"""
WITH RECURSIVE {VIDEO_TAGS}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags
), related AS (
    SELECT x.tag AS a, y.tag AS b FROM sized x JOIN sized y USING (video_id) GROUP BY ALL
    HAVING count(*) >= 2 AND 10 * count(*) >= min(x.videos + y.videos) - count(*)
), {_connected_components_sql("SELECT tag FROM video_tags", "related")}
SELECT DISTINCT tag, videos, lowest AS family, members AS family_size
FROM sized JOIN components ON node = tag"""
