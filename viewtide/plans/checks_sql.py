"""DuckDB SQL equivalents of the checks in :mod:`viewtide.plans.checks`.

``VIOLATIONS`` validates the tables ``dims``, ``facts`` and ``links``, which need ``batch`` and
``row_id`` columns. Either ``STAGED_BATCHES`` or ``DISCOVERY_BATCHES`` can define them as CTEs.
"""

from viewtide.plans.common_sql import (
    ALLOWED_TOPICS,
    COUNTERS,
    ITEMS,
    REQUESTED_VIDEOS,
    parse_date_sql,
    parse_timestamp_sql,
)

_TABLE_NAMES = {"dims": "staged_dim", "facts": "staged_facts", "links": "staged_topics"}
_HAS_CATALOG_RECORD = """EXISTS (
    FROM dims d WHERE d.batch = r.batch AND d.video_id IS NOT DISTINCT FROM r.video_id)"""
_IS_UNKNOWN_VIDEO = f"""video_id IS NOT NULL AND NOT {_HAS_CATALOG_RECORD}
    AND NOT EXISTS (FROM dim_video v WHERE v.video_id = r.video_id)"""
_IS_DUPLICATE_SNAPSHOT = """EXISTS (
    FROM facts f WHERE f.batch = r.batch AND f.video_id IS NOT DISTINCT FROM r.video_id
    AND f.snapshot_date IS NOT DISTINCT FROM r.snapshot_date AND f.row_id < r.row_id)"""


def _union_checks_sql(*checks: tuple[str, str, str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT batch, '{_TABLE_NAMES[table]}' AS table_name, row_id, '{rule}' AS rule,
               '{field}' AS field, video_id, {field}::VARCHAR AS value
        FROM {table} r WHERE {condition}""" for table, rule, field, condition in checks)


_QUALITY_VIOLATIONS = _union_checks_sql(
    ("dims", "required", "video_id", "coalesce(video_id, '') = ''"),
    ("dims", "required", "published_at", "coalesce(published_at, '') = ''"),
    ("dims", "negative", "duration_sec", "duration_sec < 0"),
    ("facts", "views_missing", "view_count", "view_count IS NULL"),
    ("facts", "negative", "view_count", "view_count < 0"),
    ("facts", "negative", "like_count", "like_count < 0"),
    ("facts", "negative", "comment_count", "comment_count < 0"),
    ("facts", "duplicate", "snapshot_date", _IS_DUPLICATE_SNAPSHOT),
    ("facts", "orphan", "video_id", f"NOT {_HAS_CATALOG_RECORD}"),
    ("links", "topic", "topic", f"coalesce(topic, '') NOT IN {ALLOWED_TOPICS}"),
    ("links", "orphan", "video_id", f"NOT {_HAS_CATALOG_RECORD}"),
)
_CONSTRAINT_VIOLATIONS = _union_checks_sql(
    *[
        (table, "too_long", "video_id", "length(video_id) > 20")
        for table in _TABLE_NAMES
    ],
    *[(table, "not_null", "video_id", "video_id IS NULL") for table in _TABLE_NAMES],
    ("dims", "too_long", "channel_id", "length(channel_id) > 30"),
    ("dims", "too_long", "category_id", "length(category_id) > 5"),
    ("dims", "too_long", "definition", "length(definition) > 2"),
    ("dims", "too_long", "default_language", "length(default_language) > 10"),
    ("dims", "too_long", "region", "length(region) > 5"),
    ("dims", "not_null", "published_at", "published_at IS NULL"),
    (
        "dims",
        "unreadable",
        "published_at",
        f"published_at IS NOT NULL AND ({parse_timestamp_sql('published_at')}) IS NULL",
    ),
    (
        "dims",
        "overflow",
        "duration_sec",
        "duration_sec NOT BETWEEN -2147483648 AND 2147483647",
    ),
    ("facts", "not_null", "snapshot_date", "snapshot_date IS NULL"),
    (
        "facts",
        "unreadable",
        "snapshot_date",
        f"snapshot_date IS NOT NULL AND ({parse_date_sql('snapshot_date')}) IS NULL",
    ),
    ("facts", "unknown_video", "video_id", _IS_UNKNOWN_VIDEO),
    ("links", "too_long", "topic", "length(topic) > 20"),
    ("links", "not_null", "topic", "topic IS NULL"),
    ("links", "unknown_video", "video_id", _IS_UNKNOWN_VIDEO),
)
VIOLATIONS = f"quality_faults AS ({_QUALITY_VIOLATIONS}), constraint_faults AS ({_CONSTRAINT_VIOLATIONS})"

STAGED_BATCHES = ", ".join(
    f"{alias} AS (SELECT file_stamp AS batch, * FROM {table})"
    for alias, table in _TABLE_NAMES.items()
)

DISCOVERY_BATCHES = f"""{REQUESTED_VIDEOS}, {ITEMS},
dims AS (
    SELECT run_id AS batch, item_id AS row_id, *
    FROM items JOIN wanted USING (run_id, video_id) WHERE run_kind = 'discovery'
), facts AS (
    SELECT batch, row_id, video_id, snapshot_date::VARCHAR AS snapshot_date, {COUNTERS} FROM dims
), links AS (SELECT batch, row_id, video_id, unnest(topics) AS topic FROM dims)"""

_STAGED_SELECT_PREFIX = (
    f"WITH {STAGED_BATCHES}, {VIOLATIONS} SELECT * RENAME (batch AS file_stamp) FROM"
)

ALL_CHECKS = f"{_STAGED_SELECT_PREFIX} quality_faults"
CHECK_TABLE_CONSTRAINTS = f"{_STAGED_SELECT_PREFIX} constraint_faults"
CHECK_REQUIRED_FIELDS = f"{ALL_CHECKS} WHERE rule = 'required'"
CHECK_VIEWS_PRESENT = f"{ALL_CHECKS} WHERE rule = 'views_missing'"
CHECK_COUNTS_NON_NEGATIVE = (
    f"{ALL_CHECKS} WHERE rule = 'negative' AND table_name = 'staged_facts'"
)
CHECK_DURATION_NON_NEGATIVE = (
    f"{ALL_CHECKS} WHERE rule = 'negative' AND table_name = 'staged_dim'"
)
CHECK_TOPICS_ALLOWED = f"{ALL_CHECKS} WHERE rule = 'topic'"
CHECK_DUPLICATE_SNAPSHOTS = f"{ALL_CHECKS} WHERE rule = 'duplicate'"
CHECK_ORPHAN_FACTS = (
    f"{ALL_CHECKS} WHERE rule = 'orphan' AND table_name = 'staged_facts'"
)
CHECK_ORPHAN_TOPICS = (
    f"{ALL_CHECKS} WHERE rule = 'orphan' AND table_name = 'staged_topics'"
)


def count_in_batch(table: str) -> str:
    """Build a correlated subquery counting the rows of ``table`` in outer row ``b``'s batch."""
    return f"(SELECT count(*) FROM {table} t WHERE t.batch = b.batch)"


ROW_COUNTS = f"""{count_in_batch("dims")} AS dim_rows, {count_in_batch("facts")} AS fact_rows,
    {count_in_batch("links")} AS topic_rows"""
FILE_STAMPS = """stamps AS (
    SELECT file_stamp AS batch FROM staged_dim UNION SELECT file_stamp FROM staged_facts
    UNION SELECT file_stamp FROM staged_topics)"""

BATCH_ROW_COUNTS = f"""
WITH {STAGED_BATCHES}, {FILE_STAMPS} SELECT batch AS file_stamp, {ROW_COUNTS} FROM stamps b"""

SNAPSHOT_CHECKS = f"""
WITH {ITEMS}, readings AS (
    FROM items WHERE run_kind = 'snapshot' AND video_id IN (SELECT video_id FROM dim_video)
), counters AS (
    SELECT *, unnest(['view_count', 'like_count', 'comment_count']) AS field,
           unnest([{COUNTERS}]) AS amount
    FROM readings
)
SELECT run_id, item_id, 'negative' AS rule, field, video_id, amount::VARCHAR AS value
FROM counters WHERE amount < 0
UNION ALL
SELECT run_id, item_id, 'views_missing', 'view_count', video_id, NULL
FROM readings WHERE view_count IS NULL
UNION ALL
SELECT run_id, item_id, 'duplicate', 'snapshot_date', video_id, snapshot_date::VARCHAR
FROM readings
QUALIFY row_number() OVER (PARTITION BY run_id, video_id, snapshot_date ORDER BY item_id) > 1"""

QUALITY_GATE = f"""
WITH {DISCOVERY_BATCHES}, {VIOLATIONS}
SELECT *, quality_violations + constraint_violations = 0 AS passed
FROM (
    SELECT batch AS run_id, {ROW_COUNTS}, {count_in_batch("quality_faults")} AS quality_violations,
           {count_in_batch("constraint_faults")} AS constraint_violations
    FROM (SELECT DISTINCT run_id AS batch FROM video_items WHERE run_kind = 'discovery') b
)"""
