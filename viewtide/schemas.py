"""Explicit schemas for all data the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


# Star schema tables.
CATALOG_TABLE = "dim_video"
FACT_TABLE = "fact_video_stats"
LINK_TABLE = "video_topic"
LATEST_FACT_TABLE = "newest_facts"
COUNTERS = ("view_count", "like_count", "comment_count")

CATALOG = record(
    video_id=STRING,
    title=STRING,
    channel_id=STRING,
    channel_title=STRING,
    published_at=TIMESTAMP,
    category_id=STRING,
    duration_sec=INT,
    definition=STRING,
    default_language=STRING,
    region=STRING,
    tags=STRING_ARRAY,
    first_seen_at=TIMESTAMP,
)
FACTS = record(
    video_id=STRING,
    snapshot_date=DATE,
    view_count=LONG,
    like_count=LONG,
    comment_count=LONG,
)
LINKS = record(video_id=STRING, topic=STRING)
STAR_SCHEMAS = {CATALOG_TABLE: CATALOG, FACT_TABLE: FACTS, LINK_TABLE: LINKS}

# Input records for a load. Dates remain strings and durations remain longs until validated.
CATALOG_RECORD = record(
    video_id=STRING,
    title=STRING,
    channel_id=STRING,
    channel_title=STRING,
    published_at=STRING,
    category_id=STRING,
    duration_sec=LONG,
    definition=STRING,
    default_language=STRING,
    region=STRING,
    tags=STRING_ARRAY,
)
FACT_RECORD = record(
    video_id=STRING,
    snapshot_date=STRING,
    view_count=LONG,
    like_count=LONG,
    comment_count=LONG,
)
LINK_RECORD = LINKS
STAGED_POSITION = record(row_id=LONG, file_stamp=STRING)

# Video API responses, using the API's own field names.
SNIPPET = record(
    title=STRING,
    channelId=STRING,
    channelTitle=STRING,
    publishedAt=STRING,
    categoryId=STRING,
    defaultAudioLanguage=STRING,
    defaultLanguage=STRING,
    tags=STRING_ARRAY,
)
CONTENT_DETAILS = record(duration=STRING, definition=STRING)
STATISTICS = record(viewCount=STRING, likeCount=STRING, commentCount=STRING)
RESOURCE = record(
    id=STRING, snippet=SNIPPET, contentDetails=CONTENT_DETAILS, statistics=STATISTICS
)

# API responses as written to the landing zone by the collector.
SEARCH_PAGES = record(
    page_id=LONG,
    run_id=LONG,
    term_id=LONG,
    window_id=LONG,
    page_no=INT,
    fetched_at=TIMESTAMP,
    items=ArrayType(record(id=record(kind=STRING, videoId=STRING))),
    next_page_token=STRING,
)
VIDEO_ITEMS = record(
    item_id=LONG,
    run_id=LONG,
    run_kind=STRING,
    snapshot_date=DATE,
    fetched_at=TIMESTAMP,
    id=STRING,
    snippet=SNIPPET,
    content_details=CONTENT_DETAILS,
    statistics=STATISTICS,
)
DETAIL_PAGES = record(
    page_id=LONG, run_id=LONG, snapshot_date=DATE, fetched_at=TIMESTAMP, body=STRING
)

# Allowed values of run_kind.
DISCOVERY = "discovery"
SNAPSHOT = "snapshot"

TABLES = {
    **STAR_SCHEMAS,
    "search_terms": record(term_id=LONG, term=STRING, topic=STRING),
    "publication_windows": record(
        window_id=LONG, published_after=TIMESTAMP, published_before=TIMESTAMP
    ),
    "search_pages": SEARCH_PAGES,
    "video_items": VIDEO_ITEMS,
    "detail_pages": DETAIL_PAGES,
    "staged_dim": concat_schemas(STAGED_POSITION, CATALOG_RECORD),
    "staged_facts": concat_schemas(STAGED_POSITION, FACT_RECORD),
    "staged_topics": concat_schemas(STAGED_POSITION, LINK_RECORD),
}
