"""Synthetic test data builders with defaults, so tests only specify the relevant fields."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.schemas import STAR_SCHEMAS, TABLES
from viewtide.session import create_small_df
from viewtide.sources.tables import StarSchema


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 June 2026."""
    return date(2026, 5, 31) + timedelta(days=day_number)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_star(
    spark: SparkSession, videos: list[dict], facts: list[dict], links: list[dict]
) -> StarSchema:
    return StarSchema(
        *(
            table(spark, name, rows)
            for name, rows in zip(STAR_SCHEMAS, (videos, facts, links))
        )
    )


def append_parquet_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def video(video_id, **values) -> dict:
    return {
        "video_id": video_id,
        "title": f"title of {video_id}",
        "channel_id": "c1",
        "channel_title": "Maps Weekly",
        "published_at": at("2020-03-04 05:06:07"),
        "category_id": "27",
        "duration_sec": 90,
        "definition": "hd",
        "default_language": "fr",
        "region": None,
        "tags": [],
        "first_seen_at": at("2026-01-01"),
    } | values


def fact(video_id, day_number: int, views=10, likes=1, comments=0) -> dict:
    return {
        "video_id": video_id,
        "snapshot_date": day(day_number),
        "view_count": views,
        "like_count": likes,
        "comment_count": comments,
    }


def link(video_id, topic="IA") -> dict:
    return {"video_id": video_id, "topic": topic}


def item(
    item_id, run_id, video_id, views="10", day_number=1, kind="snapshot", **values
) -> dict:
    """Build a raw landing item. ``values`` overrides snippet, statistics or top-level fields."""
    snippet = {
        "title": f"title in run {run_id}",
        "channelId": "c1",
        "channelTitle": "Maps Weekly",
        "publishedAt": "2023-01-02T03:04:05Z",
        "categoryId": "28",
        "defaultAudioLanguage": None,
        "defaultLanguage": "en",
        "tags": ["a"],
    }
    statistics = {"viewCount": views, "likeCount": "1", "commentCount": "0"}
    for struct in (snippet, statistics):
        struct.update({field: values.pop(field) for field in struct if field in values})
    return {
        "item_id": item_id,
        "run_id": run_id,
        "run_kind": kind,
        "snapshot_date": day(day_number),
        "fetched_at": at(f"{day(day_number)} 06:00"),
        "id": video_id,
        "snippet": snippet,
        "content_details": {"duration": "PT1M", "definition": "hd"},
        "statistics": statistics,
    } | values


def search_page(page_id, run_id, term_id, video_ids, page_no=1, window_id=1) -> dict:
    items = video_ids and [
        {"id": {"kind": "video", "videoId": video_id}} for video_id in video_ids
    ]
    return {
        "page_id": page_id,
        "run_id": run_id,
        "term_id": term_id,
        "window_id": window_id,
        "page_no": page_no,
        "fetched_at": at("2026-06-01 03:00"),
        "items": items,
    }


def term(term_id, topic) -> dict:
    return {"term_id": term_id, "term": f"term {term_id}", "topic": topic}


def detail_page(page_id, run_id, body, day_number=1) -> dict:
    return {
        "page_id": page_id,
        "run_id": run_id,
        "snapshot_date": day(day_number),
        "fetched_at": at(f"{day(day_number)} 06:00"),
        "body": body,
    }


def staged_video(row_id, stamp, video_id, **values) -> dict:
    record = video(video_id, published_at="2023-01-02T03:04:05Z") | values
    return {"row_id": row_id, "file_stamp": stamp, **record}


def staged_fact(
    row_id, stamp, video_id, snapshot_date="2026-06-01", views=10, **values
) -> dict:
    record = fact(video_id, 1, views) | {"snapshot_date": snapshot_date} | values
    return {"row_id": row_id, "file_stamp": stamp, **record}


def staged_link(row_id, stamp, video_id, topic="IA") -> dict:
    return {"row_id": row_id, "file_stamp": stamp, **link(video_id, topic)}
