"""Ordered operations scale by adding partitions, so the rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import assert_matches_sql, collect_rows
from viewtide.operators import ordering
from viewtide.plans.registry import QUERIES, get_reference_sql
from viewtide.streaming import drops

ROWS_PER_TASK = 100


@pytest.fixture
def data_dir(tmp_path, monkeypatch, configure):
    """Write enough items for twenty tasks and set the session to two shuffle partitions."""
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    items = [
        b.item(n, n % 3, f"v{n % 500}", str(n % 7)) for n in range(20 * ROWS_PER_TASK)
    ]
    return b.write_tables(tmp_path, video_items=items)


def test_counter_drop_partition_sizes_are_bounded(spark, data_dir, monkeypatch):
    original_changed_links = drops._changed_links
    sizes = []

    def spy_changed_links(readings):
        sizes.extend(
            size
            for _, size in collect_rows(
                readings.groupBy(F.spark_partition_id()).count()
            )
        )
        return original_changed_links(readings)

    monkeypatch.setattr(drops, "_changed_links", spy_changed_links)
    alerts = QUERIES["counter_drop_stream"](spark, data_dir)
    assert_matches_sql(alerts, data_dir, get_reference_sql("counter_drop_stream"))
    assert max(sizes) < 2 * ROWS_PER_TASK


def test_metadata_history_partition_sizes_are_bounded(spark, data_dir):
    versions = QUERIES["metadata_history"](spark, data_dir)
    assert_matches_sql(versions, data_dir, get_reference_sql("metadata_history"))
    sizes = collect_rows(versions.groupBy(F.spark_partition_id()).sum("sightings"))
    assert max(size for _, size in sizes) < 2 * ROWS_PER_TASK


@pytest.mark.usefixtures("data_dir")
def test_key_exceeding_rows_per_task_is_hot_despite_small_share(spark, monkeypatch):
    monkeypatch.setattr(ordering, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(ordering, "HOT_KEY_ROWS", 1)
    df = spark.range(-3 * ROWS_PER_TASK, 2000).select(
        F.greatest("id", F.lit(0)).alias("key")
    )
    assert ordering.hot_keys(df, "key") == [0]
