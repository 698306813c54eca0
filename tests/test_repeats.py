"""Test that deduplication is exact and does not shuffle rows that are already unique."""

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import assert_rows_equal, collect_rows
from viewtide.operators.normalize import deduplicate_items
from viewtide.plans import ingest

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_unique_items_are_not_shuffled(spark, tmp_path):
    items = [b.item(item_id, 1, f"v{item_id}") for item_id in range(1000)]
    b.append_parquet_file(tmp_path, "video_items", items + items[:10])
    dim_df = ingest.build_dim_rows(spark, str(tmp_path))
    item_partitions = collect_rows(dim_df.select("item_id", F.spark_partition_id()))
    assert sorted(item_id for item_id, _ in item_partitions) == list(range(1000))
    assert {
        partition_id for item_id, partition_id in item_partitions if item_id >= 10
    } == {0}


@pytest.mark.parametrize("words", [1, 16, 1 << 20])
def test_removes_duplicates_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr("viewtide.operators.repeats.MARK_WORDS", words)
    distinct_rows = [(n, "a") for n in range(-300, 300)] + [
        (7, "b"),
        (None, "c"),
        (None, None),
    ]
    items_df = b.make_df(
        spark,
        "item_id long, id string",
        distinct_rows + distinct_rows[::3] + [(5, "a")] * 50,
    )
    assert_rows_equal(deduplicate_items(items_df), distinct_rows)
