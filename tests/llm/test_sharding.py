"""Test bounded-load consistent hashing against a sequential reference implementation."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, make_df
from viewtide.llm.queries import ring_shards
from viewtide.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)


def assign_sequentially(hashed_rows, nodes, capacities):
    points = [point for point, _ in nodes]
    loads = Counter()
    assignments = {}
    for position, doc_id in sorted(hashed_rows):
        start = bisect_right(points, position)
        clockwise = [shard for _, shard in nodes[start:] + nodes[:start]]
        shard = next(
            candidate
            for candidate in clockwise
            if loads[candidate] < capacities[candidate]
        )
        assignments[doc_id] = (shard, loads[shard], clockwise[0])
        loads[shard] += 1
    return assignments


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shards_match_sequential_assignment(spark, many_partitions, slack):
    keys = [
        None if n % 50 == 1 else "hot" if n % 3 == 0 else str(n) for n in range(1003)
    ]
    df = make_df(spark, enumerate(keys))
    hashed = map(tuple, df.select(F.xxhash64("text"), "doc_id").collect())
    expected = assign_sequentially(
        hashed, build_hash_ring(spark, 7, 5), compute_shard_capacities(1003, 7, slack)
    )

    actual = collect_by_id(
        assign_shards(df, "text", 7, ["doc_id"], slack, virtual_nodes=5)
    )
    assert {
        n: (r["shard"], r["slot"], r["home_shard"]) for n, r in actual.items()
    } == expected
    loads = Counter(row["shard"] for row in actual.values()).values()
    assert max(loads) == (158 if slack else 144) and (slack or min(loads) == 143)


def test_duplicate_rows_get_balanced_shards_and_contiguous_slots(
    spark, many_partitions
):
    sharded = assign_shards(make_df(spark, [(None, None)] * 41), "text", 4, ["doc_id"])
    expected = [
        (shard, slot) for shard in range(4) for slot in range(10 + (shard == 0))
    ]
    assert sorted(map(tuple, sharded.select("shard", "slot").collect())) == expected


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.12), (0.25, 0.07)])
def test_adding_a_shard_moves_few_rows(spark, slack, most_moved):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_id(assign_shards(df, "doc_id", n, slack=slack)) for n in (16, 17)
    )
    moved_fraction = sum(before[n]["shard"] != after[n]["shard"] for n in before) / len(
        before
    )
    assert 0.04 < moved_fraction < most_moved


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    sharded = assign_shards(
        make_df(spark, [(n, f"text {n}") for n in range(30)]), "doc_id", 3
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert collect_by_id(spark.read.parquet(str(tmp_path / "shards"))) == collect_by_id(
        sharded
    )
    second_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [row["slot"] for row in second_shard.collect()] == list(range(10))


def test_ring_shards_is_balanced_and_uses_no_python_udfs(spark, sample_dir):
    result = ring_shards(spark, sample_dir)
    assert set(Counter(row["shard"] for row in result.collect()).values()) == {62, 63}
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
