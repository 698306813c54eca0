"""Test the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from viewtide.operators import ordering
from viewtide.operators.joins import skew_aware_join
from viewtide.plans import analysis, ingest, reports
from viewtide.plans.registry import QUERIES, get_reference_sql


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame, run: bool = False) -> str:
        if run:
            df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_reports_avoid_python_udfs_and_cartesian_products(spark, sample_dir, plan_of):
    for name, query in QUERIES.items():
        if query.__module__ in (reports.__name__, ingest.__name__):
            plan = plan_of(query(spark, sample_dir))
            assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop", plan), name


def test_volume_report_prunes_counter_and_text_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.volume_by_topic_period(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "video_id:string",
        "video_id:string,topic:string",
        "video_id:string,published_at:timestamp",
    }


def test_latest_snapshot_avoids_sort(spark, sample_dir, plan_of):
    assert "Sort" not in plan_of(reports.latest_snapshot(spark, sample_dir))


def test_video_channel_and_topic_filters_are_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(video_id,v)" in plan_of(
        reports.video_history(spark, sample_dir, "v")
    )
    plan = plan_of(reports.channel_drilldown(spark, sample_dir, ["IA"], "c"))
    assert "EqualTo(channel_title,c)" in plan and "EqualTo(topic,IA)" in plan


def test_build_fact_rows_prunes_snippet_column(spark, sample_dir, plan_of):
    assert "snippet" not in plan_of(ingest.build_fact_rows(spark, sample_dir))


@pytest.mark.parametrize(
    "query", [reports.channel_top_videos, analysis.trending_videos]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query", [reports.median_views_by_topic_period, reports.channel_stats]
)
def test_exact_medians_and_totals_scan_each_table_once(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir), run=True)
    for table in ("dim_video", "fact_video_stats", "video_topic"):
        assert plan.count(f"{table}.parquet") == 1


def test_hot_key_is_split_in_skew_aware_join_but_not_in_plain_join(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(200_000, numPartitions=8).select(join_key, "id")
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in plan_of(
        skew_aware_join(skewed_df, counts_df, ["key"]).agg(F.sum("id")), run=True
    )
    assert "skew=true" not in plan_of(
        skewed_df.join(counts_df, "key").agg(F.sum("id")), run=True
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", ["metadata_history", "counter_drop_stream"])
def test_slicing_hot_keys_does_not_change_result(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(ordering, "hot_keys", lambda df, key: ["v1", "v2"])
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(name))
