"""Test the models for holdout performance, data leakage, and edge-case or empty input."""

import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import builders as b
from tests.brute_force import group_by_key
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from viewtide.models import forecast, segments, themes, topics
from viewtide.plans import models
from viewtide.plans.common_sql import CUTOFF, PUB_DATE, REPORT_ROWS
from viewtide.reports.rows import linked_videos
from viewtide.sources.tables import read_star_schema, read_tables

SPLITS_SQL = f"""
    SELECT video_id,
           CASE WHEN count(topic) <> 1 THEN 'unlabelled' WHEN day({PUB_DATE}) % 5 = 0 THEN 'test'
                ELSE 'train' END AS split,
           CASE WHEN count(topic) = 1 THEN min(topic) END AS label
    FROM dim_video LEFT JOIN video_topic USING (video_id) GROUP BY video_id, published_at"""
VIEW_GAINS_SQL = """
    SELECT o.video_id, o.view_count AS origin_views, l.view_count - o.view_count AS actual_gain
    FROM fact_video_stats o LEFT JOIN fact_video_stats l
      ON l.video_id = o.video_id AND l.snapshot_date = o.snapshot_date + 7
    WHERE o.snapshot_date = (SELECT max(snapshot_date) - 7 FROM fact_video_stats)
      AND o.view_count IS NOT NULL"""
CHANNEL_PROFILES_SQL = f"""
    WITH {REPORT_ROWS}
    SELECT channel_id, count(*) AS videos, median(view_count) AS median_views,
           avg((published_at >= {CUTOFF})::INT) AS after_share
    FROM dim_video JOIN latest USING (video_id)
    WHERE channel_id IS NOT NULL AND view_count >= 0 GROUP BY ALL"""


@pytest.fixture(params=["odd_dir", "empty_dir"])
def awkward_dir(request):
    return request.getfixturevalue(request.param)


class TestTopicClassifier:
    def test_beats_majority_class_baseline_and_can_be_reloaded(
        self, spark, sample_dir, tmp_path, caplog
    ):
        caplog.set_level("INFO", "viewtide")
        predictions_df = models.topic_classifier(spark, sample_dir, f"{tmp_path}/model")
        assert_matches_sql(
            predictions_df.select("video_id", "split", "label"), sample_dir, SPLITS_SQL
        )
        rows = predictions_df.collect()
        majority_label = statistics.mode(
            row.label for row in rows if row.split == "train"
        )
        test_rows = [row for row in rows if row.split == "test"]
        accuracy = statistics.fmean(
            row.predicted_topic == row.label for row in test_rows
        )
        assert (
            accuracy
            >= statistics.fmean(row.label == majority_label for row in test_rows) + 0.25
        )
        assert f"Test accuracy: {accuracy}" in caplog.text

        star = read_star_schema(spark, sample_dir)
        reloaded_model = PipelineModel.load(f"{tmp_path}/model")
        rescored_df = topics.classify(
            reloaded_model, topics.examples(star.catalog, star.links)
        )
        assert_rows_equal(rescored_df, collect_rows(predictions_df))

    def test_training_excludes_test_split(self, spark):
        rows = [("a", "train", "IA", ["robot"]), ("b", "test", "DATA", ["table"])]
        rows += [("c", "unlabelled", None, [])]
        videos_df = b.make_df(
            spark,
            "video_id string, split string, label string, words array<string>",
            rows,
        )
        predictions_df = topics.classify(topics.train(videos_df), videos_df)
        assert_rows_equal(
            predictions_df.select("predicted_topic", "confidence"), [("IA", 1.0)] * 3
        )

        non_train_df = videos_df.where("split <> 'train'")
        predictions_df = topics.classify(topics.train(non_train_df), non_train_df)
        assert_rows_equal(
            predictions_df.select("predicted_topic", "confidence"), [(None, None)] * 2
        )

    def test_handles_edge_case_tables(self, spark, awkward_dir):
        predictions_df = models.topic_classifier(spark, awkward_dir)
        assert_matches_sql(
            predictions_df.select("video_id", "split", "label"), awkward_dir, SPLITS_SQL
        )
        assert all(0 <= row.confidence <= 1 for row in predictions_df.collect())


class TestForecast:
    def test_log_mae_is_at_most_half_of_median_baseline(self, spark, sample_dir):
        backtest_df = models.view_gain_forecast(spark, sample_dir)
        assert_matches_sql(
            backtest_df.drop("predicted_gain"), sample_dir, VIEW_GAINS_SQL
        )
        labelled_rows = collect_rows(
            backtest_df.select("actual_gain", "predicted_gain").dropna()
        )
        actual, predicted = np.log1p(np.maximum(labelled_rows, 0)).T
        assert (
            np.abs(predicted - actual).mean()
            <= np.abs(np.median(actual) - actual).mean() / 2
        )

    def test_future_view_counts_do_not_leak_into_forecast(self, spark, sample_dir):
        catalog_df, facts_df = read_tables(
            spark, sample_dir, "dim_video", "fact_video_stats"
        )
        origin = facts_df.agg(F.max("snapshot_date")).first()[0] - timedelta(days=7)
        masked_views = F.when(F.col("snapshot_date") > origin, 0).otherwise(
            F.col("view_count")
        )
        expected = collect_rows(forecast.forecast(catalog_df, facts_df, origin))
        actual_df = forecast.forecast(
            catalog_df, facts_df.withColumn("view_count", masked_views), origin
        )
        assert sorted(collect_rows(actual_df)) == sorted(expected)

    def test_trains_on_snapshots_of_any_age(self, spark):
        days = [*range(-150, -100), 1]
        facts = [
            b.fact(str(n), day, 100 * n * (day + 500))
            for n in range(1, 21)
            for day in days
        ]
        star = b.make_star(spark, [b.video(str(n)) for n in range(1, 21)], facts, [])
        forecast_df = forecast.forecast(star.catalog, star.facts, b.day(1))
        expected = {str(n): 700 * n for n in range(1, 21)}
        assert dict(collect_rows(forecast_df.drop("origin_views"))) == pytest.approx(
            expected, rel=0.25
        )

    def test_handles_edge_case_tables(self, spark, awkward_dir):
        backtest_df = models.view_gain_forecast(spark, awkward_dir)
        assert_matches_sql(
            backtest_df.drop("predicted_gain"), awkward_dir, VIEW_GAINS_SQL
        )
        assert all(
            0 <= row.predicted_gain < float("inf") for row in backtest_df.collect()
        )


class TestSegments:
    def test_segments_are_compact_and_non_empty(self, spark, sample_dir):
        channels_df = models.channel_segments(spark, sample_dir)
        assert_matches_sql(
            channels_df.drop("segment"), sample_dir, CHANNEL_PROFILES_SQL
        )
        videos, views, recency, segment = np.array(
            collect_rows(channels_df.drop("channel_id"))
        ).T
        features = np.column_stack([np.log(videos), np.log1p(views), recency])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segment) == {1, 2, 3, 4, 5}
        centroids = np.array(
            [features[segment == segment_id].mean(axis=0) for segment_id in range(1, 6)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) + 1 == segment).mean() >= 0.95
        assert ((features - centroids[segment.astype(int) - 1]) ** 2).sum() <= (
            features**2
        ).sum() / 2

    @pytest.mark.parametrize("kinds", [1, 2])
    def test_channels_with_identical_features_share_a_segment(self, spark, kinds):
        rows = [(str(i), 1 + i % kinds, 0.1, 0.1) for i in range(21)]
        schema = (
            "channel_id string, videos long, median_views double, after_share double"
        )
        segments_df = segments.with_segments(b.make_df(spark, schema, rows)).select(
            "videos", "segment"
        )
        assert_rows_equal(segments_df.distinct(), [(i, i) for i in range(1, kinds + 1)])

    def test_handles_edge_case_tables(self, spark, awkward_dir):
        channels_df = models.channel_segments(spark, awkward_dir)
        assert_matches_sql(
            channels_df.drop("segment"), awkward_dir, CHANNEL_PROFILES_SQL
        )


class TestThemes:
    def test_detects_seeded_themes_and_their_trends(self, spark):
        seeded_counts = {
            ("IA", "chat agents"): (0, 60),
            ("IA", "expert systems"): (70, 10),
            ("IA", "neural networks"): (50, 50),
            ("DATA", "spreadsheets"): (90, 90),
        }
        videos, links = [], []
        for (topic, theme), counts in seeded_counts.items():
            for year in Counter(dict(zip(("2020", "2024"), counts))).elements():
                video_id = f"v{len(videos)}"
                published_at = b.at(f"{year}-01-01")
                videos.append(
                    b.video(
                        video_id, title=f"All about {theme}", published_at=published_at
                    )
                )
                links.append(b.link(video_id, topic))
        rows = themes.detect_emerging_themes(
            linked_videos(b.make_star(spark, videos, [], links))
        ).collect()
        assert {
            (row.topic, row.theme): (row.n_before, row.n_after) for row in rows
        } == seeded_counts
        assert group_by_key((row.trend, row.theme) for row in rows) == {
            "new": {"chat agents"},
            "fading": {"expert systems"},
            "steady": {"neural networks", "spreadsheets"},
        }

    def test_detects_rare_theme_among_many_more_frequent_words(self, spark):
        titles = [f"common{n} subject{n}" for n in range(150)] * 8 + [
            "quantum maps"
        ] * 6
        videos = [b.video(str(n), title=title) for n, title in enumerate(titles)]
        star = b.make_star(
            spark, videos, [], [b.link(video["video_id"]) for video in videos]
        )
        themes_df = themes.detect_emerging_themes(linked_videos(star))
        assert dict(collect_rows(themes_df.select("theme", "n_before"))) == Counter(
            titles
        )

    def test_single_topic_yields_themes_without_boilerplate_words(
        self, spark, sample_dir
    ):
        single_topic_df = linked_videos(read_star_schema(spark, sample_dir)).where(
            "topic = 'IA'"
        )
        theme_names = {
            row.theme
            for row in themes.detect_emerging_themes(single_topic_df).collect()
        }
        assert {"chat agents", "machine learning", "neural networks"} <= theme_names
        assert not {"avec", "days", "for", "jours", "vs", "with"} & set(
            " ".join(theme_names).split()
        )

    def test_each_linked_video_is_counted_in_exactly_one_theme(
        self, spark, awkward_dir
    ):
        grouped_by_topic = models.emerging_themes(spark, awkward_dir).groupBy("topic")
        video_counts_df = grouped_by_topic.agg(
            F.sum(F.col("n_before") + F.col("n_after")).alias("n")
        )
        sql = """
            SELECT topic, count(*) AS n FROM video_topic JOIN dim_video USING (video_id)
            GROUP BY topic"""
        assert_matches_sql(video_counts_df, awkward_dir, sql)
