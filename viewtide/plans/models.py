"""Queries that train and apply models. Held-out evaluation metrics are logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from viewtide.models import forecast, segments, themes, topics
from viewtide.reports.rows import linked_videos
from viewtide.session import checkpoint, new_work_dir
from viewtide.sources.tables import read_star_schema

logger = logging.getLogger(__name__)


def topic_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a topic for every video, training on the titles and tags of single-topic videos.

    The model is saved to ``model_dir``, which must not exist yet.
    """
    star = read_star_schema(spark, data_dir)
    videos = checkpoint(topics.examples(star.catalog, star.links))
    model = topics.train(videos)
    predictions = topics.classify(model, videos)
    if model is not None:
        model_dir = model_dir or new_work_dir(spark, "topic-model")
        model.save(model_dir)
        accuracy = topics.held_out_accuracy(predictions)
        logger.info(
            "Saved the topic model to %s. Test accuracy: %s", model_dir, accuracy
        )
    return predictions


def view_gain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each video's predicted view gain against its actual gain in the last seven days."""
    star = read_star_schema(spark, data_dir)
    backtest_results = checkpoint(forecast.backtest(star.catalog, star.facts))
    logger.info(
        "Mean error of ln(1 + gain): %s", forecast.mean_log_error(backtest_results)
    )
    return backtest_results


def channel_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster channels into segments by publication volume, audience and recency."""
    return segments.with_segments(
        segments.build_channel_profiles(read_star_schema(spark, data_dir)), count
    )


def emerging_themes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Learn themes per topic from titles and tags, and flag those that grew after the cutoff."""
    return themes.detect_emerging_themes(
        linked_videos(read_star_schema(spark, data_dir)), min_share
    )
