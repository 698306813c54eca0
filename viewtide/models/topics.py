"""Classify videos into topics by title and tags, without using search API quota.

The model is multinomial naive Bayes over hashed word features. It trains in one pass, needs no
vocabulary, and has a fixed size regardless of the catalog size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import utc_date
from viewtide.functions.text import video_words

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
NUM_HASH_FEATURES = 2**17
TEST_EVERY_NTH_DAY = 5


def examples(catalog_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each video's ``words``, ``split`` and ``label`` (null unless it has exactly one topic).

    Videos published on every fifth day of a month are held out for testing.
    """
    labels_df = links_df.groupBy("video_id").agg(
        F.when(F.count("*") == 1, F.min("topic")).alias("label")
    )
    split = (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(F.dayofmonth(utc_date("published_at")) % TEST_EVERY_NTH_DAY == 0, TEST)
        .otherwise(TRAIN)
    )
    return catalog_df.join(labels_df, "video_id", "left").select(
        "video_id", split.alias("split"), "label", video_words().alias("words")
    )


def train(videos_df: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the training split of :func:`examples`; return ``None`` if it is empty."""
    train_df = videos_df.where(F.col("split") == TRAIN)
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    if not label_indexer.labels:
        return None
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="class", smoothing=0.05),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_topic",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def classify(model: PipelineModel | None, videos_df: DataFrame) -> DataFrame:
    """Replace each video's ``words`` with its ``predicted_topic`` and that topic's probability."""
    passthrough_cols = videos_df.drop("words").columns
    if model is None:
        output_types = {"predicted_topic": "string", "confidence": "double"}
        return videos_df.select(
            *passthrough_cols,
            *[
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in output_types.items()
            ]
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(videos_df).select(
        *passthrough_cols, "predicted_topic", confidence
    )


def held_out_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the accuracy on the test split, or ``None`` if it is empty."""
    is_correct = (F.col("predicted_topic") == F.col("label")).cast("double")
    return (
        predictions_df.where(F.col("split") == TEST).agg(F.avg(is_correct)).first()[0]
    )
