"""K-means segmentation of channels by video count, median views and recency."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.medians import exact_medians
from viewtide.session import checkpoint
from viewtide.settings import CUTOFF
from viewtide.sources.tables import StarSchema

SEED = 7


def build_channel_profiles(star: StarSchema, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return each channel's video count, median views and share of videos published since ``cutoff``.

    Only videos with a valid view count are included.
    """
    videos_df = (
        star.catalog.where(F.col("channel_id").isNotNull())
        .join(star.latest(), "video_id")
        .where(F.col("view_count") >= 0)
    )
    medians_df = exact_medians(
        videos_df, ["channel_id"], {"views": F.col("view_count")}
    )
    is_after_cutoff = (F.col("published_at") >= F.lit(cutoff)).cast("double")
    recency_df = videos_df.groupBy("channel_id").agg(
        F.avg(is_after_cutoff).alias("after_share")
    )
    return medians_df.join(recency_df, "channel_id").select(
        "channel_id", F.col("n").alias("videos"), "median_views", "after_share"
    )


def with_segments(profiles_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each channel's ``segment``, numbered in ascending order of the centroid's video count.

    Channels are clustered on standardized ln(videos), ln(1 + median views) and recency.
    """
    profiles_df = checkpoint(profiles_df)
    features = [F.log("videos"), F.log1p("median_views"), F.col("after_share")]
    stats = profiles_df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles_df.withColumn("segment", F.lit(1))
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=SEED, maxIter=50, tol=0.01).fit(features_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*profiles_df.columns, segment)
