"""Cluster each topic's videos into themes and compare their shares before and after the cutoff.

A topic's vocabulary consists of *keywords*: words that are far more frequent in that topic than in
others and that, when used in a title, tend to be repeated as a tag. Either filter removes stop
words and boilerplate in any language without a stop word list, and each covers cases where the
other has no signal. A word's weight is the share of the topic's videos that do not contain it.

Each video is represented by its keyword sequence (identified by the ``wording`` column), and the
sequences are clustered with spherical k-means until convergence. Each cluster is a theme, named
after its centroid's top words. Centroids are seeded from every frequent phrase, so small themes can
be detected and results are deterministic. Clustering does not use dates. Every step is a join or
an aggregation, so all topics are clustered in the same passes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import period_counts
from viewtide.functions.text import joined, words
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.merge import union_by_name
from viewtide.operators.ordering import top_n_per_group
from viewtide.session import work_table

MIN_VIDEOS_PER_WORD = 3
MIN_DISTINCTIVENESS = 3

# Minimum videos per seed, as a count and as a share of the videos with its most frequent word.
MIN_VIDEOS_PER_SEED = 5
MIN_COHESION = 0.15
# Minimum cosine similarity for cluster assignment, and minimum weight of a word in a centroid.
MIN_SIMILARITY = 0.2
MIN_CENTROID_WEIGHT = 0.05
# Convergence threshold on the relative improvement of the objective per iteration.
TOLERANCE = 0.005

WORDS_IN_NAME = 3
NO_THEME = "(none)"

# A share change of at least three standard errors is a trend; a tenfold rise marks a new theme.
MIN_Z_SCORE = 3
NEW_THEME_MIN_GROWTH = 10

_WORD_KEYS = ["topic", "word"]
_THEME_KEYS = ["topic", "seed"]


def detect_emerging_themes(
    video_topics_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return one row per topic and theme with per-period video counts, shares and a ``trend``.

    ``video_topics_df`` has one row per video and topic. Each row is assigned to exactly one theme,
    or to ``(none)`` if no centroid is similar enough. ``trend`` is new, growing, steady or fading.
    ``min_share`` is the minimum fraction of a topic's videos required to seed a theme.
    """
    videos_df = work_table(
        video_topics_df.select(
            F.monotonically_increasing_id().alias("video"),
            *["topic", "period", "pub_date"],
            *[
                F.array_distinct(words(F.col(col_name))).alias(col_name)
                for col_name in ("title", "tags")
            ],
        )
    )
    sequences_df = work_table(
        _count_word_sequences(videos_df, work_table(_build_topic_vocabulary(videos_df)))
    )
    vectors_df = work_table(_build_unit_vectors(sequences_df))

    centroids_df = _select_seeds(sequences_df, min_share)
    objective = 0.0
    while True:
        assignments_df = work_table(_assign_clusters(vectors_df, centroids_df))
        centroids_df = work_table(
            _compute_centroids(vectors_df.join(assignments_df, "wording"))
        )
        # The norm of a cluster's vector sum equals its videos' total similarity to the centroid.
        prev_objective = objective
        objective = (
            centroids_df.dropDuplicates(_THEME_KEYS).agg(F.sum("length")).first()[0]
            or 0.0
        )
        if objective <= prev_objective * (1 + TOLERANCE):
            break

    agg_exprs = [
        F.min("first_published").alias("first_published"),
        *[F.sum(col_name).alias(col_name) for col_name in ("n_before", "n_after")],
    ]
    return _with_trends(
        sequences_df.join(assignments_df, "wording", "left")
        .groupBy(*_THEME_KEYS)
        .agg(*agg_exprs)
        .join(_names(centroids_df), _THEME_KEYS, "left")
        .groupBy("topic", F.coalesce("theme", F.lit(NO_THEME)).alias("theme"))
        .agg(*agg_exprs)
    )


def _explode_words(videos_df: DataFrame) -> DataFrame:
    """Return one row per video and distinct word. A video without words gets one null-word row."""
    exploded = F.posexplode_outer(F.array_union("title", "tags"))
    return videos_df.select("*", exploded.alias("at", "word"))


def _build_topic_vocabulary(videos_df: DataFrame) -> DataFrame:
    """Return each topic's keywords with document frequency (``uses``), ``weight`` and topic ``size``."""
    in_title = F.col("at") < F.size("title")
    in_tags = F.array_contains("tags", F.col("word"))
    word_counts_df = work_table(
        _explode_words(videos_df)
        .where(F.col("word").rlike(r"\p{L}"))
        .groupBy(*_WORD_KEYS)
        .agg(
            F.count("*").alias("uses"),
            F.count_if(in_title).alias("titles"),
            F.count_if(in_title & in_tags).alias("echoes"),
        )
    )
    topic_stats = union_by_name(
        [videos_df.select("topic", F.lit(1).alias("size")), word_counts_df]
    ).groupBy("topic")
    baseline_tag_rate = F.coalesce(
        F.try_divide(F.sum("echoes"), F.sum("titles")), F.lit(0)
    )
    topic_stats = topic_stats.agg(
        F.sum("size").alias("size"), baseline_tag_rate.alias("usual_echo")
    )

    doc_freq, topic_size, title_and_tag_freq, title_freq = map(
        F.col, ("uses", "size", "echoes", "titles")
    )
    other_topics_share = F.try_divide(
        F.col("all_uses") - doc_freq, videos_df.count() - topic_size
    )
    # Smoothed P(word in tags | word in title) - P(word in tags | word not in title).
    tag_rate_diff = title_and_tag_freq / (title_freq + 1) - (doc_freq - title_freq) / (
        topic_size - title_freq + 1
    )
    word_stats_df = word_counts_df.withColumn(
        "all_uses", F.sum("uses").over(Window.partitionBy("word"))
    )
    return (
        skew_aware_join(
            word_stats_df.where(doc_freq >= MIN_VIDEOS_PER_WORD), topic_stats, ["topic"]
        )
        .where(
            doc_freq / topic_size
            >= MIN_DISTINCTIVENESS * F.coalesce(other_topics_share, F.lit(0))
        )
        .where(F.greatest(tag_rate_diff, F.lit(0)) >= F.col("usual_echo") / 2)
        .select(
            *_WORD_KEYS,
            "uses",
            "size",
            (1 - doc_freq / (topic_size + 1)).alias("weight"),
        )
    )


def _count_word_sequences(videos_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Count videos per topic and ordered keyword sequence, the model's only input."""
    entry = F.struct("at", F.struct("word", "weight", "uses", "size").alias("entry"))
    ordered_words = F.sort_array(
        F.collect_list(F.when(F.col("uses").isNotNull(), entry))
    )["entry"]
    first_published = F.min("pub_date").alias("first_published")
    return (
        _explode_words(videos_df)
        .join(vocabulary_df, _WORD_KEYS, "left")
        .groupBy("video", "topic", "period", "pub_date")
        .agg(ordered_words.alias("words"))
        .groupBy("topic", "words")
        .agg(F.min("video").alias("wording"), *period_counts(), first_published)
        .withColumn("videos", F.col("n_before") + F.col("n_after"))
    )


def _build_unit_vectors(sequences_df: DataFrame) -> DataFrame:
    """Return one row per sequence and word, with its L2-normalized ``value`` and position ``at``."""
    norm = F.sqrt(F.aggregate("words.weight", F.lit(0.0), lambda acc, x: acc + x * x))
    exploded = F.posexplode("words").alias("at", "entry")
    value = (F.col("entry.weight") / F.col("length")).alias("value")
    keys = ["topic", "wording", "videos"]
    return sequences_df.select(*keys, norm.alias("length"), exploded).select(
        *keys, "at", "entry.word", value
    )


def _select_seeds(sequences_df: DataFrame, min_share: float) -> DataFrame:
    """Select initial centroids: frequent bigrams, plus frequent top words of videos without one."""

    def filter_frequent(candidates_df: DataFrame) -> DataFrame:
        min_support = F.greatest(
            F.lit(MIN_VIDEOS_PER_SEED),
            min_share * F.col("phrase")[0]["size"],
            MIN_COHESION * F.array_max("phrase.uses"),
        )
        counts_df = candidates_df.groupBy("topic", "phrase").agg(
            F.sum("videos").alias("videos")
        )
        return counts_df.where(F.col("videos") >= min_support).drop("videos")

    def sort_key(word: Column) -> Column:
        return F.struct(
            (word["uses"] * word["weight"]).alias("rank"), word.alias("word")
        )

    bigrams = F.transform("words", lambda _, i: F.slice("words", i + 1, 2))
    bigrams_df = sequences_df.withColumn("phrase", F.explode(bigrams)).where(
        F.size("phrase") == 2
    )
    frequent_bigrams_df = work_table(filter_frequent(bigrams_df))
    matched_df = bigrams_df.join(frequent_bigrams_df, ["topic", "phrase"], "left_semi")
    top_word = F.array(F.array_max(F.transform("words", sort_key))["word"])
    unmatched_df = sequences_df.where(F.size("words") > 0).join(
        matched_df, "wording", "left_anti"
    )
    return union_by_name(
        [
            frequent_bigrams_df,
            filter_frequent(unmatched_df.withColumn("phrase", top_word)),
        ]
    ).select(
        "topic",
        joined(F.col("phrase.word"), " ").alias("seed"),
        F.explode("phrase.word").alias("word"),
        (1 / F.sqrt(F.size("phrase"))).alias("weight"),
    )


def _assign_clusters(vectors_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign each sequence its nearest centroid's ``seed``, dropping those below ``MIN_SIMILARITY``."""
    return (
        vectors_df.join(centroids_df.select(*_THEME_KEYS, "word", "weight"), _WORD_KEYS)
        .groupBy("wording", "seed")
        .agg(F.round(F.sum(F.col("value") * F.col("weight")), 9).alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("wording")
        .agg(F.max(F.struct("similarity", "seed"))["seed"].alias("seed"))
    )


def _compute_centroids(members_df: DataFrame) -> DataFrame:
    """Compute each theme's normalized centroid as one row per word, pruning low-weight words."""
    weight = F.sum(F.col("videos") * F.col("value")).alias("weight")
    position = (F.sum(F.col("videos") * F.col("at")) / F.sum("videos")).alias(
        "position"
    )
    sums_df = members_df.groupBy(*_THEME_KEYS, "word").agg(weight, position)
    norms_df = sums_df.groupBy(*_THEME_KEYS).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    return (
        skew_aware_join(sums_df, norms_df, _THEME_KEYS)
        .withColumn("weight", F.round(F.col("weight") / F.col("length"), 9))
        .where(F.col("weight") >= MIN_CENTROID_WEIGHT)
    )


def _names(centroids_df: DataFrame) -> DataFrame:
    """Name each theme by its top words with at least half the maximum weight, ordered by position."""
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return (
        top_n_per_group(
            centroids_df, _THEME_KEYS, [F.desc("weight"), "word"], WORDS_IN_NAME
        )
        .withColumn("greatest", F.max("weight").over(Window.partitionBy(*_THEME_KEYS)))
        .where(F.col("weight") >= F.col("greatest") / 2)
        .groupBy(*_THEME_KEYS)
        .agg(joined(ordered_words, " ").alias("theme"))
    )


def _with_trends(themes_df: DataFrame) -> DataFrame:
    """Compare each theme's share of its topic across the two periods with a two-proportion z-test."""
    n_before, n_after = (
        F.col(col_name).cast("double") for col_name in ("n_before", "n_after")
    )
    total_before, total_after = (
        F.sum(n).over(Window.partitionBy("topic")) for n in (n_before, n_after)
    )
    pooled_share = (n_before + n_after) / (total_before + total_after)
    variance = (
        pooled_share
        * (1 - pooled_share)
        * F.try_divide(total_before + total_after, total_before * total_after)
    )
    z_score = F.try_divide(
        F.col("share_after") - F.col("share_before"), F.sqrt(variance)
    )
    trend = (
        F.when(
            (F.col("z_score") >= MIN_Z_SCORE)
            & (F.col("growth") >= NEW_THEME_MIN_GROWTH),
            "new",
        )
        .when(F.col("z_score") >= MIN_Z_SCORE, "growing")
        .when(F.col("z_score") <= -MIN_Z_SCORE, "fading")
        .otherwise("steady")
    )
    return (
        themes_df.withColumn("share_before", F.try_divide(n_before, total_before))
        .withColumn("share_after", F.try_divide(n_after, total_after))
        .withColumn(
            "growth",
            ((n_after + 1) / (total_after + 1)) / ((n_before + 1) / (total_before + 1)),
        )
        .withColumn("z_score", z_score)
        .withColumn("trend", trend)
    )
