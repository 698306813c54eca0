"""Named queries that run the corpus operators on the tables in a data directory.

Each query takes ``(spark, data_dir)``, reads all of ``documents.parquet`` and returns one row per
document. Some also read ``labels.parquet`` or ``benchmark.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.context_tree import ContextTree
from viewtide.llm.decontamination import with_contamination
from viewtide.llm.jaccard import SimilarityConfig, with_similarity_classes
from viewtide.llm.licenses import scan_licenses
from viewtide.llm.quality_classifier import QualityClassifier
from viewtide.llm.quality_rules import apply_rules, fit_rules
from viewtide.llm.scoring import score, unigram_scorer
from viewtide.llm.segmentation import encode
from viewtide.llm.sharding import assign_shards
from viewtide.llm.substrings import remove_repeated_passages
from viewtide.llm.toxicity import ToxicityClassifier
from viewtide.llm.training import SAMPLE_ROWS, in_fold, with_sampled_labels
from viewtide.llm.vocabulary import Vocabulary
from viewtide.sources.tables import table_path

NUM_SHARDS = 16
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def load_vocabulary(model: str | None = None) -> Vocabulary:
    """Load the SentencePiece model at the path ``model``, defaulting to the one in ``TOKENIZER_DIR``."""
    return Vocabulary.load(
        model or Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one.

    Identical texts are only split across shards when a shard fills up. ``size`` is the text length
    in bytes plus one separator byte. Null texts are treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    manifest_df = read_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(manifest_df, "text_hash", NUM_SHARDS, ties=["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def nbest_segmentation(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each text's four best SentencePiece segmentations and whether its ids round-trip."""
    return encode(read_texts(spark, data_dir), load_vocabulary(model)).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once; return word counts and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(read_texts(spark, data_dir), window=35)
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = _sha256(single_spaced).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    config = SimilarityConfig(shingle_words=4, threshold=0.85)
    return with_similarity_classes(read_texts(spark, data_dir), config).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standard licenses that match an entire text, header, paragraph or line."""
    return scan_licenses(read_texts(spark, data_dir)).drop("text")


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a context tree and a unigram model, holding out 1/7 of the documents."""
    docs = read_texts(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    train_df = docs.where(~F.col("held_out"))
    return score(
        docs, [unigram_scorer(train_df), ContextTree.fit(train_df).scorer()]
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity using weak supervision, holding out 1/5 of the labels."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(5, 0)
    model = ToxicityClassifier.fit(
        docs, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return model.score(docs.withColumn("held_out", held_out)).drop("text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it passes the fixed rules and the boosted trees."""
    docs = read_texts(spark, data_dir)
    return apply_rules(
        docs, fit_rules(docs, read_labels(spark, data_dir, "quality"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "tree_score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality using positive-unlabelled learning, holding out 1/3 of the labels."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    positive_labels_df = read_labels(spark, data_dir, "quality").where(
        ~held_out & (F.col("label") == 1)
    )
    trusted_df = with_sampled_labels(docs, positive_labels_df, SAMPLE_ROWS).dropna(
        subset=["label"]
    )
    model = QualityClassifier.fit(trusted_df, unlabelled=docs)
    return model.score(docs.withColumn("held_out", held_out)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words covered by benchmark 10-grams and summarize the matching items."""
    contamination_df = with_contamination(
        read_texts(spark, data_dir), read(spark, data_dir, "benchmark"), 10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


QUERIES = (
    ring_shards,
    nbest_segmentation,
    substring_dedup,
    jaccard_join,
    license_scan,
    context_tree_scores,
    toxicity_scores,
    quality_rule_verdicts,
    quality_scores,
    benchmark_contamination,
)
