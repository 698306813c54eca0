"""From raw documents to token ids: drop toxic texts, near copies, repeats and benchmark leaks.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each
stage is checkpointed as Parquet in the shared folder, so losing an executor only reruns tasks of
the current stage. All stages except the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.decontamination import drop_contaminated
from viewtide.llm.frames import materialize_and_clean_up
from viewtide.llm.jaccard import drop_near_duplicates
from viewtide.llm.queries import load_vocabulary, read, read_labels
from viewtide.llm.segmentation import encode
from viewtide.llm.substrings import remove_repeated_passages
from viewtide.llm.toxicity import ToxicityClassifier
from viewtide.llm.training import in_fold
from viewtide.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags.

    Null and empty texts are kept. One fifth of the labels is held out for evaluation.
    """
    labels = read_labels(spark, sf_dir, "toxic").where(~in_fold(5, 0))
    return ToxicityClassifier.fit(docs, labels).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 0.8,
    which includes exact duplicates. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word passages and drop documents that become empty as a result.

    ``n_chars``, if present, is recomputed for modified texts. Null and empty inputs are kept.
    """
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated_df = remove_repeated_passages(docs.select(packed_row, "text"))
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if dtype := dict(docs.dtypes).get("n_chars"):
        n_chars = F.when(is_modified, F.length("text").cast(dtype)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    filtered_df = deduplicated_df.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing 10 consecutive words with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids, verified by decoding. Null and empty texts yield no ids."""
    return encode(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each on the previous stage's full output."""

    def run_stages(n_stages: int) -> DataFrame:
        """Materialize the output of the first ``n_stages`` stages and clean up earlier tables."""
        if not n_stages:
            return read(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the tokenized corpus")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
