"""Test corpus queries and operators on edge-case and empty tables, using reference SQL if any."""

import pickle
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import make_df, prose
from viewtide.llm import queries, queries_sql
from viewtide.llm.__main__ import main
from viewtide.llm.context_tree import ContextTree
from viewtide.llm.decontamination import with_contamination
from viewtide.llm.jaccard import with_similarity_classes
from viewtide.llm.licenses import scan_licenses
from viewtide.llm.quality_classifier import QualityClassifier
from viewtide.llm.quality_rules import apply_rules, fit_rules
from viewtide.llm.scoring import score
from viewtide.llm.segmentation import encode
from viewtide.llm.sharding import assign_shards
from viewtide.llm.substrings import remove_repeated_passages
from viewtide.llm.toxicity import ToxicityClassifier
from viewtide.llm.training import in_fold

SQL_BY_QUERY = {
    queries.ring_shards: """
        SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size, 'rows' AS law FROM documents
    """,
    queries.nbest_segmentation: "SELECT doc_id, true AS lossless FROM documents",
    queries.substring_dedup: queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS,
    queries.jaccard_join: queries_sql.SHINGLE_SIMILARITY_CLASSES,
    queries.license_scan: "SELECT doc_id FROM documents",
    queries.context_tree_scores: "SELECT doc_id FROM documents",
    queries.toxicity_scores: "SELECT doc_id FROM documents",
    queries.quality_rule_verdicts: queries_sql.BASE_QUALITY_COUNTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_WINDOW_HITS,
    queries.quality_scores: "SELECT doc_id FROM documents",
}


def make_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


OPERATORS = {
    "shard": lambda docs: assign_shards(docs, "text", 2, ["doc_id"]),
    "ids": lambda docs: encode(docs, queries.load_vocabulary()),
    "n_removed": lambda docs: remove_repeated_passages(docs, 1000, block_bytes=4000),
    "component_id": with_similarity_classes,
    "licenses": scan_licenses,
    "bits_per_byte": lambda docs: score(docs, [ContextTree.fit(docs).scorer()]),
    "score": lambda docs: ToxicityClassifier.fit(docs, make_labels(docs)).score(docs),
    "kept": lambda docs: apply_rules(docs, fit_rules(docs, make_labels(docs))),
    "n_hit": lambda docs: with_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "predicted": lambda docs: QualityClassifier.fit(docs, docs).score(docs),
}
INTERNAL_COLUMN_NAMES = (
    "block _hash _copies _0 text_key node key n label target row size votes".split()
)


def run_concurrently(check, cases):
    """Run ``check`` on each case in a thread pool, since small queries leave most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        for case, future in [(case, pool.submit(check, case)) for case in cases]:
            if error := future.exception():
                raise AssertionError(f"{case} failed") from error


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir", "sample_dir"])
def test_queries_return_one_row_per_document_and_match_reference_sql(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)

    def check(query):
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
                )
            expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
        result = query(spark, folder)
        rows = result.toArrow().to_pylist()
        assert_rows_equal(
            result.select(expected.column_names), zip(*expected.to_pydict().values())
        )
        if "predicted" in result.columns:
            assert all(
                0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
                for r in rows
            )

    run_concurrently(check, queries.QUERIES)


@pytest.fixture
def executors_without_the_library(monkeypatch):
    """On teardown, unpickle all task code in a subprocess that cannot import this library."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, command):
        payload = original_dumps(serializer, command)
        if not isinstance(command, Broadcast):
            payloads.append(payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    yield
    script = (
        "import pickle, sys; sys.modules['viewtide'] = None;"
        "assert [pickle.loads(each) for each in pickle.load(sys.stdin.buffer)]"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(payloads), check=True
    )


@pytest.mark.usefixtures("executors_without_the_library")
def test_operators_preserve_extra_columns_and_overwrite_output_columns(spark, rng):
    extra_cols = {
        name: F.concat(F.lit(name), "doc_id") for name in INTERNAL_COLUMN_NAMES
    } | {
        "odd.name": F.create_map(
            F.lit("at"), F.struct(F.timestamp_seconds("doc_id").alias("t"))
        ),
        "price": F.array(F.col("doc_id").cast("decimal(9,2)"), F.lit(None)),
    }
    texts = [None, *(prose(rng, 30) for _ in range(4)), *[prose(rng, 30)] * 3]
    # One text deliberately ends in invalid UTF-8 bytes.
    suffix = F.expr("if(doc_id = 1, string(X'20FF80E2'), '')")
    docs = make_df(spark, enumerate(texts)).withColumns(
        extra_cols | {"text": F.concat("text", suffix)}
    )
    compared_cols = [
        F.hex(name) if name == "text" else f"`{name}`" for name in docs.columns
    ]
    expected = collect_rows(docs.select(compared_cols))

    def check(output_col):
        result = OPERATORS[output_col](
            docs.withColumn(output_col.upper(), F.lit("stale"))
        )
        assert_rows_equal(result.select(compared_cols), expected)
        assert result.select(output_col).dtypes[0][1] != "string"

    run_concurrently(check, OPERATORS)


def test_cli_writes_query_output(spark, odd_corpus_dir, tmp_path):
    main(["ring_shards", odd_corpus_dir, str(tmp_path / "out")], spark)
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("shard").distinct().count()
        == 16
    )


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.toxicity_scores, (5, 0)), (queries.quality_scores, (3, 1))],
)
def test_held_out_labels_and_file_layout_do_not_change_scores(
    spark, sample_dir, tmp_path, query, fold
):
    flipped = {
        name: F.when(in_fold(*fold), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels = queries.read(spark, sample_dir, "labels").withColumns(flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_texts(spark, sample_dir).repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_rows(query(spark, sample_dir))
    )
