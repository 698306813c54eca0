"""End-to-end tests for the corpus pipeline. The insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    prose,
    insert_at_random,
    write_corpus,
)
from viewtide.llm.queries import load_vocabulary, read
from viewtide.llm.segmentation import decode


def test_each_stage_filters_its_target_cases_and_keeps_clean_documents(
    spark, rng, tmp_path
):
    clean = {n: prose(rng, rng.randint(5, 200)) for n in range(100, 300)}
    toxic = {
        n: insert_at_random(rng, prose(rng, 90), ["idiot", "scum", "loser"])
        for n in range(300, 330)
    }
    original = prose(rng, 400)
    passage = prose(rng, 55)
    benchmark_item = prose(rng, 20)
    cases = {
        1: insert_at_random(rng, original, ["idiot", "scum"]),
        2: original,
        3: original,
        4: apply_random_edits(rng, original, 2),
        5: f"before {passage} after",
        6: f"{clean.pop(100)} {passage} {clean.pop(101)} {prose(rng, 80)}",
        7: f"{prose(rng, 50)} {benchmark_item.replace(' ', ' - ')}",
        8: None,
        9: "la " * 40,
    }
    documents = clean | toxic | cases
    labels = [(n, 1, int(n in toxic)) for n in clean | toxic]
    result_df = run(
        spark, write_corpus(tmp_path, documents.items(), labels, [(1, benchmark_item)])
    )

    actual = collect_by_id(
        result_df.withColumn("text", decode("ids", load_vocabulary()))
    )
    trimmed = {5: "before after", 6: cases[6].replace(f"{passage} ", "")}
    assert {n: row["text"] for n, row in actual.items()} == clean | trimmed | {
        2: original,
        8: "",
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["lossless"]
        for row in actual.values()
    )


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_stages_preserve_schema_on_edge_case_and_empty_tables(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    colliding_columns = (
        "row score predicted n_words n_removed component_id text_key leads".split()
    )
    docs = read(spark, folder, "documents").withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    expected_dtypes = docs.dtypes
    n_null_texts = docs.where("text is null").count()
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes
    assert docs.where("text is null").count() == n_null_texts
    assert {
        value for row in docs.select(colliding_columns).collect() for value in row
    } <= {"mine"}
    assert STAGES[-1][1](spark, docs, folder).where("lossless").count() == docs.count()
