"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  Two words\n",
    "no\u00a0break and\u2028other\u3000spaces stay inside words",
    "É and é, İ and ı, ß and ẞ differ; e\u0301 too",
    "漢字だけの文章には空白がありません 🙂🙃 \U0010ffff",
    "nul\x00byte and \x1f \x7f controls",
    "a literal ▁ mark, <s> and <0x41>",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "la " * 80,
    "x" * 5000,
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ér ön".split()
_STOP_WORDS = "the of and to in is that for".split()


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int) -> list[str]:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [random_word() for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, formatted as sentences and paragraphs."""
    parts, starts_sentence = [], True
    for word in random_words(rng, count):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Create a near-duplicate by randomly replacing, deleting or inserting words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def insert_at_random(rng: random.Random, text: str, insertions: list[str]) -> str:
    words = text.split(" ")
    for _ in range(2 + len(words) // 80):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insertions))
    return " ".join(words)


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, a number dump or repeated words."""
    words = random_words(rng, count)
    return rng.choice(
        [
            "!!! ".join(words).upper(),
            " > ".join(words),
            " ".join(f"{word} {rng.randrange(10**6)}" for word in words),
            " ".join(word for word in words[: count // 2] for _ in range(2)),
        ]
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Build a DataFrame with three partitions.

    ``text``, ``lang`` and ``source`` are strings; all other columns are longs.
    """
    return spark.createDataFrame(table(rows, columns)).repartition(3)


def table(rows: Iterable[tuple], columns: str) -> pa.Table:
    column_types = {"text": pa.string(), "lang": pa.string(), "source": pa.string()}
    schema = pa.schema(
        (name, column_types.get(name, pa.int64())) for name in columns.split()
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_corpus(data_dir: Path, documents=(), labels=(), benchmark=()) -> str:
    """Write the three input tables to ``data_dir`` and return its path.

    Rows are (doc_id, text) for documents, (doc_id, quality, toxic) for labels and (item_id, text)
    for the benchmark.
    """
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in documents
    ]
    pq.write_table(
        table(doc_rows, "doc_id text lang source n_chars"),
        data_dir / "documents.parquet",
    )
    pq.write_table(table(labels, "doc_id quality toxic"), data_dir / "labels.parquet")
    pq.write_table(table(benchmark, "item_id text"), data_dir / "benchmark.parquet")
    return str(data_dir)


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write a corpus with nulls, duplicate rows and ids, and a text longer than any slice."""
    rng = random.Random(0)
    base = prose(rng, 120)
    long_text = prose(rng, 200) + " " + "y" * (2 << 20) + " " + prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        apply_random_edits(rng, base, 1),
        long_text,
        *(prose(rng, 70) for _ in range(20)),
    ]
    documents = [
        *enumerate(texts),
        (None, base),
        (None, None),
        (3, "one"),
        (3, prose(rng, 60)),
    ]
    labels = [(n, n % 2, n % 3 // 2) for n in range(30)]
    labels += [(None, 1, 1), (4, None, None), (5, 0, 0), (6, 7, -1), (999, 1, 1)]
    passage = " ".join(base.split()[20:45])
    benchmark = [
        (1, passage),
        (1, passage),
        (10, passage),
        (2, "Two, words"),
        (3, None),
        (4, "?"),
    ]
    return write_corpus(data_dir, documents, labels, [*benchmark, (None, "la la la")])
