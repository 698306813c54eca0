"""License detection based on the digest of the canonicalized text.

Canonicalization removes differences that have no legal significance: case, punctuation, layout,
copyright lines and spelling variants. Matching is then a plain equi-join on the digest. Matches
are exact: a text with one changed or added word is treated as a different license.
"""

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.frames import (
    Columns,
    annotate,
    join_on_text_key,
    materialize_and_clean_up,
    map_slices,
    settle,
    text_key,
)
from viewtide.llm.license_texts import LONG_TEXT_DIGESTS, standard_license_texts
from viewtide.schemas import STRING, record
from viewtide.session import create_small_df

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Matches copyright notices, but not lines of license text that happen to start with "copyright".
_COPYRIGHT_LINE = re.compile(
    r"""
    ^[^\w\n]{0,20}?
    (?: (?i: copyright\b (?= .{0,120}? (?: \(c\) | © | \b(?:19|20)\d\d\b ) | [ ]*[<\[{] ) )
      | Copyright [ ]+ (?! Holder | Owner | Notice | Licen | Law | Act ) [A-Z]
      | (?: © | \([cC]\) (?= [ ]* (?: (?:19|20)\d\d\b | [<\[{] | Copyright ) ) ) )
    .{0,200} $
    (?i: \n [^\w\n]{0,20} all[ ]rights[ ]reserved [^\w\n]{0,20} $ )?
    """,
    re.MULTILINE | re.VERBOSE,
)
_ASCII_NON_ALNUM = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != "\n"
)
_NON_ASCII_NON_WORD = re.compile(r"[^\x00-\x7F\w]+")
_SEGMENT_SCHEMA = (
    "text_key binary, scope string, first_line int, n_lines int, digest binary"
)


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Detect licenses and add the ``license``, ``licenses`` and ``license_matches`` columns.

    ``known`` has one (``license``, ``text``) row per accepted wording and defaults to
    :func:`standard_licenses`. An optional ``sha256`` column (the hex canonical digest) is used where
    the text is null. The output ``license`` is the license matching the entire document, or null.
    Web pages and source files usually embed a license as a notice, so each full paragraph, line
    and header (any number of leading paragraphs) is also looked up.
    ``license_matches`` holds the match locations (1-based lines) and ``licenses`` lists the names.

    If several licenses share a wording, all are listed and ``license`` is the first by name.
    Null texts and texts that are empty after canonicalization never match.
    """
    known = standard_licenses(docs.sparkSession) if known is None else known
    joined_df = join_on_text_key(
        docs, materialize_and_clean_up(lambda: _matches_per_text(docs, known))
    )
    array_columns = ("licenses", "license_matches")
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses: short texts, digests of long texts, and common headers and notices."""
    rows = [(name, text, None) for name, text in standard_license_texts()]
    rows += [
        (name, None, digest)
        for name, digests in LONG_TEXT_DIGESTS.items()
        for digest in digests
    ]
    return create_small_df(
        spark, rows, record(license=STRING, text=STRING, sha256=STRING)
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read known licenses from a directory with one file per license, named like ``MIT.txt``."""
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "").alias(
        "license"
    )
    return spark.read.text(directory, wholetext=True).select(
        name, F.col("value").alias("text")
    )


def canonical_lines(text: str) -> list[bytes]:
    """Return each line's letters and digits, with case and spelling normalized.

    Copyright lines are blanked rather than dropped, which preserves line numbers.
    """
    text = unicodedata.normalize("NFKC", text)
    normalized = text.casefold()
    if "copyright" in normalized or "(c)" in normalized or "©" in normalized:
        normalized = _COPYRIGHT_LINE.sub(
            lambda match: "\n" * match[0].count("\n"), text
        ).casefold()
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    if not normalized.isascii():
        normalized = _NON_ASCII_NON_WORD.sub("", normalized)
    return normalized.encode().translate(None, _ASCII_NON_ALNUM).split(b"\n")


def _digest(lines: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(lines)).digest()


def _candidate_segments(lines: list[bytes]) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield (scope, first line, line count, digest) for each segment, labeled with its widest scope."""
    paragraphs, line_number = [], 1
    for is_non_empty, group in groupby(lines, bool):
        group = list(group)
        if is_non_empty:
            paragraphs.append((line_number, group))
        line_number += len(group)
    prefix_hash = hashlib.sha256()
    for paragraph_number, (first_line, group) in enumerate(paragraphs, 1):
        prefix_hash.update(b"".join(group))
        if paragraph_number == len(paragraphs):
            yield "text", 1, len(lines), prefix_hash.digest()
        elif paragraph_number > 1:
            yield "header", 1, first_line + len(group) - 1, prefix_hash.digest()
        if len(paragraphs) > 1:
            yield "paragraph", first_line, len(group), _digest(group)
        if len(group) > 1:
            yield from (
                ("line", line_number, 1, _digest([line]))
                for line_number, line in enumerate(group, first_line)
            )


def _digest_segments(batch: pa.RecordBatch) -> Columns:
    texts = enumerate(batch["text"].fill_null("").to_pylist())
    segments = [
        (i, *segment)
        for i, text in texts
        for segment in _candidate_segments(canonical_lines(text))
    ]
    row_indices, *columns = zip(*segments) if segments else [()] * 5
    segment_columns = dict(zip(("scope", "first_line", "n_lines", "digest"), columns))
    return segment_columns | {
        "text_key": batch["text_key"].take(pa.array(row_indices, pa.int32()))
    }


def _matches_per_text(docs: DataFrame, known: DataFrame) -> DataFrame:
    def digest_full_texts(texts: pa.Array) -> Columns:
        return {
            "digest": [
                _digest(canonical_lines(text or "")) for text in texts.to_pylist()
            ]
        }

    # Materializing the digests gives Spark their size, so it only broadcasts the table if it is small.
    digests_df = annotate(
        known.dropna(subset=["license"]), digest_full_texts, "digest binary"
    )
    if "sha256" in known.columns:
        digests_df = digests_df.withColumn(
            "digest", F.nvl2("text", "digest", F.unhex("sha256"))
        )
    digests_df = settle(digests_df.select("digest", "license").distinct())
    segments_df = map_slices(
        docs.select(text_key().alias("text_key"), "text"),
        _digest_segments,
        _SEGMENT_SCHEMA,
    )
    match = F.struct("first_line", "n_lines", "scope", "license")
    return (
        segments_df.join(digests_df, "digest")
        .groupBy("text_key")
        .agg(
            F.min(F.when(F.col("scope") == "text", F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.sort_array(F.collect_set(match)).alias("license_matches"),
        )
    )
