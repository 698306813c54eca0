"""Read externally written JSON files, preserving record order and failing on malformed input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from viewtide.functions.parsing import END_SENTINEL_KEY, END_SENTINEL_JSON, STRICT_JSON
from viewtide.operators.merge import union_by_name
from viewtide.operators.ordering import with_range_slices, with_running_total
from viewtide.sources.files import Folder

_JSON_ARRAY_PATTERN = r"(?s)\A\x{FEFF}?\s*\[(.*)\]\s*\z"


class UnreadableFileError(ValueError):
    """Raised when a file is empty, which suggests that its writer failed."""


def read_records(
    folder: Folder, files: Mapping[str, str], schema: StructType, order_column: str
) -> DataFrame:
    """Read ``files``, keyed by batch, adding each record's ``batch`` and 1-based ``position``.

    A file is a single JSON array, JSON Lines, or a folder of JSON Lines part files. Records are
    numbered within each file by ``order_column`` where present, then by file order. Reading fails
    on a type mismatch, a truncated record, or trailing content after a record or array.

    A JSON array is not splittable and is parsed by a single task, so it suits only small files.
    The records are repartitioned after parsing.
    """
    raw_df = union_by_name(
        _read_json_text(folder, name).withColumn("batch", F.lit(b))
        for b, name in files.items()
    )
    schema_with_sentinel = StructType(list(schema)).add(END_SENTINEL_KEY, "boolean")
    separator = F.when(F.col("value").rlike(r"\S"), ",").otherwise("")
    json_array = F.concat(
        F.lit("["), "value", separator, F.lit(f"{END_SENTINEL_JSON}]")
    )
    options = STRICT_JSON | {"mode": "FAILFAST"}
    parsed_records = F.from_json(json_array, ArrayType(schema_with_sentinel), options)
    error_message = F.concat(F.lit("Not just whole JSON records: "), "path")
    is_complete = F.try_element_at("records", F.lit(-1))[END_SENTINEL_KEY]
    validated_records = F.when(is_complete, F.col("records")).otherwise(
        F.raise_error(error_message)
    )
    records_df = (
        # Wrap in explode so the JSON is parsed only once, however often the result is referenced.
        raw_df.withColumn("records", F.explode(F.array(parsed_records)))
        .select("*", F.posexplode(validated_records).alias("nth", "record"))
        .where(F.col("record")[END_SENTINEL_KEY].isNull())
        .select(
            "batch",
            F.struct("path", "split", "line", "nth").alias("_place"),
            "record.*",
        )
    )
    order_by = [order_column, "_place"]
    sliced_df = with_range_slices(records_df, ["batch", *order_by])
    numbered_df = with_running_total(
        sliced_df, ["batch"], order_by, F.lit(1), "position"
    )
    return numbered_df.select("batch", "position", *schema.names)


def _read_json_text(folder: Folder, name: str) -> DataFrame:
    """Read a file's lines, or the text inside its JSON array (null if a bracket is missing)."""
    first_byte = b"{" if folder.is_folder(name) else folder.first_byte(name)
    if not first_byte:
        raise UnreadableFileError(
            f"{folder.child(name)} is empty. Write [] for no records."
        )
    text = F.col("value")
    if first_byte == b"[":
        text = F.when(
            text.rlike(_JSON_ARRAY_PATTERN),
            F.regexp_extract(text, _JSON_ARRAY_PATTERN, 1),
        )
    reader = folder.spark.read.options(recursiveFileLookup=True)
    return reader.text(folder.child(name), wholetext=first_byte == b"[").select(
        text.alias("value"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
