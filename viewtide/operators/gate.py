"""Data quality gate that rejects a whole batch if it contains any violation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.text import coalesce_to_empty_array
from viewtide.operators.batches import (
    CATALOG_RECORDS,
    FACT_RECORDS,
    LINK_RECORDS,
    Batches,
)
from viewtide.operators.merge import union_by_name
from viewtide.operators.ordering import top_n_per_group
from viewtide.operators.quality import CONSTRAINT_NAMES

MAX_EXAMPLES = 10
ROW_COUNT_COLUMNS = {
    CATALOG_RECORDS: "dim_rows",
    FACT_RECORDS: "fact_rows",
    LINK_RECORDS: "topic_rows",
}
VIOLATION_COUNT_COLUMNS = ("quality_violations", "constraint_violations")


def count_batch_rows(batches: Batches) -> DataFrame:
    """Count each batch's rows per table, including duplicates."""
    records_df = union_by_name(
        df.select("batch", F.lit(table).alias("table_name"))
        for table, df in batches.tables().items()
    )
    return records_df.groupBy("batch").agg(
        *[
            F.count_if(F.col("table_name") == table).alias(col_name)
            for table, col_name in ROW_COUNT_COLUMNS.items()
        ]
    )


def aggregate_batch_stats(batches: Batches, violations_df: DataFrame) -> DataFrame:
    """Compute each batch's row counts, violation counts and fact dates (``days``) in one pass."""
    extra_cols = {FACT_RECORDS: [F.col("snapshot_date").try_cast("date").alias("day")]}
    quality_col, constraint_col = VIOLATION_COUNT_COLUMNS
    violation_type = F.when(
        F.col("rule").isin(CONSTRAINT_NAMES), constraint_col
    ).otherwise(quality_col)
    tagged_dfs = [
        df.select(
            "batch",
            F.lit(ROW_COUNT_COLUMNS[table]).alias("what"),
            *extra_cols.get(table, []),
        )
        for table, df in batches.tables().items()
    ]
    count_cols = [*ROW_COUNT_COLUMNS.values(), *VIOLATION_COUNT_COLUMNS]
    return (
        union_by_name(
            [*tagged_dfs, violations_df.select("batch", violation_type.alias("what"))]
        )
        .groupBy("batch", "day")
        .agg(
            *[
                F.count_if(F.col("what") == col_name).alias(col_name)
                for col_name in count_cols
            ]
        )
        .groupBy("batch")
        .agg(
            *[F.sum(col_name).alias(col_name) for col_name in count_cols],
            F.collect_list("day").alias("days"),
        )
        .withColumn("violations", F.col(quality_col) + F.col(constraint_col))
    )


def examples(violations_df: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Return one row per failing ``batch`` with its first ``limit`` violation messages as ``examples``."""
    first_violations_df = top_n_per_group(
        violations_df, ["batch"], ["table_name", "row_id", "rule", "field"], limit
    )
    message = F.format_string(
        "%s: %s = %s for video %s (%s, row %s)",
        *["rule", "field", "value", "video_id", "table_name"],
        F.col("row_id").cast("string"),
    )
    ordered_messages = F.sort_array(
        F.collect_list(F.struct("place", message.alias("text")))
    )
    return first_violations_df.groupBy("batch").agg(
        ordered_messages["text"].alias("examples")
    )


def evaluate_batches(
    expected_df: DataFrame,
    batches: Batches,
    violations_df: DataFrame,
    limit: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return one row per ``batch`` in ``expected_df`` with counts, ``passed`` and example violations.

    An empty batch has zero counts and passes. ``violations_df`` is read twice, so checkpoint it
    first.
    """
    count_cols = [*ROW_COUNT_COLUMNS.values(), *VIOLATION_COUNT_COLUMNS, "violations"]
    return (
        union_by_name(
            [
                expected_df.select("batch"),
                aggregate_batch_stats(batches, violations_df),
                examples(violations_df, limit),
            ]
        )
        .groupBy("batch")
        .agg(
            *[
                F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)
                for col_name in count_cols
            ],
            coalesce_to_empty_array(F.first("examples", ignorenulls=True)).alias(
                "examples"
            ),
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def describe_violations(batch: str, violation_count: int, examples: list[str]) -> str:
    """Format a human-readable summary with the violation count, examples and number omitted."""
    lines = [
        f"{batch}: {violation_count} violation(s)",
        *(f"  - {example}" for example in examples),
    ]
    if violation_count > len(examples):
        lines.append(f"  and {violation_count - len(examples)} more")
    return "\n".join(lines)
