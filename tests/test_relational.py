"""Test JDBC export and import against an in-process database."""

import pytest

from tests import builders as b
from viewtide.schemas import CATALOG_TABLE, FACT_TABLE
from viewtide.sources.jdbc import Database, query

FACTS = [b.fact("a", 1, 2**62, None), b.fact("a", 2), b.fact("a", 3)]


@pytest.fixture
def database(spark):
    return Database.from_config(spark, in_process_fallback=True)


def test_reads_connection_settings_from_spark_config(spark, configure):
    with pytest.raises(RuntimeError, match="spark.viewtide.jdbc.url"):
        Database.from_config(spark)
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/videos",
        "password": "made-up",
        "numPartitions": "3",
    }
    configure({f"spark.viewtide.jdbc.{key}": value for key, value in settings.items()})
    database = Database.from_config(spark)
    assert settings.items() <= database.options.items()
    assert (database.product, database.connections) == ("postgresql", 3)
    assert "made-up" not in repr(database)


def test_query_parameters_prevent_sql_injection(spark):
    facts_df = b.table(spark, FACT_TABLE, FACTS)
    sql = "SELECT * FROM {facts} WHERE video_id = :id"
    assert query(sql, {"id": "a"}, facts=facts_df).count() == 3
    assert query(sql, {"id": "a' OR '1' = '1"}, facts=facts_df).isEmpty()
