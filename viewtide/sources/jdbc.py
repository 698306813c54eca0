"""Read from and write to a relational database over parallel JDBC connections."""

import string
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import is_local, new_work_dir

CONFIG_PREFIX = "spark.viewtide.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A database and its Spark JDBC data source options.

    ``numPartitions`` is the number of concurrent connections.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_config(
        cls, spark: SparkSession, in_process_fallback: bool = False
    ) -> Self:
        """The database that ``spark.viewtide.jdbc.url``, ``.user``, ``.password`` etc. name.

        With ``in_process_fallback``, a local session without a URL gets a new, empty Derby
        database inside its own process. No other process can see that, so a cluster never does.
        """
        options = {
            key.removeprefix(CONFIG_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(CONFIG_PREFIX)
        }
        if "url" not in options:
            if not (in_process_fallback and is_local(spark)):
                raise RuntimeError(
                    f"Set {CONFIG_PREFIX}url to a database that executors reach."
                )
            options["url"] = _create_embedded_url(spark)
        return cls(spark, DEFAULT_OPTIONS | options)

    @property
    def url(self) -> str:
        return self.options["url"]

    @property
    def product(self) -> str:
        """The database type from the JDBC URL, such as ``postgresql`` or ``derby``."""
        return self.url.split(":")[1]

    @property
    def connections(self) -> int:
        return int(self.options["numPartitions"])

    def read(self, table: str, partition_columns: Sequence[str]) -> DataFrame:
        """Read a table in parallel, partitioned on the first of ``partition_columns`` that it has.

        Spark pushes filters and column pruning down to the database.
        """
        unpartitioned_df = self._load(dbtable=table)
        column = next(
            name for name in partition_columns if name in unpartitioned_df.columns
        )
        if dict(unpartitioned_df.dtypes)[column] == "string":
            predicates = _first_char_predicates(column, self.connections)
            return self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self.options
            )
        bounds_sql = f"SELECT MIN({quote_columns(column)}) AS low, MAX({quote_columns(column)}) AS high FROM {table}"
        lower_bound, upper_bound = self.select(bounds_sql).first()
        if lower_bound is None:
            return unpartitioned_df
        return self._load(
            dbtable=table,
            partitionColumn=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )

    def select(self, statement: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return self._load(query=statement)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows, in one transaction per partition."""
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(
            "append"
        ).save()

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def execute(self, *statements: str) -> None:
        """Execute DDL or DML statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options, **options).load()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        credentials = java.util.Properties()
        for key in self.options.keys() & {"user", "password"}:
            credentials.setProperty(key, self.options[key])
        connection = java.sql.DriverManager.getConnection(self.url, credentials)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _create_embedded_url(spark: SparkSession) -> str:
    database_uri = urlparse(new_work_dir(spark, "database"))
    if database_uri.scheme not in ("", "file"):
        return f"jdbc:derby:memory:{database_uri.path};create=true"
    # Derby would otherwise write its log into the working directory.
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:{database_uri.path};create=true"


def _first_char_predicates(column: str, num_partitions: int) -> list[str]:
    """Build partition predicates on a string's first character. Each row matches exactly one."""
    first_char = f"LOWER(SUBSTR(COALESCE({quote_columns(column)}, '') || ' ', 1, 1))"

    def build_in_predicate(characters: str) -> str:
        return f"{first_char} IN ({', '.join(map(repr, characters))})"

    alphabet = string.digits + string.ascii_lowercase
    groups = [
        alphabet[start::num_partitions]
        for start in range(min(num_partitions, len(alphabet)))
    ]
    return [
        f"{build_in_predicate(groups[0])} OR NOT {build_in_predicate(alphabet)}",
        *map(build_in_predicate, groups[1:]),
    ]


def quote_columns(*columns: str) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join('"{}"'.format(column.replace('"', '""')) for column in columns)


def query(sql: str, parameters: Mapping[str, object], **tables: DataFrame) -> DataFrame:
    """Run Spark SQL that references ``tables`` as ``{name}`` and ``parameters`` as ``:name``.

    Parameters are bound as typed values after parsing, which prevents SQL injection.
    """
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(sql, args=dict(parameters), **tables)
