"""Run a named corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewtide.llm.queries import QUERIES
from viewtide.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    summaries = (
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "viewtide.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](spark or build_session(), args.tables)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
