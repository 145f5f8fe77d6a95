"""``python -m hearthbook.llm NAME --data FOLDER --output FOLDER`` runs one corpus query."""

import argparse
import inspect
from collections.abc import Sequence

from hearthbook.jobs.datasets import publish
from hearthbook.llm import queries
from hearthbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write the result to a subdirectory named after it, and show the first rows."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="hearthbook.llm", description="Corpus queries on Spark."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)

    query = queries_by_name[args.name]
    spark = build_session(f"hearthbook {args.name}")
    writes_files = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, args.output)
        if writes_files
        else query(spark, args.data)
    )
    publish(result_df, args.output, args.name).show(truncate=60)


if __name__ == "__main__":
    main()
