"""Run one query or job over a folder of deliveries from the command line.

    python -m marquee QUERY TABLES_DIR [--show N] [--out PATH]
    spark-submit marquee/__main__.py QUERY TABLES_DIR --out PATH

QUERY is any function of :mod:`marquee.plans.runs` taking (spark, tables_dir),
such as ``best_by_year`` or ``typed_etl_job``. The result is shown (default
20 rows) or, with ``--out``, written as Parquet, replacing earlier content.
The session comes from the environment (spark-submit options or defaults).
"""

from __future__ import annotations

import argparse
import inspect

from marquee.plans import runs


def available_queries() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=available_queries())
    parser.add_argument("tables_dir", help="folder holding movies_raw, ratings_raw, new_ratings_raw")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marquee {args.query}").getOrCreate()
    result = getattr(runs, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
