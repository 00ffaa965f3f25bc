"""Command line: run a report or an ingest job on a Spark cluster.

    spark-submit storefunnel/__main__.py list
    spark-submit storefunnel/__main__.py report category_conversion --data DIR [--out PATH] [--csv]
    spark-submit storefunnel/__main__.py ingest --source PATH --target PATH [--format csv]
    spark-submit storefunnel/__main__.py publish --source PATH --target PATH

``--input-bytes N`` (with ``--cores``) sizes shuffle partitions and input
splits to the input; see :func:`storefunnel.session.sized_conf`.

``report`` runs one query over a folder of store tables and either writes it
(Parquet, or headed CSV with ``--csv``) or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from storefunnel.plans import checks, foreign, funnel_reports, ingest, streams
from storefunnel.session import build_session, fit_to_input
from storefunnel.sources.events import write_events, write_report

PLAN_MODULES = (funnel_reports, checks, foreign, ingest, streams)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that takes a session and a folder of store tables, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storefunnel", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    report = sub.add_parser("report", help="run one report over a folder of store tables")
    report.add_argument("name")
    report.add_argument("--data", required=True, help="folder (or URI) with store_events.parquet and friends")
    report.add_argument("--out", help="write the report here instead of printing it")
    report.add_argument("--csv", action="store_true", help="write headed CSV instead of Parquet")
    report.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    for name, text in (("ingest", "clean raw events into a Parquet table"), ("publish", "clean once and write every report")):
        job = sub.add_parser(name, help=text)
        job.add_argument("--source", required=True)
        job.add_argument("--target", required=True)
        if name == "ingest":
            job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for command in sub.choices.values():
        if command.prog.split()[-1] != "list":
            command.add_argument("--input-bytes", type=int, help="size of the input, to size shuffles and splits")
            command.add_argument("--cores", type=int, help="cores of the cluster (default: Spark's parallelism)")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    spark = spark or build_session()
    if args.input_bytes:
        fit_to_input(spark, args.input_bytes, args.cores)
    if args.command == "report":
        if args.name not in available:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        result = available[args.name](spark, args.data)
        if args.out:
            (write_report if args.csv else write_events)(result, args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "ingest":
        ingest.ingest_clean_events_to(spark, args.source, args.target, args.format).show()
    else:
        ingest.publish_funnel_reports_to(spark, args.source, args.target).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
