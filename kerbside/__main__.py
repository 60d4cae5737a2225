"""Command line: run a job or a named query with spark-submit or python -m.

Examples::

    spark-submit --py-files kerbside.zip -m kerbside silver --data /data/meters --out /lake/silver
    python -m kerbside monday-run --data /data/meters --root /lake --as-of 2024-06-19
    python -m kerbside query weekly_summary --data /data/meters --out /lake/weekly --format csv
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from kerbside.plans import jobs, queries
from kerbside.sources import silver as silver_io
from kerbside.sources import tables
from kerbside.sources.bronze import csv_writer_options, read_delivered_csv


def _query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kerbside", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("silver", help="gate Bronze and replace Silver")
    s.add_argument("--data", required=True, help="folder holding meter_txns and meter_files as Parquet")
    s.add_argument("--out", required=True, help="Silver folder to replace")
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s.add_argument("--by-week", action="store_true", help="partition Silver by meter week")
    s.add_argument("--delivered", default=None,
                   help="read Bronze from the delivered CSV files under this folder (columns matched by header)")
    w = sub.add_parser("weekly-report", help="write last week's report and publish the pointer")
    w.add_argument("--silver", required=True)
    w.add_argument("--reports", required=True)
    w.add_argument("--as-of", default=None, help="run date, default today")
    w.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    st = sub.add_parser("star-schema", help="build staging, spine, dimensions, facts and run the model tests")
    st.add_argument("--silver", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    m = sub.add_parser("monday-run", help="Silver, weekly report, star schema, then read the report back")
    m.add_argument("--data", required=True)
    m.add_argument("--root", required=True)
    m.add_argument("--as-of", default=None)
    q = sub.add_parser("query", help="run a named query and write its rows")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    q.add_argument("--as-of", default=None, help="run date of weekly queries")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"kerbside-{args.command}").getOrCreate()
    now = dt.datetime.now().replace(microsecond=0)
    as_of = dt.date.fromisoformat(args.as_of) if getattr(args, "as_of", None) else dt.date.today()
    if args.command == "silver":
        files = tables.meter_files(spark, args.data)
        bronze = (read_delivered_csv(spark, args.delivered, files) if args.delivered
                  else tables.meter_txns(spark, args.data))
        jobs.bronze_to_silver(spark, bronze, files, args.out, args.format, by_week=args.by_week)
    elif args.command == "weekly-report":
        silver = silver_io.read_silver(spark, args.silver, args.format)
        jobs.silver_to_weekly_report(spark, silver, args.reports, as_of).show(truncate=False)
    elif args.command == "star-schema":
        jobs.silver_to_star_schema(spark, args.silver, args.out, now, args.format).show(50, truncate=False)
    elif args.command == "monday-run":
        jobs.weekly_scheduled_run(spark, tables.meter_txns(spark, args.data), tables.meter_files(spark, args.data),
                                  args.root, as_of, now).show(truncate=False)
    else:
        if args.as_of:
            spark.conf.set(queries.AS_OF_CONF, args.as_of)
        df = getattr(queries, args.name)(spark, args.data)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.options(**csv_writer_options()).csv(args.out)
        else:
            writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
