"""Command line for the jobs that write tables or files.

    python -m readership report        --source DIR --output FILE [--compat] [--preamble LINE ...]
    python -m readership land-log      --source DIR --table DIR
    python -m readership land-database --host HOST [--port PORT] --database NAME --user USER --table DIR
    python -m readership database-report --host HOST [--port PORT] --database NAME --user USER --tables DIR --output FILE
    python -m readership land-new      --source DIR --table DIR
    python -m readership land-articles --source DIR --table DIR --quarantine DIR
    python -m readership land-authors  --source DIR --table DIR --quarantine DIR
    python -m readership split-log     --source DIR --table DIR --quarantine DIR
    python -m readership check         --source DIR

``land-database`` reads the operational PostgreSQL log.  ``database-report``
copies all three tables out of that database and writes the report on the copy.
For both the password comes only from the environment variable ``PASS``.
``land-new`` appends the requests above the landed high-water mark, so it can be
run again after a stop.  ``check`` prints one violation count per
declared schema rule.  The session comes from ``spark-submit`` (or a local
one); ``spark.checkpoint.dir`` should name a shared folder.
"""

import argparse
import json

from pyspark.sql import SparkSession

from readership.plans import checks, landing, report
from readership.sources.files import load_tables
from readership.sources.jdbc import read_jdbc_tables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m readership", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name, help_text, *outputs):
        sub = jobs.add_parser(name, help=help_text)
        sub.add_argument("--source", required=True, help="folder holding access_log, articles and authors")
        for out in outputs:
            sub.add_argument(f"--{out}", required=True)
        return sub

    rep = job("report", "write the traffic report as one text file", "output")
    rep.add_argument("--compat", action="store_true", help="reproduce the legacy report's line texts")
    rep.add_argument("--preamble", action="append", default=[], help="a line placed before the report")
    job("land-log", "land the whole log as a day-partitioned table, replacing an earlier landing", "table")
    for name, help_text, outputs in (
        ("land-database", "land the log of the operational database", ["table"]),
        ("database-report", "copy the operational database's tables and write the report on the copy", ["tables", "output"]),
    ):
        database = jobs.add_parser(name, help=help_text)
        for option in ("host", "database", "user", *outputs):
            database.add_argument(f"--{option}", required=True)
        database.add_argument("--port", type=int, default=5432)
    job("land-new", "append requests above the landed high-water mark", "table")
    job("land-articles", "land accepted articles; quarantine the rest with a reason", "table", "quarantine")
    job("land-authors", "land accepted authors; quarantine the rest with a reason", "table", "quarantine")
    job("split-log", "write the clean log once per request and quarantine bad rows", "table", "quarantine")
    job("check", "print one violation count per declared schema rule")
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"readership-{args.job}").getOrCreate()
    if args.job == "report":
        result = report.write_traffic_report(spark, args.source, args.output, tuple(args.preamble), args.compat)
    elif args.job == "land-log":
        landing.land_access_log(spark, args.source, args.table)
        result = {"table": args.table}
    elif args.job == "land-database":
        landing.land_from_database(spark, args.database, args.host, args.port, args.user, args.table)
        result = {"table": args.table}
    elif args.job == "database-report":
        source = read_jdbc_tables(spark, args.database, args.host, args.port, args.user)
        report.report_on_copy(spark, source, args.tables, args.output)
        result = {"tables": args.tables, "output": args.output}
    elif args.job == "land-new":
        result = landing.land_new_requests(spark, load_tables(spark, args.source).access_log, args.table)
    elif args.job == "land-articles":
        landing.land_articles(spark, args.source, args.table, args.quarantine)
        result = {"table": args.table, "quarantine": args.quarantine}
    elif args.job == "land-authors":
        landing.land_authors(spark, args.source, args.table, args.quarantine)
        result = {"table": args.table, "quarantine": args.quarantine}
    elif args.job == "split-log":
        result = checks.write_quarantine(spark, args.source, args.table, args.quarantine)
    else:
        result = {r["rule"]: r["violations"] for r in checks.input_validation_summary(spark, args.source).collect()}
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
