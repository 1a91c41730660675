"""The command line runs the write jobs and their outputs read back."""

import json
import os

from readership.__main__ import _parser, main
from readership.plans import checks
from readership.sources.snapshots import SnapshotTable


def test_write_jobs_from_the_command_line(spark, root, scratch, capsys):
    base = f"{root}/sf0.001"
    main(["report", "--source", base, "--output", os.path.join(scratch, "out", "report.txt"), "--preamble", "Traffic"])
    text = open(os.path.join(scratch, "out", "report.txt"), encoding="utf-8").read()
    assert text.startswith("Traffic\n------------------------BEGIN LOG") and text.endswith("END LOG--------------------------\n")

    main(["land-articles", "--source", base, "--table", f"{scratch}/articles", "--quarantine", f"{scratch}/rejected"])
    accepted = SnapshotTable(spark, f"{scratch}/articles", spark.read.parquet(f"{base}/articles.parquet").schema).read()
    assert accepted.count() > 0

    main(["split-log", "--source", base, "--table", f"{scratch}/clean", "--quarantine", f"{scratch}/bad"])
    capsys.readouterr()
    main(["check", "--source", base])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    expected = {r["rule"]: r["violations"] for r in checks.input_validation_summary(spark, base).collect()}
    assert counts == expected


def test_database_report_arguments():
    options = "--host db --database news --user ana --tables copy --output report.txt".split()
    args = _parser().parse_args(["database-report", *options])
    assert (args.host, args.port, args.database, args.user) == ("db", 5432, "news", "ana")
    assert (args.tables, args.output) == ("copy", "report.txt")
