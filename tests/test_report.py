"""The report against the reference SQL results rendered in plain Python, and its file writing."""

import os

import pytest

from readership.plans import error_days, rankings, report
from tests.oracle import duck_rows


def _expected_lines(base, preamble=()):
    _, articles = duck_rows(base, rankings.TOP_ARTICLES_SQL)
    _, authors = duck_rows(base, rankings.TOP_AUTHORS_SQL)
    _, days = duck_rows(base, error_days.HIGH_ERROR_DAYS_SQL)
    sections = [
        ("Popular Articles", [f'"{t}" — {n:,} views' for _, t, n in sorted(articles)]),
        ("Popular Authors", [f"{a} — {n:,} views" for _, a, n in sorted(authors)]),
        (
            "High Error Days",
            [f"{d:%B} {d.day}, {d.year} — {bp // 100}.{bp % 100:02d}% errors" for _, d, _, _, bp in sorted(days)],
        ),
    ]
    lines = list(preamble) + ["------------------------BEGIN LOG--------------------------", ""]
    for i, (title, rows) in enumerate(sections):
        lines += ["\t\t\t" + title, ""] + [f"\t{n}. {text}" for n, text in enumerate(rows, start=1)]
        if i < 2:
            lines += ["", ""]
    return lines + ["------------------------END LOG--------------------------"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_rendered_reference_results(spark, root, folder):
    base = f"{root}/{folder}"
    got = report.traffic_report(spark, base, preamble=("Traffic", ""))
    rows = got.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    assert [r.line for r in rows] == _expected_lines(base, ("Traffic", ""))


def test_written_report_reads_back_in_order_and_replaces_the_earlier_one(spark, root, scratch):
    base = f"{root}/sf0.01"
    target = os.path.join(scratch, "nested", "folder", "report.txt")
    report.write_traffic_report(spark, base, target, compat=True)
    first = open(target, encoding="utf-8").read()
    report.write_traffic_report(spark, base, target)
    text = open(target, encoding="utf-8").read()
    assert text != first
    assert text == "\n".join(_expected_lines(base)) + "\n"
    assert [n for n in os.listdir(os.path.dirname(target)) if not n.endswith(".crc")] == ["report.txt"]


def test_failed_run_leaves_the_earlier_report_untouched(spark, root, scratch):
    target = os.path.join(scratch, "report.txt")
    report.write_traffic_report(spark, f"{root}/sf0.001", target)
    before = open(target, encoding="utf-8").read()
    with pytest.raises(Exception):
        report.write_traffic_report(spark, os.path.join(scratch, "no-such-folder"), target)
    assert open(target, encoding="utf-8").read() == before
    assert [n for n in os.listdir(scratch) if not n.endswith(".crc")] == ["report.txt"]
