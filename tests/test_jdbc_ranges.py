"""The planned id ranges cover every row exactly once, for any ids and range count."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from readership.sources import jdbc

INT64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)


def _owners(ids, predicates):
    con = duckdb.connect()
    con.execute("CREATE TABLE log (id BIGINT)")
    con.executemany("INSERT INTO log VALUES (?)", [(i,) for i in ids])
    counts = con.execute(
        "SELECT " + ", ".join(f"COUNT(*) FILTER (WHERE {p})" for p in predicates) + ", COUNT(*) FROM log"
    ).fetchone()
    return list(counts[:-1]), counts[-1]


@settings(max_examples=60, deadline=None)
@given(st.lists(INT64, min_size=1, max_size=40), st.integers(min_value=1, max_value=50))
def test_ranges_partition_the_rows(ids, parts):
    predicates = jdbc.id_range_predicates(min(ids), max(ids), parts)
    assert 1 <= len(predicates) <= parts
    per_range, total = _owners(ids + [None, None], predicates)
    assert sum(per_range) == total == len(ids) + 2


def test_one_id_gives_one_range():
    assert jdbc.id_range_predicates(5, 5, 8) == ["(1 = 1) OR id IS NULL"]


def test_password_only_from_environment(monkeypatch):
    monkeypatch.setenv("PASS", "made-up-for-the-test")
    props = jdbc.connection_properties("reader")
    assert props["password"] == "made-up-for-the-test" and props["user"] == "reader"
    monkeypatch.delenv("PASS")
    assert "password" not in jdbc.connection_properties("reader")
    assert jdbc.postgres_url("db.example", 5432, "news") == "jdbc:postgresql://db.example:5432/news"
