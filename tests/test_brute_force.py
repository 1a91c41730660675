"""Results that plain SQL can't state, against plain loops over the same rows."""

import hashlib
import hmac
import ipaddress
import os
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from readership import schemas
from readership.operators import links, networks, privacy
from readership.plans import readers
from readership.sources.files import load_tables


def made_up_log(spark, rows):
    """A log of (id, path, ip) rows."""
    return spark.createDataFrame([(i, path, ip, "GET", "200 OK", datetime(2024, 3, 1)) for i, path, ip in rows], schemas.ACCESS_LOG)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_nearest_slugs_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    # Made-up slugs, among them very short ones and some a few edits apart.
    slugs = ["", "a", "ab", "é", "😀b", "alpha-beta-gamma", "alpha-beta-gama", "ALPHA-beta-gamma"]
    slugs += ["".join(rng.choices("abcé-", k=rng.randint(1, 14))) for _ in range(60)]
    rows = []
    for i in range(600):
        text = list(rng.choice(slugs))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "x", "-"])
        rows.append((i, f"/article/{''.join(text)}", "10.0.0.1"))
    rows += [(1000, "/", None), (1001, None, None), (1002, "/x", None), (1003, "/article/" + "y" * 5000, None), rows[0], rows[0]]
    log = made_up_log(spark, rows)
    articles = spark.createDataFrame([(i, 1, None, slug, None, None, None) for i, slug in enumerate(slugs * 2)], schemas.ARTICLES)

    expected = {}
    for path, requests in Counter(path for _, path, _ in set(rows) if path and path != "/").items():
        near = min((edits(path[9:], slug), slug.encode()) for slug in slugs)
        if 0 < near[0] <= 2:
            expected[path] = (near[1].decode(), near[0], requests)
    found = links.suggested_slug_repairs(log, articles).collect()
    assert {row.path: (row.slug, row.edits, row.requests) for row in found} == expected
    assert len(found) == len(expected) > 100


def busy(rows, share_pct):
    requests = {i: ip for i, _, ip in rows}
    addresses = Counter()
    for ip in requests.values():
        try:
            addresses[ipaddress.ip_address(ip)] += 1
        except ValueError:
            pass
    found, covered = {}, set()
    for level in range(4):
        own, inside = Counter(), defaultdict(set)
        for address, count in addresses.items():
            bits = ((32, 24, 16, 8) if address.version == 4 else (128, 64, 48, 32))[level]
            block = ipaddress.ip_network((address, bits), strict=False)
            inside[block].add(address)
            own[block] += 0 if address in covered else count
        for block, count in own.items():
            if 100 * count > share_pct * len(requests):
                found[block] = (sum(addresses[a] for a in inside[block]), count, len(inside[block]))
                covered |= inside[block]
    return found


@pytest.mark.parametrize("share_pct", [1, 7])
def test_busy_networks_match_a_count_per_level(spark, share_pct):
    rng = random.Random(6)
    rows = []
    for i in range(4000):
        kind = rng.random()
        v4 = f"10.{rng.choice([0, 0, 0, 7])}.{int(rng.random() ** 4 * 250)}.{int(rng.random() ** 3 * 250)}"
        v6 = f"2001:{rng.choice(['db8', 'DB8', '0db8'])}::{rng.choice(['', '1:', '0:'])}{rng.randint(0, 40):x}"
        odd = rng.choice(["::", "::ffff:1.2.3.4", "1.2.3.4", "unknown", "", "10.0.0.0/8", "10.0.0.999"])
        rows.append((i, "/", v4 if kind < 0.6 else v6 if kind < 0.9 else odd))
    rows += rows[:50]
    found = networks.busy_address_blocks(made_up_log(spark, rows), share_pct).collect()
    parsed = {ipaddress.ip_network(row.block): (row.requests, row.own_requests, row.clients) for row in found}
    assert parsed == busy(rows, share_pct) and len(parsed) == len(found) > 3


@pytest.mark.parametrize(
    "block,size,text",
    [
        (b"\x0a\x01", 4, "10.1.0.0/16"),
        (b"\x20\x01\x0d\xb8", 16, "2001:db8::/32"),
        (b"\0" * 16, 16, "::/128"),
        (b"\0" * 10 + b"\xff\xff\x01\x02\x03\x04", 16, "::ffff:102:304/128"),
        (bytes.fromhex("20010000000100000000000100000001"), 16, "2001:0:1::1:0:1/128"),
        (bytes.fromhex("20010db8000000010001000100010001"), 16, "2001:db8:0:1:1:1:1:1/128"),
    ],
)
def test_blocks_are_written_in_their_shortest_form(block, size, text):
    assert networks.block_text(block, size) == text


def test_a_pseudonymised_log_keeps_all_but_the_addresses(spark, root, monkeypatch):
    base = f"{root}/odd"
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(privacy.KeyMissing):
        readers.pseudonymised_log(spark, base)
    found = readers.pseudonymised_log(spark, base, b"made-up test key")
    assert found.columns == ["id", "client", "path", "method", "status", "time"]

    def client(ip):
        return None if ip is None else hmac.new(b"made-up test key", ip.encode(), hashlib.sha256).hexdigest()

    log = load_tables(spark, base).access_log.distinct().collect()
    expected = [(r.id, client(r.ip), r.path, r.method, r.status, r.time) for r in log]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    monkeypatch.setenv("PSEUDONYM_KEY", "another made-up key")
    others = {row.client for row in readers.pseudonymised_log(spark, base).select("client").distinct().collect()}
    assert others & {row[1] for row in expected} <= {None}
