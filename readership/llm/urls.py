"""URL filters: site rules and word patterns that allow or block an address.

Every rule carries a regular expression and the literal words that any
address matching it must contain.  The rules are indexed by the rarest of
those words, counted over the addresses at hand.  Each address looks up its
own words in the index, and only the rules found there run their expression.

The rules come as a list from the caller, so the index is as small as that
list; it travels inside the plan as one constant.  Everything runs as built-in
column functions in a single pass, without joining or regrouping the rows, so
a site that owns a third of all addresses is no heavier than any other.
"""

import csv
import json
import re
import string
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = "[^0-9a-z]+"


class Rule(NamedTuple):
    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    listed: bool


def site_rule(site: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/``: that host and all its subdomains, for paths that start so."""
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(site)}" + ("" if slash else "(?:/|$)")
    whole = re.split(BREAKS, host.lower()) + re.split(BREAKS, path.lower())[:-1]
    return Rule(site, verdict, pattern, tuple(filter(None, whole)), True)


def word_rule(word: str, verdict: str, within: str = "address") -> Rule:
    """A pattern for a word, or words with a hyphen between: ``within`` the host, the path or the whole address."""
    before = {"host": "^(?:[^/]*[^0-9a-z/])?", "path": "^[^/]*/(?:.*[^0-9a-z])?", "address": "(?:^|[^0-9a-z])"}[within]
    pattern = f"(?is){before}{re.escape(word)}(?:[^0-9a-z]|$)"
    return Rule(word, verdict, pattern, tuple(re.split(BREAKS, word)), False)


def rules_in(table: str) -> list[Rule]:
    """The rules of a CSV text with the columns ``rule``, ``verdict`` and ``applies_to``.

    ``applies_to`` is ``site`` for rules such as ``example.net/en/``; for words
    it is ``host``, ``path`` or ``address``.
    """
    rows = csv.DictReader(table.splitlines())
    return [
        site_rule(row["rule"], row["verdict"])
        if row["applies_to"] == "site"
        else word_rule(row["rule"], row["verdict"], row["applies_to"])
        for row in rows
    ]


#: Words that mark link farms, gambling, pill shops and adult sites in a host's name.  In a path they may name a topic.
BLOCKED_IN_HOST = ("casino", "pills", "jackpot", "adult")
#: Words that mark such sites and trackers anywhere in an address.
BLOCKED_WORDS = (
    "viagra", "free-bets", "spam-farm", "ads-track", "payday-loans",
    "adults-only", "porn", "porno", "pornhub", "xvideos", "xnxx", "xhamster", "xxx", "nsfw", "hentai", "sex-cams",
)
WORD_RULES = (
    *(word_rule(word, "block", "host") for word in BLOCKED_IN_HOST),
    *(word_rule(word, "block") for word in BLOCKED_WORDS),
)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(ascii_lower(address), BREAKS))


def _rarest_words(urls: DataFrame, url: str, rules: Sequence[Rule]) -> dict[str, int]:
    """How often each word of the rules occurs in the addresses: as many rows as the rules have words."""
    wanted = sorted({word for rule in rules for word in rule.words})
    words = F.array_intersect(
        _words(F.concat(host_of(F.col(url)), path_of(F.col(url)))), F.array(*map(F.lit, wanted))
    )
    return {row[0]: row[1] for row in urls.select(F.explode(words).alias("word")).groupBy("word").count().collect()}


def with_verdict(urls: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    The longest fitting site rule decides and is named in ``rule``; of equally
    long ones a block wins.  Where no site rule fits, a fitting word pattern
    decides and is named in ``pattern``; where none fits, ``default`` holds.
    An address that is null or has no ``://`` has an empty host and path and
    gets ``default``.  Existing columns of these names are replaced.
    """
    if any(not rule.words for rule in rules):
        raise ValueError("a rule needs at least one whole literal word to be found by")
    seen = _rarest_words(urls, url, rules) if rules else {}
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        key = min(rule.words, key=lambda word: (seen.get(word, 0), word))
        slots[zlib.crc32(key.encode()) % len(slots)].append({"key": key, "size": len(rule.name), **rule._asdict()})
    entry = "key string, size int, name string, verdict string, pattern string, listed boolean"
    index = F.from_json(F.lit(json.dumps(slots)), f"array<array<struct<{entry}>>>")

    address = F.concat(host_of(F.col(url)), path_of(F.col(url)))
    fetched = F.flatten(
        F.transform(
            _words(address),
            lambda word: F.filter(
                F.element_at(index, (F.crc32(word) % len(slots) + 1).cast("int")), lambda rule: rule["key"] == word
            ),
        )
    )
    fitting = F.filter(fetched, lambda rule: F.rlike(address, rule["pattern"]))
    best = F.array_max(
        F.transform(fitting, lambda rule: F.struct(rule["listed"], rule["size"], rule["verdict"], rule["name"]))
    )
    return (
        urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), "verdict": best})
        .withColumns(
            {
                "rule": F.when(F.col("verdict.listed"), F.col("verdict.name")),
                "pattern": F.when(~F.col("verdict.listed"), F.col("verdict.name")),
                "verdict": F.coalesce(F.col("verdict.verdict"), F.lit(default)),
            }
        )
    )
