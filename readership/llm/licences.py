"""Licence notices and identifier tags in texts, and what they permit.

One Aho-Corasick automaton finds every notice phrase and every
``SPDX-License-Identifier`` tag in a single pass over a text's words.  A notice
inside a longer one, such as "Creative Commons Attribution" before
"NonCommercial", tells nothing of its own, and neither does a denied one ("not
in the public domain").  The expression behind a tag (``MIT OR GPL-3.0-only
WITH Classpath-exception-2.0``) goes through a shunting-yard parser: ``with``
binds tightest, then ``and``, then ``or``.
"""

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases the base counts cover, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further notices, and their labels.
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: What may follow "Creative Commons Attribution", and what that adds to the label.
NON_COMMERCIAL = {"": "", " noncommercial": "-nc", " non commercial": "-nc"}
CHANGES = {
    "": "",
    " sharealike": "-sa",
    " share alike": "-sa",
    " noderivatives": "-nd",
    " no derivatives": "-nd",
    " noderivs": "-nd",
    " no derivs": "-nd",
}
MORE_PHRASES |= {
    f"creative commons attribution{use}{changes}": f"cc-by{NON_COMMERCIAL[use]}{CHANGES[changes]}"
    for use, changes in product(NON_COMMERCIAL, CHANGES)
}

#: How freely a text under the licence may be reused, from 0 (not at all) to 1 (for anything).
FREEDOM = {
    "mit": 1.0,
    "bsd": 1.0,
    "apache-2": 1.0,
    "cc0": 1.0,
    "public-domain": 1.0,
    "cc-by": 0.9,
    "mpl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.3,
    "cc-by-nc": 0.1,
    "cc-by-nc-sa": 0.1,
    "cc-by-nc-nd": 0.05,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.2

TAG = "spdx license identifier"
_TAG_LINE = re.compile(r"(?i)spdx-license-identifier\s*:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[ \t]*([()]|[0-9A-Za-z](?:[0-9A-Za-z.+:-]*[0-9A-Za-z+])?)")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: What follows a licence's name in an identifier: a version and what else tells it apart.
_VERSION = re.compile(r"(?:[-.]?v?[0-9].*|\+)?")
#: A denial that ends right before a notice, over at most eight linking words.
_DENIED = re.compile(
    r" (?:not|never|nor|no longer)(?: (?:a|available|been|by|covered|distributed|in|into|licensed|of|part|placed|published"
    r"|released|the|under|yet)){0,8} $"
)
#: No denial is longer.
_DENIAL_SIZE = 120

#: White space for every ASCII character but digits and letters, which become lower case.
_TO_WORDS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def label_of(identifier: str) -> str:
    """The label for a licence identifier such as ``GPL-3.0-or-later``; unknown ones keep their own name."""
    name = identifier.lower()
    known = [label for label in FREEDOM if name.startswith(label) and _VERSION.fullmatch(name, len(label))]
    return max(known, key=len, default=name)


def expression_in(line: str) -> str:
    """What of a tag's line belongs to its expression, which ends where no further part of one can follow.

    An ordinary word after an operator makes that operator part of a sentence:
    ``MIT and more`` is read as ``MIT``.
    """
    end = complete = depth = 0
    operand_next = True
    while found := _TOKEN.match(line, end):
        word = found[1].lower()
        if operand_next:
            if word in _BINDING or word == ")":
                return line
            if word != "(" and found[1].isalpha() and found[1].islower() and label_of(word) not in FREEDOM:
                return line[:complete]
            depth += word == "("
            operand_next = word == "("
        elif word in _BINDING:
            operand_next = True
        elif word == ")" and depth:
            depth -= 1
        else:
            break
        end = found.end()
        complete = complete if operand_next else end
    return line[:end]


def parse_expression(expression: str) -> list[str] | None:
    """The expression in postfix order, or None if it isn't well formed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word == "(" and operand_next:
            waiting.append(word)
        elif word == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in _BINDING and not operand_next:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word not in _BINDING and word not in "()" and operand_next:
            output.append(token)
            operand_next = False
        else:
            return None
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate(postfix: list[str]) -> tuple[float, set[str]]:
    """The freedom an expression grants, and its licences' labels.

    ``or`` leaves the choice of the freer licence, ``and`` binds to the
    stricter one, and an exception named by ``with`` only adds permissions.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in _BINDING:
            stack.append((FREEDOM.get(label_of(token), UNKNOWN_FREEDOM), {label_of(token)}))
            continue
        (right, right_labels), (left, left_labels) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, left_labels))
        else:
            stack.append(((max if token == "or" else min)(left, right), left_labels | right_labels))
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """The fields of ``RESULT`` for one text."""
    words = words_of(text)
    line = f" {b' '.join(words).decode()} "
    places, labels, grants, tagged, notices = [], set(), [], False, []
    word, seen = 0, 0
    for end, phrase in automaton.iter(line):
        start = end - len(phrase) - 1
        if phrase == TAG:
            tagged = True
            continue
        notices.append((start, -end, phrase))
        if phrase in BASE_PHRASES:
            labels.add(BASE_PHRASES[phrase])
            word += line.count(" ", seen, start) - line.count(" ", start, seen)
            seen = start
            places.append((word, BASE_PHRASES[phrase]))
    reached = 0
    for start, end, phrase in sorted(notices):
        if -end > reached and not _DENIED.search(line[max(0, start - _DENIAL_SIZE) : start + 1]):
            label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
            labels.add(label)
            grants.append(FREEDOM[label])
        reached = max(reached, -end)
    for tag_line in _TAG_LINE.findall(text) if tagged else ():
        if postfix := parse_expression(expression_in(tag_line)):
            granted, named = evaluate(postfix)
            grants.append(granted)
            labels |= named
    starts = [place for place, _ in places]
    base_labels = ",".join(sorted({label for _, label in places}))
    first, last = min(starts, default=None), max(starts, default=None)
    return len(words), len(places), first, last, base_labels, ",".join(sorted(labels)), min(grants, default=0.0)


RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def licence_notices(text: Column) -> Column:
    """What a text says about its licence, as a struct.

    Words are runs of ASCII letters, digits and all other characters beyond
    ASCII, in lower case.  ``n_base`` counts all places of the base phrases,
    ``first_word`` and ``last_word`` are the word numbers (from 0) of the
    first and last such place, or null.  ``labels`` adds the further notices
    and tagged expressions; a malformed expression adds nothing, and neither
    does a denied notice, though a base phrase in it still counts as one.  ``score`` is
    the freedom that all notices together leave; 0 without any notice, since
    nothing is then permitted.  A null text counts as empty.
    """

    @F.pandas_udf(RESULT)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        names = [field.split()[0] for field in RESULT.split(", ")]
        for texts in batches:
            rows = pd.DataFrame([scan(text, automaton) for text in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return read(text)
