"""The main text of a web page, by the distribution of text over its lines.

Markup is stripped into lines, one for each block of text.  Removed elements
and the borders between containers leave blank lines, so the text lengths,
summed over a sliding window of lines, surge where a body of text begins and
dive to zero where it ends.  The text between the first and the last of those
points is kept, short blocks and table cells included.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in a window.
WINDOW = 3
#: Text length, links left out, from which a window beside the largest body of text is a surge of its own.
SURGE = 120

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = set("script style title textarea noscript template iframe xmp".split())
#: Elements that never hold the article's own text.
ASIDE = set("nav footer aside form button select menu dialog svg".split())
#: Names in class, id or role that mark such an element, whatever its tag.
ASIDE_NAMES = set(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer header masthead menu modal nav
    navbar navigation newsletter notice notices overlay pager pagination popup promo promoted promotion recommended
    related replies respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar
    widget""".split()
)
#: Those among them whose elements may hold articles of their own: replies and teasers.
OTHER_ARTICLES = set("comment comments disqus recommended related replies respond".split())
#: Words that may stand before or after such a name, as in site-footer or comments-area.  Others, as in has-sidebar or
#: comments-open, tell something about an element that isn't an aside itself.
BEFORE_NAME = set("article email entry global google header main mobile page post primary secondary site top".split())
AFTER_NAME = set(
    """area articles bar block body bottom box button buttons column container group header icons inner item items link
    links list media message module news panel posts row section slot stories text title top unit widgets wrap wrapper
    zone""".split()
)
CONTAINERS = set("html body main article section div td center".split())
BLOCKS = CONTAINERS | set(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr legend
    li ol p pre summary table tbody tfoot th thead tr ul""".split()
) | ASIDE
HEADINGS = {"h1", "h2"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)""", re.S
)
_ARTICLE = re.compile(r"(?i)<(article|main)(?=[\s/>])")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


def _forms(names: set[str]) -> re.Pattern:
    name, before, after = ("|".join(sorted(words)) for words in (names, BEFORE_NAME, AFTER_NAME | names))
    return re.compile(rf"(?:(?:{before})[-_]+)*(?:{name})(?:[-_]+(?:{after}|\d+(?:x\d+)?))*")


_ASIDE_FORMS = _forms(ASIDE_NAMES)
#: Inside an article, or in a name such as post-header, a header holds the headline.
_ASIDE_FORMS_IN_ARTICLE = _forms(ASIDE_NAMES - {"header"})
_OTHER_ARTICLES_FORMS = _forms(OTHER_ARTICLES)
_OF_ARTICLE = re.compile("(?:article|entry|post)[-_]")
_HIDDEN = re.compile(r"""(?i)\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""")


class Line(NamedTuple):
    text: str
    weight: int
    heading: bool
    article: int
    cell: bool


def _markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, "/" if closing, tag, attributes) of each tag; comments and elements without markup have no tag."""
    at = 0
    while found := _MARKUP.search(page, at):
        at = found.end()
        closing, tag, attributes = found[1] or "", (found[2] or "").lower(), found[3] or ""
        if tag in RAW and not closing:
            end = re.compile(rf"(?i)</{re.escape(tag)}(?=[\s/>])[^>]*>?").search(page, at)
            at = end.end() if end else len(page)
            tag = ""
        yield found.start(), at, closing, tag, attributes


def _around_article(page: str) -> set[int]:
    """Where the elements start that hold the page's first article or main element outside an aside.

    Later articles may be comments or teasers, so an element around them can
    still be an aside.
    """
    wanted = {found.lower() for found in _ARTICLE.findall(page)}
    around: set[int] = set()
    opened: dict[str, list[int]] = defaultdict(list)
    if wanted:
        for start, _, closing, tag, _ in _markup(page):
            if closing:
                if opened[tag]:
                    opened[tag].pop()
            elif tag in wanted and not any(opened[aside] for aside in ASIDE):
                around.update(start for name, starts in opened.items() if name != "p" for start in starts)
                wanted.remove(tag)
                if not wanted:
                    break
            if tag and not closing and tag not in VOID:
                opened[tag].append(start)
    return around


def _has_aside_name(attributes: str, in_article: bool, holds_article: bool) -> bool:
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            forms = _ASIDE_FORMS_IN_ARTICLE if in_article or _OF_ARTICLE.match(name) else _ASIDE_FORMS
            if (_OTHER_ARTICLES_FORMS if holds_article else forms).fullmatch(name):
                return True
    return False


def _is_aside(tag: str, attributes: str, in_article: bool, holds_article: bool, by_name: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    return by_name and _has_aside_name(attributes, in_article, holds_article) or bool(_HIDDEN.search(attributes))


def lines_of(page: str, by_name: bool = True) -> list[Line | None]:
    """The page's blocks of text in order; None for a blank line.

    Without ``by_name`` no element is left out for its class, id or role.
    """
    lines: list[Line | None] = []
    parts: list[str] = []
    linked = 0
    heading = in_link = False
    open_tags: list[tuple[str, int]] = []
    articles = 0
    skipping, depth = "", 0
    around = _around_article(page)
    at = 0

    def article() -> int:
        return next((number for _, number in reversed(open_tags) if number), 0)

    def add(text: str) -> None:
        nonlocal linked
        if not skipping and text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    def end_line() -> None:
        nonlocal linked, heading
        if text := " ".join("".join(parts).split()):
            in_cell = bool(open_tags) and open_tags[-1][0] == "td"
            lines.append(Line(text, max(0, len(text) - linked), heading, article(), in_cell))
        parts.clear()
        linked, heading = 0, False

    for start, end, closing, tag, attributes in _markup(page):
        add(page[at:start])
        at = end
        if not tag:
            continue
        if skipping:
            if skipping == "p" and (tag in BLOCKS and not closing or closing and tag in CONTAINERS):
                skipping = ""
            else:
                depth += (tag == skipping) * (-1 if closing else tag not in VOID)
                if not depth:
                    skipping = ""
                continue
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            add(" ")
        if tag in BLOCKS:
            end_line()
        if closing:
            if tag in CONTAINERS and any(name == tag for name, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
                lines.extend([None] * WINDOW * (not article()))
            continue
        holds_article = start in around or tag == "article" and all(name != "article" for name, _ in open_tags)
        if tag not in VOID and _is_aside(tag, attributes, bool(article()), holds_article, by_name):
            end_line()
            lines.append(None)
            skipping, depth = tag, 1
        elif tag in CONTAINERS:
            lines.extend([None] * WINDOW * (not article()))
            articles += tag in ("article", "main")
            open_tags.append((tag, articles if tag in ("article", "main") else 0))
        heading = heading or tag in HEADINGS
    add(page[at:])
    end_line()
    return lines


def bodies_of(lines: list[Line | None]) -> list[list[Line]]:
    """The runs of lines between a surge point and the next dive point.

    A surge point is where the window's sum leaves zero, a dive point where it
    is zero again; single blank lines don't bring it that low.
    """
    total = [0, *accumulate(1 + line.weight if line else 0 for line in lines)]
    bodies: list[list[Line]] = []
    inside = False
    for start, line in enumerate(lines):
        if line:
            if not inside:
                bodies.append([])
            bodies[-1].append(line)
            inside = True
        elif total[min(start + WINDOW, len(lines))] == total[start]:
            inside = False
    return bodies


def _surges(lines: list[Line]) -> bool:
    total = [0, *accumulate(line.weight for line in lines)]
    return any(total[min(at + WINDOW, len(lines))] - total[at] >= SURGE for at in range(len(lines)))


def _of_only_article(page: str, bodies: list[list[Line]]) -> list[int]:
    """The bodies inside the page's article or main element, if it has only one and that isn't mostly links."""
    inside = [number for number, body in enumerate(bodies) if body[0].article]
    tags = [found.lower() for found in _ARTICLE.findall(page)]
    lines = [line for number in inside for line in bodies[number]]
    only = len({line.article for line in lines}) == 1 or len(set(tags)) == len(tags)
    return inside if only and 2 * sum(line.weight for line in lines) >= sum(len(line.text) for line in lines) else []


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line ends; empty if the page has no text.

    The largest body of text is kept, with all of the article or main element
    around it.  If the page has only one such element, its text comes before a
    larger one outside.  Where there is none, the article reaches from the first to the
    last body that surges, alone or together with the short ones next to it; if
    the largest is short itself, those next to it belong to it as well.
    Everything between is kept, except bodies that are mostly links and aren't
    table cells.  So is a headline right before a kept body.

    If names leave nothing of a page that has an article or main element, the
    page is read without heeding them.
    """
    page = page or ""
    bodies = bodies_of(lines_of(page))
    if not bodies and _ARTICLE.search(page):
        bodies = bodies_of(lines_of(page, by_name=False))
    if not bodies:
        return ""
    weights = [sum(line.weight for line in body) for body in bodies]
    largest = max(_of_only_article(page, bodies) or range(len(bodies)), key=weights.__getitem__)
    kept = {largest}
    if article := bodies[largest][0].article:
        kept = {number for number, body in enumerate(bodies) if body[0].article == article}
    else:
        sizes = [sum(len(line.text) for line in body) for body in bodies]
        links = [2 * weight < size for weight, size in zip(weights, sizes, strict=True)]
        alone = [_surges(body) for body in bodies]
        texts = (number for number in range(len(bodies)) if not links[number])
        for surges, run in groupby(texts, key=alone.__getitem__):
            numbers = list(run)
            if surges or largest in numbers or _surges([line for number in numbers for line in bodies[number]]):
                kept.update(numbers)
        between = range(min(kept), max(kept))
        kept.update(number for number in between if not links[number] or bodies[number][0].cell)
        for number in range(len(bodies) - 1):
            if number + 1 in kept and all(line.heading for line in bodies[number]):
                kept.add(number)
    return "\n".join(line.text for number in sorted(kept) for line in bodies[number])


def extract_text(page: Column) -> Column:
    """The main text of an HTML page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks stand on lines of their own in page order.  A null,
    empty or textless page gives an empty text; broken markup is read as far
    as it goes.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(page)
