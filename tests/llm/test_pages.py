import random

from readership.llm import html_text, licences, urls


def _verdicts(spark, addresses, rules, **more):
    df = spark.createDataFrame([(i, url, "x") for i, url in enumerate(addresses)], "page_id long, url string, rule string")
    return [tuple(r) for r in urls.with_verdict(df, rules, **more).select("host", "path", "rule", "verdict", "pattern").collect()]


def test_rules_from_a_table_apply_where_they_say(spark):
    table = "rule,verdict,applies_to\nexample.org/,allow,site\nshop,block,host\ncart,block,path\nsale,block,address\n"
    places = {
        "http://shop.com/a": "shop", "http://my-shop.com": "shop", "http://a.com/shop": None, "http://shop.example.org/": None,
        "http://cart.com/a": None, "http://a.com/x/Cart": "cart", "http://a.com/a-cart/b": "cart", "http://a.com/carts": None,
        "http://sale.com": "sale", "http://a.com/sale": "sale",
    }
    found = _verdicts(spark, places, urls.rules_in(table))
    assert [row[4] for row in found] == list(places.values())
    assert all((row[3] == "block") == (row[4] is not None) for row in found)


def test_longest_rule_wins_as_by_checking_every_rule(spark):
    rng = random.Random(8)
    hosts = ["a", "b.a", "c", "a.c", "b.a.c"]
    paths = ["/", "/x/", "/x/y/", "/y"]
    sites = sorted({rng.choice(hosts) + rng.choice(paths) for _ in range(12)})
    rules = {site: rng.choice(["allow", "block"]) for site in sites}
    addresses = [(rng.choice(hosts), rng.choice([*paths, "", "/x/y/z"])) for _ in range(200)]
    expected = []
    for host, path in addresses:
        fits = [s for s in sites if f".{host}".endswith("." + s.partition("/")[0]) and path.startswith(s[s.index("/") :])]
        longest = max(map(len, fits), default=0)
        expected.append(max(((rules[s], s) for s in fits if len(s) == longest), default=("allow", None)))
    found = _verdicts(spark, [f"h://{h}{p}" for h, p in addresses], [urls.site_rule(*rule) for rule in rules.items()])
    assert [(row[3], row[2]) for row in found] == expected


#: A made-up page with the parts that usually surround an article.
PAGE = """<!doctype html><html><head><title>T</title><script>if (a < b) "</p>"</script><style>p{}</style></head>
<body class="has-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies <button>OK</button></div>
%s
<aside>More <div>inside</div> news</aside><section id="comments"><p>First!</p></section>
<form>Your mail <input name=m></form><footer>&copy; us</footer></body></html>"""


def test_article_is_found_with_and_without_an_article_element():
    body = '<h1>Head&amp;line</h1><p>One <b>bold</b>\n  word&nbsp;here.<p>Short.<div class="ad">Buy!</div><p>Last<br>line &lt;p&gt;.'
    expected = "Head&line\nOne bold word here.\nShort.\nLast line <p>."
    for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post">', "</div>")):
        assert html_text.main_text(PAGE % (start + body + end)) == expected


def test_names_that_only_mention_an_aside_do_not_hide_the_article():
    for start, end in (
        ('<div class="site has-sidebar"><article class="post comments-open">', "</article></div>"),
        ('<div class="layout no-header"><div class="post comments-closed">', "</div></div>"),
        ('<div id="widget"><main><div class="sidebar"><article class="promo">', "</article></div></main></div>"),
    ):
        text = '<div class="post-header"><h1>Title</h1></div><p>The text.</p><div class="share-buttons">Share!</div>'
        reply = '<section class="comments-area"><article class="comment">A reply that is longer than the text.</article></section>'
        for page in (start + text + reply + end, start + text + end + reply):
            assert html_text.main_text(PAGE % page).split("\n") == ["Title", "The text."]
    assert html_text.main_text('<div class="comments"><article>The text.</article></div>') == "The text."


def test_unmarked_menus_and_copyright_lines_are_left_out():
    text = "<p>" + "A long sentence of the article, as articles have them. " * 4 + "</p>"
    page = f"<div><a href=a>One</a> <a href=b>Two</a></div><div><h1>Title</h1></div><div>{text}<p>End.</p></div><div>Terms</div>"
    assert html_text.main_text(page) == "Title\n" + text[3:-5].strip() + "\nEnd."


def test_a_longer_text_outside_the_only_article_is_left_out():
    advert = "<div>" + "An advert that nothing marks as one, longer than the article. " * 5 + "</div>"
    for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>")):
        assert html_text.main_text(PAGE % f"{advert}{start}<h1>Title</h1><p>Short text.</p>{end}{advert}") == "Title\nShort text."


def test_short_lines_surge_only_as_a_window(monkeypatch):
    links = "<div><a href=a>One</a> <a href=b>Two</a></div>"
    lines = [f"Line {number} of the opening is far too short to surge alone." for number in range(3)]
    long = ("A long sentence of the article, as articles have them. " * 6).strip()
    page = links + "<div>" + "".join(f"<p>{line}</p>" for line in lines) + f"</div>{links}<div>{long}</div>"
    assert html_text.main_text(page) == "\n".join([*lines, long])
    monkeypatch.setattr(html_text, "WINDOW", 1)
    assert html_text.main_text(page) == long


def test_short_blocks_and_table_cells_inside_an_article_are_kept():
    text = "A long sentence of the article, as articles have them. " * 4
    cells = "<table><tr><td>Year</td><td>Place</td></tr><tr><td>1990</td><td><a href=p>Paris</a></td></tr></table>"
    links = "<div><a href=a>One</a> <a href=b>Two</a></div>"
    page = f"{links}<div>Hi</div><div>{text}</div><div>Short.</div>{links}{cells}<section>Also.</section><div>{text}</div><div>Terms</div>"
    long = text.strip()
    assert html_text.main_text(page) == "\n".join([long, "Short.", "Year", "Place", "1990", "Paris", "Also.", long])
    short = [f"Paragraph {number} has a few words of its own." for number in range(9)]
    assert html_text.main_text(links + "".join(f"<div>{line}</div>" for line in short) + links) == "\n".join(short)


def test_odd_pages(spark):
    pages = [None, "", "plain", "<p>cut off &am", "<article><p>a<!-- open", "<script>never ends", "<<p>>x", "</div></p>y", "<a" * 9000]
    df = spark.createDataFrame([(page,) for page in pages], "html string")
    found = [row[0] for row in df.select(html_text.extract_text(df.html)).collect()]
    assert found[:6] + found[7:8] == ["", "", "plain", "cut off &am", "a", "", "y"]
    assert html_text.main_text("<p>x</p>" * 20_000).count("\n") == 19_999


def _licence_rows(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [tuple(row[0]) for row in df.select(licences.licence_notices(df.text)).collect()]


def test_licence_notices(spark):
    texts = [
        "Released UNDER the\tMIT License. (Apache License, Version 2.0) under the mit license",
        "CC-BY-NC 4.0",
        "under the mit licenses; xunder the mit license; under the émit license",
        "SPDX-License-Identifier: (MIT AND GPL-2.0-only) OR Apache-2.0 WITH LLVM-exception\nx",
        "spdx-license-identifier: MIT AND",
        "É under the mit license",
        "",
        None,
    ]
    assert _licence_rows(spark, texts) == [
        (14, 3, 1, 10, "apache-2,mit", "apache-2,mit", 1.0),
        (5, 1, 0, 0, "cc-by-nc", "cc-by-nc", 0.1),
        (12, 0, None, None, "", "", 0.0),
        (17, 0, None, None, "", "apache-2,gpl,mit", 1.0),
        (5, 0, None, None, "", "", 0.0),
        (5, 1, 1, 1, "mit", "mit", 1.0),
        (0, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0),
    ]
    assert _licence_rows(spark, []) == []


def test_licence_places_match_a_word_by_word_search(spark):
    rng = random.Random(9)
    words = "under the mit license apache version 2 cc by nc".split()
    texts = [" ".join(rng.choices([*words, *licences.BASE_PHRASES], k=rng.randint(0, 40))) for _ in range(150)]
    for text, row in zip(texts, _licence_rows(spark, texts), strict=True):
        found = text.split()
        phrases = [phrase.split() for phrase in licences.BASE_PHRASES]
        places = [i for i in range(len(found)) for phrase in phrases if found[i : i + len(phrase)] == phrase]
        assert row[:4] == (len(found), len(places), min(places, default=None), max(places, default=None))


def test_related_licences_and_denials_are_told_apart(spark):
    cases = {
        "SPDX-License-Identifier: CC-BY-ND-4.0": ("cc-by-nd", 0.3),
        "Creative Commons Attribution-NonCommercial 4.0": ("cc-by-nc", 0.1),
        "Creative Commons Attribution Non-Commercial No Derivatives": ("cc-by-nc-nd", 0.05),
        "Creative Commons Attribution 4.0": ("cc-by", 0.9),
        "CC BY-NC-SA": ("cc-by-nc,cc-by-nc-sa", 0.1),
        "SPDX-License-Identifier: MIT This file is part of it": ("mit", 1.0),
        "SPDX-License-Identifier: MIT and more of it": ("mit", 1.0),
        "# SPDX-License-Identifier: GPL-2.0+ OR MIT. See there": ("gpl,mit", 1.0),
        "(SPDX-License-Identifier: (MIT AND MPL-2.0))": ("mit,mpl", 0.6),
        "SPDX-License-Identifier: see the file": ("", 0.0),
        "SPDX-License-Identifier: MITNFA": ("mitnfa", 0.2),
        "Not in the public domain": ("", 0.0),
        "It is in the public domain": ("public-domain", 1.0),
        "It is not released under the MIT license": ("mit", 0.0),
        "If not, see the GNU General Public License": ("gpl", 0.4),
        "word " * 300_000 + "all rights reserved": ("all-rights-reserved", 0.0),
    }
    assert [(row[5], row[6]) for row in _licence_rows(spark, list(cases))] == list(cases.values())


def test_licence_expressions():
    assert licences.parse_expression("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licences.evaluate(licences.parse_expression("GPL-3.0 AND (MIT OR CC-BY-NC-4.0)")) == (0.4, {"gpl", "mit", "cc-by-nc"})
    for broken in ("", "or", "a b", "(a", "a)", "a or or b", "()", "a and"):
        assert licences.parse_expression(broken) is None
