"""Templates of web pages against a plain count of tokens; all pages are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from covary.llm import page_text as P

PAGES = "page_id long, url string, html string"


def texts(spark, bodies, host="cook.example.com"):
    pages = spark.createDataFrame([(k, f"http://{host}/{k}", f"<html><body>{body}</body></html>") for k, body in enumerate(bodies)], PAGES)
    return [r.text for r in P.extract_page_text(pages).orderBy("page_id").collect()]


def recipe(k):
    steps = f"<dl><dt>Serves</dt><dd>{k + 2} people</dd></dl><table><tr><th>Energy</th><td>{k * 10} kJ</td></tr></table>"
    return f"<h1>Soup {k}</h1><h2>Ingredients</h2><p>{k} carrots and a long list of other things</p><h2>Method</h2>{steps}<p>Boil it all for {k} minutes.</p>"


def expected(k):
    lines = [f"Soup {k}", "Ingredients", f"{k} carrots and a long list of other things", "Method", "Serves", f"{k + 2} people", "Energy", f"{k * 10} kJ"]
    return "\n".join([*lines, f"Boil it all for {k} minutes."])


@pytest.mark.parametrize("n", [1, 3, 5, 50])
def test_article_text_stays_however_many_pages_repeat_it(spark, n):
    assert texts(spark, [f"<article>{recipe(k)}</article><p>Notice</p>" for k in range(n)]) == [expected(k) for k in range(n)]


@pytest.mark.parametrize("n", [4, 50])
def test_main_slot_of_pages_without_articles(spark, monkeypatch, n):
    """Repeated headings of the main slot stay, what pages repeat around it goes; without a template it would stay."""
    bodies = [f"<div>We keep crumbs.</div><div>{recipe(k)}</div><div>All rights kept.</div>" for k in range(n)]
    assert texts(spark, bodies) == [expected(k) for k in range(n)]
    monkeypatch.setattr(P, "NOTICE_SUPPORT", 2)
    assert texts(spark, bodies) == [f"We keep crumbs.\n{expected(k)}\nAll rights kept." for k in range(n)]


def test_text_outside_the_main_slot_stays_if_it_differs(spark):
    bodies = [f"<p>Site</p><h1>Title {k}</h1><div><h2>Part</h2><p>{'Long text. ' * 20}{k}</p></div>" for k in range(6)]
    assert texts(spark, bodies) == [f"Title {k}\nPart\n{'Long text. ' * 20}{k}" for k in range(6)]


@pytest.mark.parametrize("main", ["div", "main"])
def test_template_tells_notices_from_articles(spark, monkeypatch, main):
    """An article that every page repeats is a notice, though the page marks it; without a template it would stay."""
    notice = '<article class="club"><h2>Our club</h2><p>Join us today.</p></article>'
    bodies = [f"<{main}>{notice}<article>{recipe(k)}</article></{main}>" for k in range(6)]
    assert texts(spark, bodies) == [expected(k) for k in range(6)]
    monkeypatch.setattr(P, "NOTICE_SUPPORT", 2)
    assert texts(spark, bodies) == [f"Our club\nJoin us today.\n{expected(k)}" for k in range(6)]


def test_page_whose_articles_only_repeat_the_template_keeps_them(spark):
    same = "<article><h2>Our club</h2></article>"
    assert texts(spark, [same + f"<article><p>Text {k}</p></article>" for k in range(9)] + [same]) == [*(f"Text {k}" for k in range(9)), "Our club"]


def test_pages_with_and_without_articles_have_templates_of_their_own(spark):
    marked = [f"<div>Top</div><article>{recipe(k)}</article>" for k in range(30)]
    others = [f"<div>We keep crumbs.</div><div>{recipe(k)}</div>" for k in range(30, 35)]
    assert texts(spark, marked + others) == [expected(k) for k in range(35)]


def brute_force_notices(pages):
    """Tokens of template text per host and layout, from whole occurrence vectors."""
    hosts = defaultdict(dict)
    for host, html in pages:
        elements, blocks = P.read_page(html)
        if blocks:
            counts = Counter((e, False) for e in elements) + Counter((b.token(), True) for b in blocks)
            hosts[host, any(b.in_article for b in blocks)]["\n".join(b.text for b in blocks)] = counts
    out = {}
    for host, distinct in hosts.items():
        classes = defaultdict(set)
        for token in set().union(*distinct.values()):
            vector = tuple(counts[token] for counts in distinct.values())
            if sum(n > 0 for n in vector) >= P.NOTICE_SUPPORT * (len(vector) + 1) and len(vector) > 1:
                classes[vector].add(token)
        whole = tuple(1 for _ in distinct)
        found = set()
        for vector, tokens in classes.items():
            own = {t for t, is_text in tokens if is_text}
            if own and (len(own) == 1 or len(own) < len(tokens) or vector == whole):  # the page itself is an element of each
                found |= own
        if found:
            out[host] = found
    return out


def test_templates_match_brute_force(spark):
    rnd = random.Random(8)
    pages = []
    for host in range(12):
        parts = [f"<{tag}>{text}</{tag}>" for tag in ("div", "p", "h3") for text in ("Top", "Low", "Read on")]
        fixed = rnd.sample(parts, 4)
        for k in range(rnd.randint(1, 12)):
            some = [p for p in fixed if rnd.random() < 0.93] + [f"<p>own {k} {rnd.random()}</p>"] * rnd.randint(1, 2)
            html = "".join(rnd.sample(some, len(some)))
            pages += [(f"h{host}", html)] * rnd.choice([1, 1, 3]) + [(f"h{host}", f"<article>{html}</article>")] * (host % 2)
    found = {(r.host, r.marked): set(r.notices) for r in P.deduce_templates(spark.createDataFrame(pages, "host string, html string")).collect()}
    assert found == brute_force_notices(pages) and len(found) > 3 and {marked for _, marked in found} == {False, True}


def test_no_pages(spark):
    assert P.extract_page_text(spark.createDataFrame([], PAGES)).count() == 0
