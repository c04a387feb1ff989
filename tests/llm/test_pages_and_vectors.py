"""Operators on pages and vectors against brute-force versions, on small rows made up for these tests."""

import numpy as np
import pytest

from tidemark.llm.components import components
from tidemark.llm.html_text import extract_text, main_text
from tidemark.llm.url_rules import judge_urls
from tidemark.llm.vector_links import Index, linked_vectors

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/de/", "block"), (None, "/", "block")]
URLS = {
    "https://a.example.org/es/xy?q": ("a.example.org", "/es/xy", "a.example.org/es/x", "allow"),
    "http://B.Example.ORG/es/#x": ("b.example.org", "/es/", "example.org/es/", "block"),
    "http://org": ("org", "", None, "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
    "http://x.com/d": ("x.com", "/d", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame([(u, "mine") for u in URLS] * 2, "url string, rule string")
    out = judge_urls(urls, rules)
    assert out.columns == ["url", "host", "path", "rule", "verdict"] and out.count() == 2 * len(URLS)
    assert {r.url: tuple(r[1:]) for r in out.collect()} == URLS
    assert {r.verdict for r in judge_urls(urls, rules.where("false"), default="block").collect()} == {"block"}
    assert judge_urls(urls.where("false"), rules).count() == 0


def test_template_subtrees_go_and_articles_stay(spark):
    plain = "<div>Our shop is open</div><div><p>Text {} &amp; more<p>of\n it {}</div>"
    article = "<nav>menu</nav><article><h1>Same</h1>text</article>"
    rows = [(i, "http://a.org/1", plain.format(i, i), "x") for i in range(6)] + [(i, "http://b.org/2", article, "x") for i in range(10, 17)]
    rows += [(20, "http://c.org/", plain.format(20, 20), "x"), (21, None, None, "x"), (22, "", "", "x")]
    out = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert out[3].text == "Text 3 & more\nof it 3" and out[3].n_chars == 21
    assert out[12].text == "Same\ntext"
    assert out[20].text.startswith("Our shop is open\n")
    assert (out[21].text, out[22].n_chars) == ("", 0)


def test_notices_in_articles_go_and_copies_of_a_page_keep_their_text(spark):
    wrapped = "<link href=/{0}><div><div><article><h1>Head</h1><p>Text</p></article></div></div>"
    plain = "<link href=/{0}><div>Seen {0} times</div><div><p>A text that all copies share</p><p>and its end</p></div>"
    rows = [(10 * k + i, f"http://{host}.org/{i}", page.format(i)) for k, (host, page) in enumerate([("a", wrapped), ("b", plain)]) for i in range(7)]
    rows += [(100 + i, f"http://c.org/{i}", f"<div>{'Quoted' if i < 6 else i}</div><p>Page {i} of a large site</p>") for i in range(64)]
    notice = "<article><div>Read this notice</div><p>The text of page {0} alone</p><table><tr><td>0<td>{0}</table></article>"
    rows += [(200 + i, f"http://d.org/{i}", notice.format(i)) for i in range(7)]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[203] == "The text of page 3 alone\n0\n3"
    assert {out[i] for i in range(7)} == {"Head\nText"}
    assert out[13] == "Seen 3 times\nA text that all copies share\nand its end"
    assert out[103] == "Quoted\nPage 3 of a large site"


def test_sentences_that_other_hosts_have_too_stay_in_articles(spark):
    page = "<body><article><p>Page {0} of {1}, which has much to say for itself</p><p>By the way.</p><div>Welcome to {1}!</div></article></body>"
    rows = [(100 * k + i, f"http://{host}/{i}", page.format(i, host)) for k, host in enumerate(("a.org", "b.org")) for i in range(9)]
    # on a large site a sentence of an author's recurs, but not on most pages
    large = "<article><p>Story {0} of all the stories</p>{1}</article>"
    rows += [(1000 + i, f"http://c.org/{i}", large.format(i, "<p>To be continued.</p>" * (i < 12))) for i in range(40)]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Page 3 of a.org, which has much to say for itself\nBy the way."
    assert out[103] == out[3].replace("a.org", "b.org")
    assert out[1003] == "Story 3 of all the stories\nTo be continued." and out[1030] == "Story 30 of all the stories"


@pytest.mark.parametrize(
    "before, after",
    [
        ('<div class="has-sidebar">', "</div>"),
        ('<div id="page" class="no-sidebar">', "</div>"),
        ("<form>", "</form>"),
        ('<div class="widget"><div>', "</div></div>"),
        ("<div>menu</div>", '<section class="comments"><article>A reader says no</article></section>'),
    ],
)
def test_wrappers_do_not_delete_the_article(before, after):
    article = '<article class="post related"><p>One <a class="share-link">two</a> three</p></article>'
    assert main_text(f"<body>{before}{article}{after}</body>") == "One two three"


def test_page_without_an_article_in_a_wrapper():
    assert main_text('<div id="page" class="no-sidebar"><p>Text</p><div class="sidebar">no</div></div>') == "Text"


def test_page_parts_that_are_not_the_article():
    page = (
        "<title>t</title><header>top</header><main><article><h1>Head</h1><p>a <b>b<br>c<p>d < e<ul><li>1<li>2</ul>"
        "<aside>no</aside><form>no</form><div class='ad-box'>no</div><section id=comments>no</section><script>'</p>'</script></article>x</main>"
    )
    assert main_text(page) == "Head\na b c\nd < e\n1\n2"
    assert main_text("<" * 5000) == "<" * 5000


@pytest.mark.parametrize("tag", ["<svg class='i' />", "<svg>", "<select><option>", "<object>", "<noscript>", "<iframe>", "<template>"])
def test_elements_without_a_closing_tag_do_not_cut_the_page(tag):
    assert main_text(f"<article><p>one {tag}</p><p>two</p><select>no</select><p>three</p></article>") == "one\ntwo\nthree"


def test_formulas_stay_and_unshown_parts_leave_their_paragraph_whole():
    page = "<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> <svg><text>no</text></svg>holds<noscript><p>no</p></noscript> <span class=ad>no</span>here</p>"
    assert main_text(page).replace("\n", " ") == "so x=2 holds here"


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
    assert components(edges.where("false")).count() == 0


@pytest.mark.parametrize("size, recall", [(1000, 0.99), (30, 1), (30, 0.99)])
def test_vector_links_match_all_pairs(spark, monkeypatch, size, recall):
    monkeypatch.setattr("tidemark.llm.vector_links.LIST", size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([c + rng.normal(scale=0.12, size=(rng.integers(1, 30), 16)) for c in centres])
    x[5] = x[4]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(linked, root[None, :], len(x)).min(axis=1))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    pair = [(2000, [3.0, 4.0]), (2001, [6.0, 8.0]), (2002, [4.0, -3.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)] + pair
    out = {r.vec_id: tuple(r[1:]) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=recall).collect()}
    if recall < 1 and size < len(x):
        counts = np.array([out[i][0] for i in range(len(x))])
        assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.98 * linked.sum()
        return
    assert {i: out[i] for i in range(len(x))} == {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(x))}
    assert all(out[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert [out[i] for i, _ in pair] == [(1, 2000, True), (1, 2000, False), (0, 2002, True)]


@pytest.mark.parametrize("coarse", [1024, 6])
def test_visited_lists_hold_nearly_all_neighbours(coarse):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x + rng.normal(scale=0.3 / 24**0.5, size=x.shape)
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    near, x = near[(near * x).sum(axis=1) >= 0.95], x[(near * x).sum(axis=1) >= 0.95]
    index = Index.fit(x, 30, coarse)
    margin = index.margin(x, 0.95, 0.99)
    one, other = (set(zip(*map(np.ndarray.tolist, index.visits(v, margin)), strict=True)) for v in (x, near))
    own, its = index.homes(x), index.homes(near)
    assert np.mean([(i, its[i]) in one or (i, own[i]) in other for i in range(len(x))]) >= 0.98
    assert len(one) < 0.6 * len(x) * index.lists


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_few_vectors(spark, rows):
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [tuple(r) for r in found] == [(1, 0, 1, True)] * len(rows)
