"""Main text of pages; all sites and texts are made up for the test."""

import random
from itertools import combinations

from lanewise.llm import main_text as module
from lanewise.llm.main_text import main_text
from lanewise.llm.page_tree import Alignment, Page, merge_all, parse, places_in
from tests.llm.samples import words

SCHEMA = "page_id long, url string, html string, text string, n_chars string"


def says(seed, n=12):
    return " ".join(words(seed, n)).capitalize() + "."


def paragraphs(seed):
    return [says(seed * 50 + k, 5 + (seed * 7 + k) % 30) for k in range(1 + seed % 5)]


def plain_site(i):
    """No element says what it is for."""
    title, body = says(9000 + i, 4), paragraphs(i)
    links = "".join(f'<div><a href="/{w}">{w}</a></div>' for w in words(i + 77, 5))
    page = (f"<html><head><title>{title}</title></head><body><div><div>The Daily Wall</div>{links}</div><h1>{title}</h1>"
            f"<div><div>Share this story</div>{''.join(f'<p>{p}' for p in body)}</div><div><div>Made by hand</div></div></body></html>")
    return page, [title, *body]


def marked_site(i):
    """Named parts around and inside the article, comments below it, text with references and odd white space."""
    title, body = says(5000 + i, 4), paragraphs(i)
    dressed = [p.replace(" ", "\n  <i>&#32;</i>", 1) + " A &lt;b&gt; &amp; c" for p in body]
    page = (f"<!DOCTYPE html><!-- <p>no</p> --><body class='has-sidebar'><header><p>{says(i, 6)}</p></header><NAV>{says(i + 1)}</NAV>"
            f"<div id=content><article><header><h1>{title}</h1><p>{says(i + 2)}</p></header><script>if (a < b) '<p>'</script>"
            f"<p>{'</p><p>'.join(dressed)}</p><aside>{says(i + 3)}</aside><div class='ad-box ad'><p>{says(i + 4)}</p></div>"
            f"<ul><li>one {i}<li>two {i}</ul><form><p>{says(i + 5)}</p></form></article></div>"
            f"<section class=comments><article><p>{says(i + 6, 90)}</p></article></section><div class='cookie notice'>{says(i + 7)}</div>"
            f"<footer>{says(i + 8)}</footer>")
    return page, [title, *[f"{p} A <b> & c" for p in body], f"one {i}", f"two {i}"]


def test_sites(spark):
    made = {f"http{'s' * (i % 2)}://{site.__name__}.example/{i}": site(i) for i in range(40) for site in (plain_site, marked_site)}
    rows = [(n, url, page, "x", "y") for n, (url, (page, _)) in enumerate(made.items())]
    got = {r.url: r for r in main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for url, (_, expected) in made.items():
        assert got[url].text == "\n".join(expected), url
        assert got[url].n_chars == len(got[url].text)


def test_odd_pages(spark):
    long = "<article>" + "<p>word</p>" * 30_000 + "</article>"
    rows = [(1, None, None), (2, "http://a.example/", ""), (3, "http://a.example/", "<p>Only <b>one</p>"), (4, None, "just text"), (5, "x", "<div>" * 3000 + "deep" + "</div>" * 3000),
            (6, "http://b.example", long), (7, "http://c.example", "<article><p>Same</p></article>"), (7, "http://c.example", "<article><p>Same</p></article>"),
            (8, "http://d.example", "<article><p>cut &am<p clas"), (9, "http://e.example", "<nav>a</nav>"), (None, "http://f.example", "<p title='>'>🙂</p>")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = main_text(table).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert [text[i] for i in (1, 2, 3, 4, 5, 7, 8, 9, None)] == ["", "", "Only one", "just text", "deep", "Same", "cut &am", "", "🙂"]
    assert text[6] == "\n".join(["word"] * 30_000)
    assert {r.page_id: r.n_chars for r in got}[None] == 1
    assert main_text(table.limit(0)).count() == 0


def test_groups_of_trees_merge_alike(spark, monkeypatch):
    monkeypatch.setattr(module, "TREES", 2)
    made = {f"http://a.example/{i}": marked_site(i) if i % 3 else plain_site(i) for i in range(60)}
    rows = [(n, url, page, "", "") for n, (url, (page, _)) in enumerate(made.items())]
    got = {r.url: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for url, (page, text) in made.items():
        if "<article>" in page:
            assert got[url] == "\n".join(text)


def most_pairs(a, b):
    """Largest simple tree matching by trying all ordered choices of children."""
    best = 0
    for n in range(1, min(len(a.children), len(b.children)) + 1):
        for x in combinations(a.children, n):
            for y in combinations(b.children, n):
                if all(p.kind == q.kind for p, q in zip(x, y)):
                    best = max(best, sum(most_pairs(p, q) for p, q in zip(x, y)))
    return best + 1


def test_alignment_finds_the_most_pairs():
    r = random.Random(3)

    def tree(depth):
        return r.choice("abc") + "(" + "".join(tree(depth - 1) for _ in range(r.randrange(4)) if depth) + ")"

    for _ in range(150):
        a, b = parse("page(" + tree(2) + tree(2) + ")"), parse("page(" + tree(2) + tree(2) + ")")
        assert Alignment().match(a, b)[0] == most_pairs(a, b)
        both = merge_all([str(a), str(b)])
        assert both.count("(") == str(a).count("(") + str(b).count("(") - most_pairs(a, b)
        assert len(set(places_in(both, str(a)))) == str(a).count("(")


def test_repeated_elements_share_a_place():
    page = Page("<ul><li>a<li>b</ul><p>c<h2>d</h2><p>e")
    skeleton, places = page.skeleton()
    assert skeleton == "page(ul(li())p()h2())"
    assert [places[i] for i, _, _ in page.blocks] == [2, 2, 3, 4, 3]
