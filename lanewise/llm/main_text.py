"""Main text of web pages by wrapper induction.

The element trees of all pages of a host are aligned by simple tree matching and merged into one tree, the host's
wrapper. Elements whose text stays the same from page to page belong to the template. Of those whose text varies,
the ones in the part of the page that holds the article are content, and menus, adverts and the like are not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common import hand_over_fewer, text_slices
from lanewise.llm.page_tree import Page, merge_all, parse, places_in
from lanewise.session import parked

#: Elements that never hold article text.
FURNITURE = set("nav footer aside form head button select dialog noscript template svg iframe object textarea menu".split())
#: Words of a class, id or role that say the same.
FURNITURE_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo promotion recommended related reply respond search share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget""".split())
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A text is part of the template if so large a share of the pages with its element have it, and there are so many of them.
CONSTANT, PAGES = 0.9, 5
#: Texts of an element are told apart by so many buckets.
BUCKETS = 256
#: Trees that are merged in one group, and elements with decisions that may be broadcast.
TREES, BROADCAST_PLACES = 256, 16_000_000
#: Numbers a task gathers before it hands them on.
HELD = 100_000


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def _shape(skeleton: str) -> int:
    return int.from_bytes(blake2b(skeleton.encode(), digest_size=8).digest(), signed=True)


def _evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host, shape of page, place and bucket of texts: pages, characters, characters in links."""
    names = ["host", "shape", "place", "bucket", "pages", "chars", "links", "skeleton"]
    shapes: dict[str, int] = {}
    held: dict[tuple, list] = {}

    def out() -> pa.RecordBatch:
        columns = list(zip(*[(*key, *values) for key, values in held.items()]))
        held.clear()
        shapes.clear()
        types = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for part in text_slices(batch):
            for host, html in zip(part.column("host").to_pylist(), part.column("text").to_pylist()):
                page = Page(html)
                skeleton, places = page.skeleton()
                if (shape := shapes.get(skeleton)) is None:
                    shape = shapes[skeleton] = _shape(skeleton)
                texts: dict[int, list] = {}
                for element, text, links in page.blocks:
                    found = texts.setdefault(places[element], [0, 0, 0])
                    found[0] = crc32(text.encode(), found[0])
                    found[1] += len(text)
                    found[2] += links
                held.setdefault((host, shape, -1, 0), [0, 0, 0, skeleton])[0] += 1
                for place, (mark, chars, links) in texts.items():
                    sums = held.setdefault((host, shape, place, mark % BUCKETS), [0, 0, 0, None])
                    sums[0] += 1
                    sums[1] += chars
                    sums[2] += links
            if len(held) > HELD:
                yield out()
    if held:
        yield out()


def _wrappers(skeletons: DataFrame) -> DataFrame:
    """(host, skeleton) with one tree for each host, merged in groups of bounded size."""
    merge = lambda rows: pd.DataFrame({"host": rows["host"][:1], "skeleton": [merge_all(list(rows["skeleton"]))]})
    while (most := skeletons.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        group = F.pmod(F.xxhash64("skeleton"), F.lit(-(-most // TREES)))
        skeletons = parked(skeletons.groupBy("host", group.alias("part")).applyInPandas(merge, "host string, skeleton string")
                           .distinct(), "wrappers")
    return skeletons


def content_places(wrapper: str, facts: dict[int, tuple[int, int, int, int]]) -> list[bool]:
    """Whether each place of a wrapper holds content.

    ``facts`` has for places with text: pages, pages with the commonest text, characters, characters in links.
    """
    labels, parents = [], []
    rest = [(parse(wrapper), -1)]
    while rest:
        tree, parent = rest.pop()
        labels.append(tree.label.split("."))
        parents.append(parent)
        rest += [(child, tree.place) for child in reversed(tree.children)]
    n = len(labels)

    def gathered(own: list[int]) -> list[int]:
        total = list(own)
        for i in range(n - 1, 0, -1):
            total[parents[i]] += total[i]
        return total

    chars = gathered([facts.get(i, (0, 0, 0, 0))[2] for i in range(n)])
    articles = gathered([int(label[0] in ARTICLES) for label in labels])
    left_out, in_article, in_header = [False] * n, [False] * n, [False] * n
    for i, (tag, *words) in enumerate(labels):
        if i:
            left_out[i], in_article[i], in_header[i] = (x[parents[i]] for x in (left_out, in_article, in_header))
        in_article[i] |= tag in ARTICLES
        # a word such as "sidebar" may also name the part beside it, which then has all articles or most of the text
        named = articles[i] < articles[0] if articles[0] else 2 * chars[i] <= chars[0]
        in_header[i] |= tag == "header" or "header" in words and named
        left_out[i] |= tag in FURNITURE or named and not FURNITURE_WORDS.isdisjoint(words)
    candidates = {i for i, (_, _, length, links) in facts.items() if not left_out[i] and (labels[i][0] == "p" or 2 * links < length)
                  and (not in_header[i] or in_article[i] and labels[i][0] in HEADINGS)}
    varying = {i for i in candidates if facts[i][0] < PAGES or facts[i][1] < CONSTANT * facts[i][0]} or candidates
    weight = gathered([facts[i][2] if i in varying else 0 for i in range(n)])
    # the article elements, or else the smallest element with most of the varying text
    tops = {i for i in range(n) if labels[i][0] == "article" and weight[i]} or {i for i in range(n) if labels[i][0] == "main" and weight[i]}
    if not tops:
        top = 0
        while below := [i for i in range(n) if parents[i] == top and 4 * weight[i] > 3 * weight[0]]:
            top = below[0]
        tops = {top}
    inside = [False] * n
    for i in range(n):
        inside[i] = i in tops or i > 0 and inside[parents[i]]
    return [i in varying and (inside[i] or labels[i][0] == "h1") for i in range(n)]


def page_plans(pages: DataFrame) -> DataFrame:
    """(host, shape, keep): for every shape of page of a host one character a place, 1 where it holds content."""
    evidence = parked(pages.select("host", "text").mapInArrow(
        _evidence, "host string, shape long, place int, bucket int, pages long, chars long, links long, skeleton string")
        .groupBy("host", "shape", "place", "bucket")
        .agg(*[F.sum(c).alias(c) for c in ("pages", "chars", "links")], F.max("skeleton").alias("skeleton")), "page-shapes")
    shapes = evidence.where("place = -1").select("host", "shape", "skeleton")
    wrappers = _wrappers(shapes.select("host", "skeleton"))
    align = F.pandas_udf(lambda wrapper, skeleton: pd.Series([places_in(w, s) for w, s in zip(wrapper, skeleton)]), "array<int>")
    aligned = parked(shapes.join(wrappers.withColumnRenamed("skeleton", "wrapper"), "host")
                     .select("host", "shape", align("wrapper", "skeleton").alias("places")), "aligned-shapes")
    facts = (evidence.where("place >= 0").join(aligned, ["host", "shape"])
             .groupBy("host", F.col("places")[F.col("place")].alias("place"), "bucket")
             .agg(*[F.sum(c).alias(c) for c in ("pages", "chars", "links")])
             .groupBy("host", "place").agg(F.sum("pages"), F.max("pages"), F.sum("chars"), F.sum("links")).toDF("host", "place", "pages", "top", "chars", "links")
             .groupBy("host").agg(F.collect_list(F.struct("place", "pages", "top", "chars", "links")).alias("facts")))

    def choose(wrapper: pd.Series, facts: pd.Series) -> pd.Series:
        return pd.Series(["".join("01"[x] for x in content_places(w, {f["place"]: (f["pages"], f["top"], f["chars"], f["links"]) for f in rows}))
                          for w, rows in zip(wrapper, facts)])

    content = wrappers.join(facts, "host").select("host", F.pandas_udf(choose, "string")("skeleton", "facts").alias("content"))
    keep = F.array_join(F.transform("places", lambda p: F.substr("content", p + 1, F.lit(1))), "")
    return parked(aligned.join(content, "host").select("host", "shape", keep.alias("keep")), "page-plans")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shapes: dict[str, int] = {}
    for batch in batches:
        for part in text_slices(batch):
            found = []
            for html in part.column("text").to_pylist():
                page = Page(html)
                skeleton, places = page.skeleton()
                if skeleton not in shapes:
                    if len(shapes) > HELD // 10:
                        shapes.clear()
                    shapes[skeleton] = _shape(skeleton)
                found.append((shapes[skeleton], [places[i] for i, _, _ in page.blocks], [text for _, text, _ in page.blocks]))
            shape, places, texts = zip(*found)
            yield pa.record_batch([*(part.column(c) for c in ("page_id", "url", "host")), pa.array(shape, pa.int64()),
                                   pa.array(places, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string()))],
                                  ["page_id", "url", "host", "shape", "places", "texts"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (page_id, url, html).

    ``text`` has the article's blocks in page order, one a line. Pages without html or without an article give an empty
    text. Pages without a url are aligned with each other, as if they had one host. Repeated rows come back as often
    as they were given, though a host of fewer than 5 pages has no template. Other columns are ignored, and an empty
    table gives no rows.
    """
    hand_over_fewer(pages.sparkSession)
    rows = pages.select("page_id", "url", _host(F.col("url")).alias("host"), F.col("html").alias("text"))
    plans = page_plans(rows)
    size = plans.agg(F.sum(F.length("keep") + 100)).first()[0] or 0
    plans = F.broadcast(plans) if size <= BROADCAST_PLACES else plans.hint("merge")
    found = rows.mapInArrow(_blocks, "page_id long, url string, host string, shape long, places array<int>, texts array<string>")
    chosen = F.filter("texts", lambda _, i: F.substr("keep", F.col("places")[i] + 1, F.lit(1)) == "1")
    text = F.coalesce(F.array_join(chosen, "\n"), F.lit(""))
    return found.join(plans, ["host", "shape"], "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
