"""Passages that recur across documents, removed from all but the first document that has them.

First every 13-word window is hashed, and for each hash the document with the least id is found. That names, for each later
document, the earlier ones to look into. Then the texts themselves meet: the phrases of an earlier document are compiled
into an Aho-Corasick automaton, and the later documents are streamed through it. A hit is confirmed word by word, so hashes
only decide which texts meet. Documents that share no hash need no automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common import deal, light, parked, text_chunks
from lanewise.llm.words import mix, ngrams, words_of

WINDOW = 13
#: Any 13-word window covers one of the seven-word phrases that start at every seventh word.
PHRASE = 7
#: Later documents that one copy of an automaton serves.
SERVED = 256


def words(text: str | None) -> list[str]:
    """Runs of characters other than space and 0x09-0x0D, the only white space of bytes."""
    line = b" ".join((text or "").encode().split()).decode()
    return line.split(" ") if line else []


def _window_blobs(parts: int):
    """Window hashes of all documents, in parts: for each part, hashes and their documents as packed arrays.

    A window's part follows from its least phrase hash. Neighbouring windows mostly share that, so
    the windows of one passage meet in few parts.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in text_chunks(batch.column("text")):
                held, bounds = words_of(texts)
                grams = ngrams(held, WINDOW)
                owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))[: len(grams)]
                inside = np.arange(len(grams)) + WINDOW <= bounds[1:][owner]
                low = ngrams(held, PHRASE)
                least = low[: len(grams)].copy()
                for k in range(1, WINDOW - PHRASE + 1):
                    np.minimum(least, low[k : k + len(grams)], out=least)
                grams, owner, least = grams[inside], owner[inside], least[inside]
                part = (mix(least) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                grams, owner = grams[order], owner[order]
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                rows = [(p, a, b) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                names = ids[first : first + len(texts)].astype("<i8")
                packed = [(p, _low_bytes(grams[a:b]), *_packed_owners(names, owner[a:b])) for p, a, b in rows]
                columns = list(zip(*packed)) or [(), (), (), ()]
                yield pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "hashes", "docs", "counts"])

    return hashes


def _low_bytes(grams: np.ndarray) -> bytes:
    """Five bytes of each hash; with the part they tell windows apart well enough to nominate pairs."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _packed_owners(names: np.ndarray, owner: np.ndarray) -> tuple[bytes, bytes]:
    held, counts = np.unique(owner, return_counts=True)
    return names[held].tobytes(), counts.astype("<u4").tobytes()


def _first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (doc_id, earlier) where a window of doc_id occurs first in the earlier document."""
    parts: dict[int, list] = {}
    for batch in batches:
        for part, hashes, docs, counts in zip(*(c.to_pylist() for c in batch.columns)):
            wide = np.zeros((len(hashes) // 5, 8), np.uint8)
            wide[:, :5] = np.frombuffer(hashes, np.uint8).reshape(-1, 5)
            parts.setdefault(part, []).append((wide.view("<u8").ravel(), np.repeat(np.frombuffer(docs, "<i8"), np.frombuffer(counts, "<u4"))))
    while parts:
        grams, docs = (np.concatenate(x) for x in zip(*parts.popitem()[1]))
        order = np.argsort(grams)
        grams, docs = grams[order], docs[order]
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        first = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs))))
        later = docs > first
        pairs = np.unique(np.stack([docs[later], first[later]], 1), axis=0)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", "earlier"])


class Phrases:
    """An automaton over the phrases of a document's texts (more than one if rows repeat its id), and their windows."""

    def __init__(self, texts: list[str]):
        self._windows = set()
        self._find = ahocorasick.Automaton()
        for held in map(words, texts):
            self._windows.update(zip(*(held[k:] for k in range(WINDOW))))
            for i in range(0, len(held) - PHRASE + 1, PHRASE):
                self._find.add_word(" " + " ".join(held[i : i + PHRASE]) + " ", True)
        self._find.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Word ranges of ``text`` under windows that the phrases' own text has too."""
        if not self._windows:
            return []
        held = words(text)
        line = " " + " ".join(held) + " "
        ends = np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1)  # of each word's following space
        hits = np.fromiter((end for end, _ in self._find.iter(line)), np.int64)
        spans: list[tuple[int, int]] = []
        checked = 0
        for last in np.searchsorted(ends, hits).tolist():
            for start in range(max(checked, last - WINDOW + 1), min(last - PHRASE + 1, len(held) - WINDOW) + 1):
                if tuple(held[start : start + WINDOW]) in self._windows:
                    if spans and start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], start + WINDOW)
                    else:
                        spans.append((start, start + WINDOW))
            checked = max(checked, last - PHRASE + 2)
        return spans


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams documents through the automaton of the earlier document that comes before them."""
    source, texts, phrases = None, [], None
    for batch in batches:
        rows = []
        for key, row, text in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "text"))):
            if row is None:
                texts = texts + [text] if key == source else [text]
                source, phrases = key, None
            else:
                phrases = phrases or Phrases(texts)
                rows += [(row, a, b) for a, b in phrases.spans(text)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))], ["row", "first", "last"])


def _row_key():
    return F.xxhash64("doc_id", "text")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Word ranges [first, last) under 13-word windows that also start in a document with a smaller id.

    ``row`` is the hash of doc_id and text.
    """
    parts = 4 * deal(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    blobs = rows.mapInArrow(_window_blobs(parts), "part int, hashes binary, docs binary, counts binary")
    pairs = parked(blobs.repartition(parts, "part").mapInArrow(_first_owners, "doc_id long, earlier long").distinct(), "nominated")

    served = pairs.groupBy("earlier").agg(F.ceil(F.count("*") / SERVED).cast("int").alias("copies"))
    served = parked(served, "served")
    key = lambda doc, copy: F.xxhash64(doc, copy)
    sources = rows.withColumnRenamed("doc_id", "earlier").join(light(served), "earlier").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).select(
        key("earlier", "copy").alias("key"), F.lit(None).cast("long").alias("row"), "text")
    given = parked(pairs.join(served, "earlier").select(
        "doc_id", key("earlier", F.pmod(F.xxhash64("doc_id"), "copies").cast("int")).alias("key")), "given")
    targets = rows.join(light(given), "doc_id").select("key", _row_key().alias("row"), "text")
    met = sources.unionByName(targets).repartition("key").sortWithinPartitions("key", F.col("row").asc_nulls_first())
    return met.mapInArrow(_located, "row long, first long, last long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with ``kept_text``, ``n_words`` and ``n_removed`` added.

    ``kept_text`` has the words that stay, joined by one space; where nothing is removed it
    is the text as it was. Null texts have no words. A null id takes no part and keeps its text. Rows that repeat an id
    are one document's texts: each loses what a smaller id has. Added columns replace columns of the same name.
    """
    spans = parked(repeated_spans(documents), "spans").groupBy("row").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    spans = parked(spans, "document-spans")

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, spans in zip(texts, found):
                held = words(text)
                if spans is None or not len(spans):
                    rows.append((text, len(held), 0))
                    continue
                gone = np.zeros(len(held), bool)
                for s in spans:
                    gone[s["first"] : s["last"]] = True
                rows.append((" ".join(w for w, g in zip(held, gone) if not g), len(held), int(gone.sum())))
            yield pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    names = documents.columns
    key, found = (next(n for k in range(len(names) + 1) if (n := f"_{stem}{k}") not in names) for stem in ("row", "spans"))
    rows = documents.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text"))
    # as Spark takes it for random, a later filter on its result doesn't make it run twice
    joined = rows.join(light(spans.toDF(key, found)), key, "left").withColumn(found, cut.asNondeterministic()("text", found))
    return joined.select(*(n for n in names if n not in ("kept_text", "n_words", "n_removed")), f"{found}.*")
