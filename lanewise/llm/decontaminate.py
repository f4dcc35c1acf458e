"""Benchmark passages in documents, found by template so that changed numbers and names don't hide them.

Numbers, units and names become typed placeholders. Windows of the templates are joined by hash, and
the values in the slots of a match must fit together: where the benchmark repeats a value, so must the document.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common import light, parked
from lanewise.llm.quality import word_list

WINDOW = 8
#: Words of a window that must not be placeholders, and how many words it may grow to for that.
PLAIN, REACH = 5, 32
#: Share of a benchmark text's windows that a document must hold.
SHARE = 0.5
UNITS = ("%", "cm", "mm", "km", "m", "kg", "g", "mg", "lb", "l", "ml", "s", "ms", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "months", "years", "miles", "feet", "inches", "dollars", "euros", "cents", "meters", "metres", "litres", "liters", "grams")
_NUMBER, _UNIT, _NAME = "\x01number\x02", "\x01unit\x02", "\x01name\x02"


def template(text: Column) -> Column:
    """The text in lower case with numbers, units and names replaced; words keep their places.

    A name is a capitalised word after a lower-case word or a comma.
    """
    gap = r"(?<![^ \t\n\x0B\f\r])"
    named = F.regexp_replace(text, r"(?<=[\p{Ll},] )\p{Lu}\p{Ll}+", _NAME)
    numbered = F.regexp_replace(named, gap + r"[-+$€£(]?[0-9][0-9.,:/]*(?=[^0-9]|$)", _NUMBER)
    measured = F.regexp_replace(numbered, f"(?<={_NUMBER} )(?:{'|'.join(sorted(UNITS, key=len, reverse=True))})" + r"(?![\p{L}])", _UNIT)
    return F.lower(measured)


def _with_windows(texts: DataFrame, loose: bool = True) -> DataFrame:
    """Adds ``words`` (of the template), ``even`` and ``loose``, windows as (at, upto, window) with ``window`` a hash.

    ``even`` has a window of eight words for each place; a shorter text is one window. Where such a window has too few
    plain words, ``loose`` has two more: one that goes on until it has enough of them, null if they are too far away or the
    text ends, and one of the eight words with their values. It can be left out.
    """
    n, slots = F.size("words"), F.col("slots")
    worded = texts.withColumn("words", word_list(template(F.col("text"))))
    even = F.transform("words", lambda w, i: _window(i, i + WINDOW, F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)])))
    count = F.when(n == 0, 0).otherwise(F.greatest(F.lit(1), n - (WINDOW - 1)))
    worded = worded.withColumn("even", F.slice(even, 1, count))
    if not loose:
        return worded
    marked = worded.withColumn("slots", F.array_compact(F.transform("words", lambda w, i: F.when(w.contains("\x01"), i))))
    # a window is short of plain words if it covers a placeholder and the one that is WINDOW - PLAIN further on
    short = F.zip_with(slots, F.slice(slots, WINDOW - PLAIN + 1, F.size(slots)), lambda p, q: F.when(
        (q - p < WINDOW) & (n >= WINDOW), F.sequence(F.greatest(q - (WINDOW - 1), F.lit(0)), F.least(p, n - WINDOW))))
    placed = marked.withColumn("short", F.array_distinct(F.flatten(F.array_compact(short)))).withColumn(
        "values", F.when(F.size("short") > 0, word_list(F.lower("text"))))
    ends = F.transform("short", lambda i: F.struct(i.alias("at"), F.get(F.filter(
        F.sequence(i, F.least(i + REACH, n) - 1), lambda k: ~F.get("words", k).contains("\x01")), F.lit(PLAIN - 1)).alias("last")))
    return placed.withColumn("loose", F.transform(ends, lambda e: F.struct(
        F.when(e["last"].isNotNull(), _window(e["at"], e["last"] + 1, F.xxhash64(F.slice("words", e["at"] + 1, e["last"] - e["at"] + 1)))).alias("longer"),
        _window(e["at"], e["at"] + WINDOW, F.xxhash64(F.slice("values", e["at"] + 1, WINDOW))).alias("exact"))))


def _window(at: Column, upto: Column, key: Column) -> Column:
    return F.struct(at.alias("at"), upto.alias("upto"), key.alias("window"))


def _whole(length: int) -> Column:
    """Windows of ``length`` words with their values, in which a benchmark text of that length is found as it is."""
    words = word_list(F.lower("text"))
    found = F.transform(F.array(words), lambda held: F.slice(F.transform(held, lambda w, i: _window(
        i, i + length, F.xxhash64(F.lit("whole"), w, *[F.get(held, i + k) for k in range(1, length)]))), 1, F.greatest(F.lit(0), F.size(held) - (length - 1))))
    return F.element_at(found, 1)


def _row_key(frame: DataFrame) -> Column:
    """Tells rows of documents apart even if their ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark text: ``doc_id``, ``item_id``, ``share`` of its windows, ``changed``.

    ``changed`` tells that slot values differ. Texts are compared by windows of eight template
    words, or more where many of them are placeholders; at least half of an item's windows must occur at one place, where
    words may be added or missing between them. Items of five to seven words are found anywhere with the same values, and
    shorter ones only where they are the whole text. Null and empty texts match nothing; repeated rows and repeated items
    give one row for each pair of ids. Other columns are ignored.
    """
    return leaks_by_row(documents, benchmark).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min("changed").alias("changed"))


def leaks_by_row(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = parked(_with_windows(benchmark.where("text is not null").select("item_id", "text").distinct())
                   .withColumn("item", F.xxhash64("item_id", "text")).withColumn("item_words", word_list(F.col("text"))), "items")
    chosen = F.concat(F.filter("even", lambda w: ~F.array_contains("short", w["at"])),
                      F.transform("loose", lambda w: F.coalesce(w["longer"], w["exact"])))
    counts = F.size("words").alias("n_words"), F.size("even").alias("n_windows")
    keys = items.select("item", *counts, F.inline(chosen))
    lengths = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n").between(PLAIN, WINDOW - 1)).distinct().collect()]
    for length in lengths:
        keys = keys.union(items.where(F.size("words") == length).select("item", *counts, F.inline(_whole(length))))
    keys = parked(keys.withColumnRenamed("at", "item_at"), "item-windows")

    rows = documents.where("text is not null").select("doc_id", "text")
    every = [F.col("even"), *map(_whole, lengths)]
    rich = not items.where(F.size("short") > 0).isEmpty()  # else no document's loose window can meet an item's
    if rich:
        every += [F.filter(F.transform("loose", lambda w: w["longer"]), lambda w: w.isNotNull()), F.transform("loose", lambda w: w["exact"])]
    every = F.concat(*every)
    spread = _with_windows(rows.withColumn("row", _row_key(rows)), rich).select("doc_id", "row", F.inline(every)).drop("upto")
    found = (spread.join(light(keys), "window").groupBy("doc_id", "row", "item", "n_words", "n_windows", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set(F.struct("item_at", "upto")).alias("held")))
    # Added or missing words change the shift. Places are as long as the item and overlap by half, so two copies are two places.
    place = lambda ahead: F.floor((F.col("shift") + ahead) / F.col("n_words"))
    places = F.array(F.struct(F.lit(0).alias("half"), place(F.lit(0)).alias("place")),
                     F.struct(F.lit(1).alias("half"), place(F.floor(F.col("n_words") / 2)).alias("place")))
    likely = parked(found.withColumn("at", F.explode(places)).groupBy("doc_id", "row", "item", "n_windows", "at")
                    .agg(F.sort_array(F.collect_list(F.struct(F.size("held").alias("n"), "shift", "held")), asc=False).alias("parts"))
                    .withColumn("n", F.size(F.array_distinct(F.flatten(F.transform("parts", lambda p: p["held"]["item_at"])))))
                    .where(F.col("n") >= SHARE * F.col("n_windows")), "likely-leaks")

    texts = rows.withColumn("row", _row_key(rows)).join(light(likely.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"])
    pairs = (likely.join(texts.select("row", word_list(F.col("text")).alias("doc_words")), "row")
             .join(items.select("item", "item_id", "item_words", "slots"), "item"))
    bare = lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    # a slot's value is read where the longest part with a window over the slot has it
    over = lambda k: F.get(F.filter("parts", lambda p: F.exists(p["held"], lambda h: (h["item_at"] <= k) & (k < h["upto"]))), F.lit(0))["shift"]
    slots = F.transform(F.filter(F.transform("slots", lambda k: F.struct(k.alias("k"), over(k).alias("shift"))), lambda s: s["shift"].isNotNull()),
                        lambda s: F.struct(bare(F.get("item_words", s["k"])).alias("item"), bare(F.get("doc_words", s["k"] + s["shift"])).alias("doc")))
    judged = pairs.withColumn("values", F.array_distinct(slots))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda s: s["item"])))
    return judged.where(consistent).select("doc_id", "row", "item_id", (F.col("n") / F.col("n_windows")).alias("share"),
                                           F.exists("values", lambda s: s["item"] != s["doc"]).alias("changed"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text; columns stay as they are, and null texts stay."""
    leaked = parked(leaks_by_row(documents, benchmark).select("row").distinct(), "leaked")
    mark = "_row"
    while mark in documents.columns:
        mark += "_"
    return documents.withColumn(mark, _row_key(documents)).join(
        light(leaked).withColumnRenamed("row", mark), mark, "left_anti").drop(mark)
