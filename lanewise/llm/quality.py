"""Quality rules that clean documents line by line before judging them.

Each line is tested on its own. Failing lines are removed, and a document that loses too much
of its text with them is rejected. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and 0x09-0x0D separate words.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "click here", "cookie policy", "enable javascript", "licensed under", "privacy policy",
               "sign up for", "subscribe to", "terms of service", "terms of use")
#: A line fails beyond one symbol in so many words, or this share of shouted words.
WORDS_A_SYMBOL, SHOUTED = 5, 0.5
#: A line without punctuation at its end is a link or a menu if it has at most so many words and characters, or more than this share of capitalised words.
LINK_WORDS, LINK_LENGTH, CAPITALISED = 3, 30, 0.6
#: Share of its words that a document may lose.
MOST_LOST = 0.4
WINDOW = 5


def word_list(text: Column) -> Column:
    """The words of a text; none if it is null."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(bare, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACES}]+"))


def deleted(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose rather than navigation, notices, symbols or shouting."""
    count = F.length(F.regexp_replace(F.btrim(line, F.lit(SPACES)), f"[^{SPACES}]+", "")) + 1
    symbols = F.length(line) - F.length(deleted(line, SYMBOLS))
    shouts = F.length(line) - F.length(deleted(line, "!"))
    notice = F.lower(line).rlike("|".join(BOILERPLATE))
    open_end = ~F.right(F.btrim(line, F.lit(SPACES)), F.lit(1)).rlike(r"\p{P}")
    link = (count <= LINK_WORDS) & (F.length(line) <= LINK_LENGTH)
    menu = F.regexp_count(line, F.lit(rf"(?<![^{SPACES}])\p{{Lu}}")) > count * CAPITALISED
    return (symbols * WORDS_A_SYMBOL <= count) & (shouts <= count * SHOUTED) & ~notice & ~(open_end & (link | menu))


def repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more in the list."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    windows = F.slice(hashes, 1, F.greatest(F.lit(0), F.size(words) - (WINDOW - 1)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.element_at(F.transform(F.array(placed), lambda s: _spread(F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))), 1)

    one = F.transform(F.array(windows), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.element_at(one, 1)


def _spread(starts: Column) -> Column:
    """Words under windows that start at these sorted places."""
    widths = F.transform(F.array(starts), lambda s: F.aggregate(
        F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, x: a + x))
    return F.element_at(widths, 1)


def clean_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, counts of the text, the cleaned text and the verdict for each row.

    ``clean_text`` has the lines that pass; ``n_kept_words`` are in them. ``kept`` is false if the
    text has fewer than ten words, if over a fifth of its words repeat in windows, or if over MOST_LOST of its words
    were in failing lines. Null and empty texts count 0 everywhere and aren't kept. Other columns are ignored.
    """
    split = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", word_list(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"))
    passed = split.withColumn("passed", F.filter("lines", line_passes))
    counted = passed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(deleted(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(deleted(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.when(F.size("passed") == F.size("lines"), F.size("words")).otherwise(
            F.size(word_list(F.array_join("passed", "\n")))).cast("long").alias("n_kept_words"),
        F.array_join("passed", "\n").alias("clean_text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    lost = F.col("n_words") - F.col("n_kept_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (lost <= MOST_LOST * F.col("n_words")))
