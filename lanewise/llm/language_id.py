"""Language identification by compression: the dictionary that shortens a text most names its language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common import hand_over_fewer
from lanewise.llm.compression import Measure, distinct_words, in_pieces, sample_texts

#: Bytes of a dictionary, and the texts (cut to so many characters) that it is made from.
DICTIONARY, TEXTS, LENGTH = 32768, 64, 1500
UNKNOWN = "und"
#: A text is too close to call below this lead over the second-best language, as a share of its length.
NARROW = 0.01


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A raw-content dictionary for each value of ``lang``, from a bounded sample of its texts."""
    texts = sample_texts(labelled.where("lang is not null").select("doc_id", "lang", "text"), "lang", TEXTS, LENGTH)
    return {k: distinct_words("\n".join(v)).encode()[:DICTIONARY] for k, v in sorted(texts.items())}


def language_of(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A function of a text column that gives struct<lang string, score double>.

    The whole text counts, each distinct word once. ``score`` grows from 0 with the lead over the
    second-best language, up to 1. A null text, a text without a letter, or no known language at all gives
    ``und`` and 0; ties go to the language that sorts first.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        measures = {k: Measure(v) for k, v in dictionaries.items()}
        for texts in batches:
            rows = []
            for text in texts:
                if not text or not measures or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0))
                    continue
                pieces = in_pieces(distinct_words(text))
                lengths = sorted((m(pieces), k) for k, m in measures.items())
                second = lengths[1][0] if len(lengths) > 1 else sum(map(len, pieces))
                rows.append((lengths[0][1], min(1.0, max(0.0, 1 - lengths[0][0] / max(1, second)))))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return predict


def identify(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row; all other columns are ignored."""
    found = documents.select("doc_id", language_of(dictionaries)("text").alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose language is clear; columns stay as they are.

    Texts that are null, have no letter, or fit two languages equally well are rejected. Without a labelled text no
    language can be told, and all documents stay.
    """
    hand_over_fewer(documents.sparkSession)
    dictionaries = language_dictionaries(labelled)
    if not dictionaries:
        return documents
    predict = language_of(dictionaries)
    columns = documents.columns
    mark = "_language"
    while mark in columns:
        mark += "_"
    return (documents.withColumn(mark, predict("text"))
            .where((F.col(mark)["lang"] != UNKNOWN) & (F.col(mark)["score"] >= NARROW)).select(*columns))
