"""Zstandard with raw-content dictionaries, as a measure of how familiar a text looks."""

from __future__ import annotations

from collections.abc import Iterable

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Short matches must count, as texts are compared by word parts.
LOOK = dict(strategy=zstandard.STRATEGY_GREEDY, min_match=3, window_log=17, hash_log=15, chain_log=16,
            search_log=5, target_length=16, write_checksum=0, write_content_size=0)
PIECE = 2048


def distinct_words(text: str | None) -> str:
    """The text's words in lower case, each once, in order of appearance."""
    return " ".join(dict.fromkeys((text or "").lower().split()))


class Measure:
    """Compressed length of texts under one dictionary."""

    def __init__(self, dictionary: bytes, **changes: int):
        settings = zstandard.ZstdCompressionParameters(**LOOK | changes)
        if len(dictionary) >= 8:
            held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self._compress = zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress
        else:
            self._compress = zstandard.ZstdCompressor(compression_params=settings).compress

    def __call__(self, pieces: Iterable[bytes]) -> int:
        return sum(len(self._compress(p)) for p in pieces)


def in_pieces(text: str, size: int = PIECE) -> list[bytes]:
    data = text.encode()
    return [data[i : i + size] for i in range(0, len(data), size)]


def sample_texts(rows: DataFrame, label: str, each: int, length: int) -> dict:
    """Up to ``each`` texts for each value of ``label``, cut to ``length`` characters.

    They are picked by a hash of doc_id, so the choice doesn't depend on partitions; only
    ids are sorted, and what reaches the driver is bounded by the number of labels.
    """
    order = Window.partitionBy(label).orderBy("pick", "doc_id")
    picked = (rows.where("text is not null").select("doc_id", label, F.xxhash64("doc_id").alias("pick"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= each).select("doc_id").distinct())
    out: dict = {}
    for row in (rows.join(F.broadcast(picked), "doc_id", "left_semi").where("text is not null")
                .select("doc_id", label, F.substring("text", 1, length).alias("text")).distinct()
                .orderBy(label, F.xxhash64("doc_id"), "text").toLocalIterator()):
        out.setdefault(row[label], []).append(row["text"])
    return out


def fold(parts: int, held: int, key: str = "doc_id") -> Column:
    """Whether a row is held out of learning: crc32 of the id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == held, F.lit(True))
