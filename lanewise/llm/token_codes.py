"""Token ids in files of directly addressable codes.

An id is cut into bytes, lowest first. Level 0 holds the first byte of every id, level 1 the second byte of
those ids that have one, and so on; a bitmap beside each level marks the ids that go on, and a rank directory counts the
marks before every 512th. So any token is found from its place with one look-up a level.

A row of the Parquet files is a segment of consecutive documents, in ascending doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.common import deal, text_slices
from lanewise.llm.tokens import Encoder, default_file

LEVELS = 4
BLOCK = 512
END = 0

SEGMENT = pa.schema([("part", pa.int64()), ("segment", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(pa.binary())), ("marks", pa.list_(pa.binary())),
                     ("ranks", pa.list_(pa.binary()))])


class Codes:
    """A sequence of ids below 2**32 as levels, continuation bitmaps and rank directories."""

    def __init__(self, levels: list[bytes], marks: list[bytes], ranks: list[bytes]):
        self.levels, self.marks, self.ranks = levels, marks, ranks
        self._levels = [np.frombuffer(x, np.uint8) for x in levels]
        self._marks = [np.frombuffer(x, np.uint8) for x in marks]
        self._ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> "Codes":
        levels, marks, ranks = [], [], []
        while len(levels) < LEVELS:
            levels.append((ids & 255).astype(np.uint8).tobytes())
            more = ids > 255
            if not more.any():
                break
            marks.append(np.packbits(more, bitorder="little").tobytes())
            counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64)
            ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            ids = ids[more] >> 8
        return cls(levels, marks, ranks)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places, without decoding others."""
        places = np.asarray(places)
        ids = self._levels[0][places].astype(np.uint32)
        rows = np.arange(len(places))
        for k, (marks, ranks) in enumerate(zip(self._marks, self._ranks)):
            on = (marks[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            rows, places = rows[on], places[on]
            if not len(places):
                break
            places = ranks[places // BLOCK].astype(np.int64) + self._marked_since_block(marks, places)
            ids[rows] |= self._levels[k + 1][places].astype(np.uint32) << np.uint32(8 * (k + 1))
        return ids

    def between(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last``, without decoding others. Neighbours are neighbours in every level."""
        ids = self._levels[0][first:last].astype(np.uint32)
        rows = np.arange(len(ids))
        for k, (marks, ranks) in enumerate(zip(self._marks, self._ranks)):
            if first >= last:
                break
            block = first // BLOCK * BLOCK
            bits = np.unpackbits(marks[block >> 3 : (last + 7) >> 3], count=last - block, bitorder="little")
            rows = rows[bits[first - block :] == 1]
            first = int(ranks[block // BLOCK]) + int(np.count_nonzero(bits[: first - block]))
            last = first + len(rows)
            ids[rows] |= self._levels[k + 1][first:last].astype(np.uint32) << np.uint32(8 * (k + 1))
        return ids

    @staticmethod
    def _marked_since_block(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Marks between the start of a place's block and the place."""
        blocks, which = np.unique(places // BLOCK, return_inverse=True)
        width = BLOCK // 8
        held = np.zeros((len(blocks), width), np.uint8)
        spots = blocks[:, None] * width + np.arange(width)
        inside = spots < len(marks)
        held[inside] = marks[spots[inside]]
        before = np.cumsum(np.unpackbits(held, axis=1, bitorder="little"), axis=1, dtype=np.int64)
        return before[which, places % BLOCK] - 1


def write_codes(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every text, each closed by id 0, to a new folder of code files.

    A null text is empty. Null ids come first; repeated ids keep all their rows. Other columns are ignored.
    """
    tokenizer = tokenizer or default_file()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = Encoder.of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                ids, bounds = encode(rows.column("text"), END)
                codes = Codes.of(ids)
                yield pa.RecordBatch.from_pylist([dict(
                    part=part, segment=number, tokens=len(ids), doc_ids=rows.column("doc_id").to_pylist(), lengths=np.diff(bounds).tolist(),
                    levels=codes.levels, marks=codes.marks, ranks=codes.ranks)], SEGMENT)
                number += 1

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = rows.repartitionByRange(deal(documents.sparkSession), "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    dealt.mapInArrow(segments, "part long, segment long, tokens long, doc_ids array<long>, lengths array<long>, "
                     "levels array<binary>, marks array<binary>, ranks array<binary>").write.option("compression", "lz4").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids (little-endian, four bytes each) for each document in code files."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    own = Window.partitionBy("part").orderBy("segment")
    starts = stored.select("part", "segment", (F.sum("tokens").over(own) - F.col("tokens")).alias("inside")).join(before, "part").select(
        "part", "segment", (F.col("before") + F.col("inside")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                codes = Codes(row["levels"], row["marks"], row["ranks"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                ids = codes.between(0, row["tokens"]).astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.record_batch([pa.array([row["part"]] * len(ends), pa.int64()), pa.array([row["segment"]] * len(ends), pa.int64()),
                                       pa.array(row["doc_ids"], pa.int64()), pa.array(begins, pa.int64()), pa.array(row["lengths"], pa.int64()),
                                       pa.array(sums, pa.int64())], ["part", "segment", "doc_id", "begin", "n_tokens", "ids_crc32"])

    read = stored.select("part", "segment", "tokens", "doc_ids", "lengths", "levels", "marks", "ranks").mapInArrow(
        decode, "part long, segment long, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
