"""Documents packed into training sequences of several context sizes, without padding.

Documents are routed to tiers by length. Windows of the longest tier are opened first and their gaps filled from
shorter tiers; when no whole document fits, one is cut. What is left over at the end becomes sequences of
smaller powers of two. Sequences of each size are dealt evenly over training steps.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lanewise.llm.common import hand_over_fewer, text_slices
from lanewise.llm.tokens import Encoder, default_file

TIERS = (2048, 1024, 512, 256)
END = 1
#: Tokens of a training step.
STEP = 1 << 17

Piece = tuple[int, int, int]


def pack(lengths: list[int]) -> list[list[Piece]]:
    """Sequences of pieces (document, start, length); each sequence's length is a power of two, TIERS[0] at most."""
    longest = TIERS[0]
    sequences: list[list[Piece]] = []
    tiers: dict[int, deque[Piece]] = {t: deque() for t in TIERS}

    def route(doc: int, start: int, length: int) -> None:
        if length:
            tiers[min(t for t in TIERS if t >= length)].append((doc, start, length))

    for doc, n in enumerate(lengths):
        sequences += [[(doc, s, longest)] for s in range(0, n - longest + 1, longest)]
        route(doc, n - n % longest, n % longest)
    for tier in TIERS:
        while tiers[tier]:
            window, gap = [tiers[tier].popleft()], tier
            gap -= window[0][2]
            while gap:
                whole = next((t for t in TIERS if t <= gap and tiers[t]), None)
                source = whole or next((t for t in reversed(TIERS) if tiers[t]), None)
                if source is None:
                    break
                doc, start, length = tiers[source].popleft()
                window.append((doc, start, min(length, gap)))
                route(doc, start + gap, max(0, length - gap))
                gap -= window[-1][2]
            sequences += [window] if not gap else _halves(window, tier - gap)
    return sequences


def _halves(window: list[Piece], filled: int) -> Iterator[list[Piece]]:
    """Cut a part-filled window into sequences whose lengths are the powers of two in its length."""
    rest = deque(window)
    for power in (1 << k for k in reversed(range(filled.bit_length())) if filled >> k & 1):
        out, gap = [], power
        while gap:
            doc, start, length = rest.popleft()
            out.append((doc, start, min(length, gap)))
            if length > gap:
                rest.appendleft((doc, start + gap, length - gap))
            gap -= out[-1][2]
        yield out


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each piece of a document: its place in the document and in its sequence.

    ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``,
    ``sequence_length`` and ``step``, the training step within ``part`` of the input. Every text ends with id 1, so a null or empty text is one token.
    Rows with null or repeated ids are packed like others; other columns are ignored.
    """
    tokenizer = tokenizer or default_file()
    hand_over_fewer(documents.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = Encoder.of(tokenizer), TaskContext.get().partitionId()
        number = step = 0
        for batch in batches:
            for rows in text_slices(batch):
                names = rows.column("doc_id").to_pylist()
                ids, bounds = encode(rows.column("text"), END)
                data, first = memoryview(ids.astype("<u4").tobytes()), bounds.tolist()
                sequences = pack([b - a for a, b in zip(first, first[1:])])
                steps = max(1, round(len(ids) / STEP))
                out = []
                for k, sequence in enumerate(sorted(sequences, key=lambda s: -sum(p[2] for p in s))):
                    size, offset = sum(p[2] for p in sequence), 0
                    for doc, start, length in sequence:
                        at = first[doc] + start
                        out.append((names[doc], start, length, zlib.crc32(data[4 * at : 4 * (at + length)]), first[doc + 1] - first[doc],
                                    (part << 36) + number, offset, size, part, step + k % steps))
                        offset += length
                    number += 1
                step += steps
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], NAMES)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pieces, ", ".join(f"{n} long" for n in NAMES))


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "part", "step"]
