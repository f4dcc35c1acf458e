"""Token ids of whole texts with a byte-level BPE file of the tokenizers library, each distinct piece encoded once.

The tokenizer never joins characters across white space that follows none, nor a letter or digit with a punctuation
mark after it. A text can be cut there and encoded piece by piece: words with the space before them, and what punctuation
follows them. Pieces repeat, and a worker remembers their ids.
"""

from __future__ import annotations

import os
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FILE = "byte_bpe_50k.json"
#: Pieces whose ids a worker remembers.
REMEMBERED = 200_000
#: Pieces that are handed to the tokenizer as one text.
TOGETHER = 64
#: Pieces that stay apart when they are joined: one white space and then none.
_JOINABLE = r"^[\t-\r ][^\x00-\x20\x{85}\p{Z}]+$"

#: Kinds of bytes.
WHITE, SOLID, ALNUM, MARK, WIDE = 1, 2, 4, 8, 16
_KINDS = bytes(WIDE if b > 127 else WHITE if chr(b) in "\t\n\v\f\r " else 0 if b < 32 or b == 127 else SOLID | (ALNUM if chr(b).isalnum() else MARK)
               for b in range(256))
#: First bytes of two-byte characters that are letters, all but the signs of multiplication and division: Latin and Cyrillic.
_LETTERS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: White space beyond ASCII, by its last three bytes at most.
_WIDE_WHITE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def default_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def split_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """(pieces, edges): text i, cut where the tokenizer cuts anyway, is pieces[edges[i]:edges[i + 1]]."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    if ends[0] == ends[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    data = data.slice(int(ends[0]), int(ends[-1] - ends[0]))
    ends = ends - ends[0]
    text = np.frombuffer(data, np.uint8)
    kinds = np.frombuffer(text.tobytes().translate(_KINDS), np.uint8)
    before, after = kinds[:-1], kinds[1:]
    cut = np.zeros(len(text) + 1, bool)
    # SOLID before WHITE, or ALNUM before MARK: the bits are neighbours
    cut[1:-1] = (before & (after << 1) & SOLID) | ((before << 1) & after & MARK)
    wide = np.flatnonzero((before == WIDE) & (after & (WHITE | MARK) != 0)) + 1
    last, second, third = (text[wide - k].astype(np.int64) for k in (1, 2, 3))
    two = second >= 0xC0
    letter = two & _LETTERS[second] & ~((second == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    code = second << 8 | last | np.where(two, 0, third << 16)
    cut[wide[np.where(kinds[wide] == WHITE, ~np.isin(code, _WIDE_WHITE), letter)]] = True
    cut[ends] = True
    places = np.flatnonzero(cut).astype(np.int32)
    return pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data), np.searchsorted(places, ends)


class Encoder:
    """Ids of many texts at once; equal to encoding each whole text without special tokens."""

    _loaded: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._widths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._widths[i] = len(token)  # a character of the vocabulary stands for a byte
        self._places: dict[str, int] = {}
        self._ids = np.empty(1 << 20, np.uint16 if len(self._widths) <= 1 << 16 else np.uint32)
        self._bounds = np.zeros(1 << 18, np.int64)

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """One encoder for each file and Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, start = len(self._places), self._bounds[len(self._places)]
        while first + len(pieces) >= len(self._bounds):
            self._bounds = np.concatenate([self._bounds, np.zeros_like(self._bounds)])
        while start + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[start : start + len(ids)] = ids
        self._bounds[first + 1 : first + 1 + len(pieces)] = start + np.cumsum(lengths)
        self._places.update(zip(pieces, range(first, first + len(pieces))))

    def _learn(self, pieces: pa.StringArray) -> None:
        """Joinable pieces are encoded together and cut apart by their bytes."""
        joinable = pc.match_substring_regex(pieces, _JOINABLE)
        joined, single = pieces.filter(joinable), pieces.filter(pc.invert(joinable)).to_pylist()
        for part in (joined[i : i + 4096] for i in range(0, len(joined), 4096)):
            groups = pa.ListArray.from_arrays(pa.array([*range(0, len(part), TOGETHER), len(part)], pa.int32()), part)
            found = self._tokenizer.encode_batch_fast(pc.binary_join(groups, "").to_pylist(), add_special_tokens=False)
            ids = np.concatenate([e.ids for e in found])
            ends = np.cumsum(pc.binary_length(part).to_numpy(), dtype=np.int64)
            stops = np.searchsorted(np.cumsum(self._widths[ids]), ends) + 1
            self._add(part.to_pylist(), ids, np.diff(stops, prepend=0))
        for part in (single[i : i + 4096] for i in range(0, len(single), 4096)):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._add(part, np.array([i for ids in found for i in ids], np.int64), np.fromiter(map(len, found), np.int64, len(found)))

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds[places]
        lengths = self._bounds[places + 1] - starts
        before = np.cumsum(lengths) - lengths
        spots = np.repeat((starts - before).astype(np.int32), lengths)
        spots += np.arange(len(spots), dtype=np.int32)
        return self._ids[spots], lengths

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]], the last of them ``end``; null is empty."""
        if len(self._places) > REMEMBERED:  # the pieces met first are mostly the frequent ones
            self._places = dict(islice(self._places.items(), REMEMBERED // 2))
        pieces, edges = split_pieces(pc.fill_null(texts, "").cast(pa.string()))
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self._places.get, distinct, repeat(-1)), np.int64, len(distinct))
        fresh = np.flatnonzero(places < 0)
        if len(fresh):
            self._learn(pieces.dictionary.take(pa.array(fresh)))
            places[fresh] = np.fromiter(map(self._places.__getitem__, distinct[fresh]), np.int64, len(fresh))
        found, lengths = self._gather(places[pieces.indices.to_numpy()])
        bounds = np.concatenate([[0], np.cumsum(lengths)])[edges] + np.arange(len(texts) + 1)
        ids = np.full(int(bounds[-1]), end, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[bounds[1:] - 1] = False
        ids[inner] = found
        return ids, bounds
