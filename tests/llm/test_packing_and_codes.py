import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lanewise.llm.packing import pack, pack_documents
from lanewise.llm.token_codes import Codes, read_documents, write_codes
from lanewise.llm.tokens import default_file
from tests.llm.samples import SCHEMA, documents, words

TEXTS = [(3, "one two  three"), (1, None), (2, ""), (9, " ".join(words(1, 4000))), (8, "\n\n x"), (7, "<|endoftext|> a"), (5, "é🙂")]
TEXTS += [(10 + i, " ".join(words(i, 17 * i + 1))) for i in range(60)]


def expected(end):
    tokenizer = Tokenizer.from_file(default_file())
    tokenizer.encode_special_tokens = True
    return {d: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for d, t in TEXTS}


def test_any_id_is_found_from_its_place():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 50256, 65535, 65536, 2**24, 2**32 - 1], 5000).astype(np.uint32)
    codes = Codes.of(ids)
    places = np.random.default_rng(2).permutation(5000)
    assert (codes[places] == ids[places]).all()
    assert codes[np.array([4999])].tolist() == [ids[-1]]
    for first, last in [(0, 5000), (0, 0), (511, 513), (512, 1024), (1000, 1001), (4999, 5000), (777, 4321)]:
        assert (codes.between(first, last) == ids[first:last]).all()


def test_files_give_back_the_ids(spark, scratch):
    ids = expected(0)
    path = os.path.join(scratch, "codes")
    write_codes(documents(spark, TEXTS), path)
    start = 0
    rows = {r.doc_id: r for r in read_documents(spark, path).collect()}
    assert len(rows) == len(TEXTS)
    for doc in sorted(ids):
        assert tuple(rows[doc]) == (doc, start, len(ids[doc]), zlib.crc32(ids[doc].tobytes()))
        start += len(ids[doc])
    write_codes(spark.createDataFrame([(None, None), (4, "a"), (4, "a")], "doc_id long, text string"), path + "-odd")
    assert sorted((r.start, r.n_tokens) for r in read_documents(spark, path + "-odd").collect()) == [(0, 1), (1, 2), (3, 2)]
    write_codes(spark.createDataFrame([], SCHEMA), path + "-none")
    assert read_documents(spark, path + "-none").count() == 0


def test_sequences_are_full_and_hold_each_token_once():
    lengths = [0, 1, 2047, 2048, 2049, 9000, 300, 300, 255] + list(range(1, 700, 13))
    sequences = pack(lengths)
    sizes = [sum(p[2] for p in s) for s in sequences]
    assert all(n & (n - 1) == 0 and 0 < n <= 2048 for n in sizes)
    assert sum(n < 256 for n in sizes) <= 8  # only what is left at the end
    assert sizes.count(2048) >= sum(n // 2048 for n in lengths)
    held = defaultdict(list)
    for s in sequences:
        for doc, start, length in s:
            held[doc].append((start, length))
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(held[doc]):
            assert start == at and length > 0
            at += length
        assert at == n


def test_pieces_carry_their_ids(spark):
    ids = expected(1)
    rows = pack_documents(documents(spark, TEXTS)).collect()
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
