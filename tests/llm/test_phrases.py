import pyarrow as pa

from lanewise.llm.phrases import _window_blobs, remove_repeats
from tests.llm.samples import SCHEMA, documents, words


def brute_force(rows):
    held = [(d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for d, w in held:
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(d, first.get(key, d))
    out = []
    for d, w in held:
        gone = {k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d for k in range(i, i + 13)}
        out.append((d, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def test_later_copies_lose_passages(spark):
    passage, other = words(1, 60), words(2, 13)
    rows = [(5, None), (6, ""), (7, "one two"), (8, " ".join(passage)), (3, " ".join(passage[10:40]))]
    rows += [(20 + i, " ".join(words(50 + i, 30) + passage[i % 40 : i % 40 + 13 + i % 3] + words(90 + i, 9))) for i in range(50)]
    rows += [(100 + i, "  ".join(other) + "\n" + " ".join(words(200 + i, 5) + other[:12])) for i in range(300)]
    # the same words again and again, cut at different places
    rows += [(500, "a b " * 40), (501, "b a " * 9), (502, "a b " * 6 + "c"), (503, "x y " * 14), (504, "x y " * 13)]
    # two rows of one id
    rows += [(600, " ".join(words(7, 40))), (600, " ".join(passage[:20])), (601, " ".join(words(7, 40)[5:30]))]
    got = remove_repeats(documents(spark, rows)).selectExpr("doc_id", "n_words", "n_removed", "coalesce(kept_text, '') kept").collect()
    assert sorted((d, n, r, " ".join(k.encode().decode().replace("\n", " ").split(" ")).replace("  ", " ").strip(" ")) for d, n, r, k in got) == brute_force(rows)


def test_extra_columns_null_ids_and_no_rows(spark):
    long = " ".join(words(3, 30))
    got = remove_repeats(documents(spark, [(None, long), (1, long), (2, long)])).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(None, 0), (1, 0), (2, 30)}
    assert got[0].lang == "en" and got[0].n_shingles == 7
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_are_hashed_a_few_texts_at_a_time():
    texts = [" ".join(words(i, 200_000)) for i in range(6)]
    batch = pa.record_batch([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])
    assert sum(map(len, texts)) < 8 << 20
    assert len(list(_window_blobs(4)([batch]))) > 1
