import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanewise.llm import language_model
from tests.llm.samples import SCHEMA, documents

TEXTS = [(i, " ".join(["The cat sat", "un chat noir"][i % 2] + f" x{i % 7} y{i}" for _ in range(20))) for i in range(60)]
TEXTS += [(100, None), (101, ""), (102, "never seen words"), (103, "THE the The"), (103, "THE the The")]


@pytest.mark.parametrize("frequent", [1 << 18, 5])
def test_frequency_score_matches_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = documents(spark, TEXTS)
    model = language_model.fit(rows.where("doc_id < 50"))
    got = language_model.score_documents(rows, model, F.col("doc_id") >= 50).collect()
    tokens = {d: (t or "").lower().split() + [None] for d, t in TEXTS}
    counts = Counter(w for d, t in tokens.items() if d < 50 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(TEXTS)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score <= 0
    known = [r for r in got if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in known) > sum(r.base_score for r in known)


def test_next_word_odds_sum_to_one(spark):
    import numpy as np

    rows = documents(spark, TEXTS)
    model = language_model.fit(rows)
    words = language_model.tokens_of([b"the cat"])[0][:2]
    vocabulary = model.counts.toPandas()
    features = language_model.features_of(np.append(words, np.uint64(1)))
    odds = language_model.class_odds(model.weights, features)[2]
    inside = vocabulary.n / 10 ** model.class_size[vocabulary["class"]]
    unseen = np.where(model.class_size > 0, 10**model.class_words / 10**model.class_size, 1.0)
    assert (odds[vocabulary["class"]] * inside).sum() + (odds * unseen).sum() == pytest.approx(1, abs=1e-5)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = language_model.fit(none)
    assert language_model.score_documents(none, model, F.lit(False)).count() == 0
    assert language_model.score_documents(documents(spark, [(1, "a b")]), model, F.lit(True)).first().n_known == 0
