"""Toxicity by compression distance: a window that a dictionary of toxic text shortens more is suspect.

Windows are single words with the spaces around them, since abuse is often one word in an
ordinary sentence. Both dictionaries start from the same ordinary words; each then gets
the words that its own class uses far more than the other. A document is judged by its most
suspicious window against a calibrated threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.compression import Measure, sample_texts

#: Labelled texts of each class that are learned from, and characters of each.
TEXTS, LENGTH = 4000, 20_000
#: Bytes of the common part and of each class's own part of the dictionaries.
SHARED, OWN = 8000, 2048
#: Stands around a window, so that even a short one forms a compressed block.
FRAME = b"#0123456789abcdefghijklmnopqrstuvwxyz#"
#: Windows whose distance a worker remembers.
REMEMBERED = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: float


def typical_words(own: list[str], other: list[str], size: int) -> str:
    """Words that a class uses in many more of its texts than the other class does."""
    counts = [Counter(w for t in set(texts) for w in t.split()) for texts in (own, other)]
    share = [max(1, len(set(texts))) for texts in (own, other)]
    least = max(2, 0.02 * share[0])
    lead = {w: n / share[0] - 10 * counts[1][w] / share[1] for w, n in counts[0].items() if n >= least}
    best = sorted((w for w, x in lead.items() if x > 0), key=lambda w: (-lead[w], w))
    return " ".join(best).encode()[:size].decode(errors="ignore")


def text_words(text: str | None) -> list[str]:
    """The distinct words of a text in lower case, without punctuation."""
    return list(dict.fromkeys(re.findall(r"\w+", (text or "").lower())))


class Suspicion:
    """How much shorter the toxic dictionary makes a text's most suspicious window, as a share of its bytes."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._measures = [Measure(d + FRAME, min_match=4, hash_log=11, chain_log=11, window_log=15) for d in (ordinary, toxic)]
        self._known: dict[str, float] = {}

    def _distance(self, word: str) -> float:
        window = b" %s " % word.encode()
        ordinary, toxic = (m([FRAME + window + FRAME]) for m in self._measures)
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        self._known[word] = found = (ordinary - toxic) / len(window)
        return found

    def __call__(self, text: str | None) -> float:
        known = self._known
        return max((known[w] if w in known else self._distance(w) for w in text_words(text)), default=0.0)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic``; at most TEXTS rows of each class are used.

    The threshold is where the fewest of a quarter of the texts, kept from the dictionaries, are misjudged.
    Without toxic examples nothing is toxic.
    """
    texts = sample_texts(labelled.where("toxic in (0, 1)"), "toxic", TEXTS, LENGTH)
    plain, bad = ([" ".join(text_words(t)) for t in texts.get(k, [])] for k in (0, 1))
    learn = [[t for i, t in enumerate(c) if i % 4] or c for c in (plain, bad)]
    shared = " ".join(dict.fromkeys(w for t in learn[0][:100] for w in t.split())).encode()[:SHARED]
    ordinary, toxic = (b" ".join([shared, typical_words(x, y, OWN).encode(), b""]) for x, y in (learn, learn[::-1]))
    if not bad:
        return ToxicityModel(ordinary, toxic, 1.0)
    suspicion = Suspicion(ordinary, toxic)
    tried = [(suspicion(t), 1 / len(bad[::4])) for t in bad[::4]] + [(suspicion(t), -1 / len(plain[::4])) for t in plain[::4]]
    missed = {t: sum(w for v, w in tried if w > 0 and v < t) - sum(w for v, w in tried if w < 0 and v >= t)
              for t in (0.02 * k - 0.001 for k in range(5, 51))}
    least = min(missed.values())
    best = [t for t, m in missed.items() if m <= least + 1e-9]
    return ToxicityModel(ordinary, toxic, best[len(best) // 2])


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function of a text column: 0 to 1, one half at the threshold; null and empty texts give 0.

    Every word of the text counts.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        suspicion = Suspicion(model.ordinary, model.toxic)
        for texts in batches:
            found = [max(0.0, suspicion(t)) for t in texts]
            yield pd.Series([s / (s + model.threshold) for s in found], dtype="float64")

    return score
