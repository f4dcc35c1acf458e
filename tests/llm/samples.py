"""Small invented documents for the text operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, n_shingles long, component long"


def words(seed: int, n: int, stem: str = "w") -> list[str]:
    r = random.Random(seed)
    return [f"{stem}{r.randrange(5000)}" for _ in range(n)]


def changed(text: list[str], seed: int, edits: int) -> list[str]:
    r = random.Random(seed)
    out = list(text)
    for _ in range(edits):
        out[r.randrange(len(out))] = f"new{r.randrange(10**6)}"
    return out


def documents(spark, texts: dict, partitions: int = 3):
    """Documents with extra columns whose names clash with those of results."""
    rows = [(i, t, "en", 7, None) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
