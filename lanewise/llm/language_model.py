"""Log-probabilities of texts under a hashed maximum-entropy model.

The probability of a word is that of its class, given the words before it, times that of the word within its
class. Classes come from a softmax over hashed features: the previous word, the one before it alone (a skip), and both
together. The weights are learned by gradient steps on every partition, averaged after each round. Within a class of N training
tokens and V distinct words, a word seen c times has c / (N + V), and V / (N + V) is left for words not seen.

The most frequent words' counts are a table of bounded size that every task holds. Counts of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common import parked, text_chunks
from lanewise.llm.words import mix, words_and_endings

#: The token that ends every text; no word hashes to it but by chance.
END = np.uint64(0)
#: Classes: END, single frequent words, and the other words by their last two bytes.
SINGLE, ENDINGS = 15, 16
CLASSES = 1 + SINGLE + ENDINGS
#: Rows of the weight table that features are hashed to; 65,536 at most.
ROWS = 1 << 14
ROUNDS, RATE, STEP = 2, 0.3, 4096
#: Words whose counts every task holds.
FREQUENT = 1 << 18


@dataclass
class LanguageModel:
    """Counts and weights; ``counts`` is the whole vocabulary as a table (word, class, n)."""

    counts: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray
    times: np.ndarray
    single: np.ndarray
    #: log10 of each class's tokens plus distinct words, and of its distinct words.
    class_size: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, bounds, endings) of texts in lower case, each with END after its words."""
    words, bounds, endings = words_and_endings(texts, lower=True)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds)), np.insert(endings, bounds[1:], 0)


def classes_of(tokens: np.ndarray, endings: np.ndarray, single: np.ndarray) -> np.ndarray:
    found = 1 + SINGLE + (mix(endings.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
    for k, word in enumerate(single):
        found[tokens == word] = 1 + k
    found[tokens == END] = 0
    return found


def features_of(tokens: np.ndarray) -> list[np.ndarray]:
    """Rows of the weight table for each token: from the words before it, not beyond its text's start."""
    last = np.concatenate([[END], tokens[:-1]])
    skip = np.concatenate([[END], last[:-1]])
    skip[last == END] = END
    return [(mix(x) % np.uint64(ROWS)).astype(np.uint16) for x in (
        last + np.uint64(1), skip + np.uint64(2), last * np.uint64(3) + mix(skip + np.uint64(3)))]


def class_odds(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Softmax over the classes for each token."""
    sums = weights[features[0]]
    for rows in features[1:]:
        sums += weights[rows]
    sums -= sums.max(axis=1, keepdims=True)
    np.exp(sums, out=sums)
    sums /= sums.sum(axis=1, keepdims=True)
    return sums


def descend(weights: np.ndarray, tokens: np.ndarray, classes: np.ndarray) -> None:
    """Gradient steps on the log-likelihood of the classes, a batch of tokens at a time, in place."""
    features = features_of(tokens)
    for i in range(0, len(tokens), STEP):
        rows = [f[i : i + STEP] for f in features]
        wrong = class_odds(weights, rows)
        wrong[np.arange(len(wrong)), classes[i : i + STEP]] -= 1
        for f in rows:
            order = np.argsort(f, kind="stable")
            ordered = f[order]
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            held, counts = ordered[starts], np.diff(np.append(starts, len(ordered)))
            # a row's step is its mean error, so that frequent features don't overshoot
            weights[held] -= RATE * np.add.reduceat(wrong[order], starts) / np.sqrt(counts, dtype=np.float32)[:, None]


def count_words(training: DataFrame) -> DataFrame:
    """(word, ending, n): how often each token occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [tokens_of(texts) for _, texts in text_chunks(batch.column("text"))]
            if held:
                tokens, first, n = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_counts=True)
                endings = np.concatenate([h[2] for h in held])[first]
                yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

    return training.select("text").mapInArrow(count, "word long, ending long, n long").groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("n").alias("n"))


def learn_weights(training: DataFrame, single: np.ndarray) -> np.ndarray:
    """Weights after ROUNDS passes over all training texts; each partition's steps count by its tokens."""
    weights = np.zeros((ROWS, CLASSES), np.float32)
    parts = 16
    for _ in range(ROUNDS):
        sent = training.sparkSession.sparkContext.broadcast(weights)

        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = sent.value.copy(), 0
            for batch in batches:
                for _, texts in text_chunks(batch.column("text")):
                    tokens, _, endings = tokens_of(texts)
                    descend(own, tokens, classes_of(tokens, endings, single))
                    seen += len(tokens)
            if seen:
                change = [c.tobytes() for c in np.split(own - sent.value, parts)]
                yield pa.record_batch([pa.array(range(parts), pa.int32()), pa.array([seen] * parts, pa.int64()), pa.array(change, pa.binary())],
                                      ["part", "seen", "change"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            total: dict[int, int] = {}
            for batch in batches:
                for part, seen, change in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[part] = sums.get(part, 0) + seen * np.frombuffer(change, np.float32).astype(np.float64)
                    total[part] = total.get(part, 0) + seen
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([(v / total[k]).astype(np.float32).tobytes() for k, v in sums.items()], pa.binary())],
                                  ["part", "change"])

        steps = training.select("text").mapInArrow(update, "part int, seen long, change binary")
        found = steps.repartition(parts, "part").mapInArrow(average, "part int, change binary").collect()
        rows = ROWS // parts
        for r in found:
            weights[r.part * rows : (r.part + 1) * rows] += np.frombuffer(r.change, np.float32).reshape(rows, CLASSES)
        sent.destroy()
    return weights


def fit(training: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text``; a null text is empty. No rows at all give a model without known words."""
    counts = parked(count_words(training), "word-endings")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    single = words[words != END][:SINGLE]
    kind = F.pandas_udf(lambda w, e: pd.Series(classes_of(w.to_numpy(np.int64).view(np.uint64), e.to_numpy(np.int64), single)), "long")
    counts = parked(counts.select("word", kind("word", "ending").alias("class"), "n"), "word-counts")
    sizes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    class_size, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sizes:
        class_size[r["class"]], class_words[r["class"]] = np.log10(r.n + r.v), np.log10(r.v)
    order = np.argsort(words)
    return LanguageModel(counts, sum(r.n for r in sizes), sum(r.v for r in sizes), words[order], top["n"].to_numpy(np.int64)[order],
                         single, class_size, class_words, learn_weights(training, single))


def score_documents(documents: DataFrame, model: LanguageModel, held_out: Column) -> DataFrame:
    """Log10 probabilities of every row's whole text: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``base_score`` takes each word by its smoothed frequency alone. A null or empty text is one END. Repeated rows are scored
    like others; other columns are ignored.
    """
    words, logs = model.words, np.log10(np.stack([model.times + 1.0, model.times]))
    single, class_size, class_words = model.single, model.class_size, model.class_words
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    table = documents.sparkSession.sparkContext.broadcast((words, logs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = table.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                tokens, bounds, endings = tokens_of(texts)
                classes, features = classes_of(tokens, endings, single), features_of(tokens)
                context = np.concatenate([
                    np.log10(class_odds(weights.value, [f[i : i + STEP] for f in features])[np.arange(len(classes[i : i + STEP])), classes[i : i + STEP]] + 1e-30)
                    for i in range(0, len(tokens), STEP)]) - class_size[classes]
                places = np.minimum(np.searchsorted(words, tokens), max(0, len(words) - 1))
                known = words[places] == tokens if len(words) else np.zeros(len(tokens), bool)
                smoothed, plain = np.where(known, logs[:, places], 0.0) if len(words) else np.zeros((2, len(tokens)))
                context += np.where(known, plain, class_words[classes])
                rare = [tokens[a:b][~known[a:b]].view(np.int64) for a, b in zip(bounds, bounds[1:])]
                n = len(texts)
                yield pa.record_batch([
                    pa.array(np.arange(row, row + n)), batch.column("doc_id").slice(first, n), batch.column("held_out").slice(first, n),
                    pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known, bounds[:-1], dtype=np.int64)),
                    pa.array(np.add.reduceat(smoothed, bounds[:-1])), pa.array(np.add.reduceat(context, bounds[:-1], dtype=np.float64)),
                    pa.array(rare, pa.list_(pa.int64()))], ["row", "doc_id", "held_out", "n_tokens", "n_known", "times", "context", "rare"])
                row += n

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, times double, context double, rare array<long>")
    if model.distinct > len(words):
        rows = parked(rows, "scored")
        found = rows.select("row", F.explode("rare").alias("word")).join(model.counts, "word").groupBy("row").agg(
            F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_times"),
            F.sum(F.log10("n") - F.get(F.array(*map(F.lit, class_words.tolist())), F.col("class"))).alias("more_context"))
        rows = rows.join(found, "row", "left").withColumn("n_known", F.col("n_known") + F.coalesce("more", F.lit(0))).withColumn(
            "times", F.col("times") + F.coalesce("more_times", F.lit(0.0))).withColumn(
            "context", F.col("context") + F.coalesce("more_context", F.lit(0.0)))
    whole = float(np.log10(model.tokens + model.distinct + 1))
    return rows.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                       (F.col("times") - F.col("n_tokens") * whole).alias("base_score"), F.col("context").alias("score"))
