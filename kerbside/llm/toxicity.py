"""Scoring documents for toxicity: Kneser-Ney models of words' letters, and of runs of words, for toxic and ordinary text."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.texts import Texts, blocks, distinct, mixed
from kerbside.sources.storage import materialize

ORDERS = (2, 4, 6)
DISCOUNT = 0.75
CALIBRATION_ROWS = 20_000
SPAN_WORDS = 3
WORD_RUNS = (2, 3)
_LEAST = 1e-7
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[ord(c) for c in string.punctuation]] = 32


class Counts:
    """Columns of counts by 64-bit hash. Each hash has its own row, so memory grows with the number of distinct ones."""

    def __init__(self, rows: pa.Table):
        keys = rows[0].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.columns = [np.append(c.to_numpy()[order], np.float32(0)) for c in rows.columns[1:]]
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def of(self, wanted: np.ndarray) -> list[np.ndarray]:
        """Each column's value for each hash, 0 for unknown ones."""
        part = (wanted >> self.shift).astype(np.int64)
        at, end = self.first[part], self.first[part + 1]
        found = np.full(len(wanted), len(self.keys), np.int32)
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.keys[at[left]] == wanted[left]
            found[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return [c[found] for c in self.columns]


@dataclass
class Models:
    """Counts of runs and of their contexts, and the calibration of scores.

    ``shared`` has for each lower order the continuation counts of runs and of
    their contexts, and the kinds of continuations; ``own`` the same of the
    longest runs, by tokens, for ordinary and toxic text. ``phrases`` has the
    gains of runs of words that toxic texts share.
    """

    shared: list[tuple[Counts, Counts]]
    own: list[tuple[Counts, Counts]]
    phrases: Counts
    weights: np.ndarray | None = None


def _backed_off(counts: tuple[Counts, Counts], run: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of each run's last byte, given the lower order's."""
    (seen,), (total, kinds) = counts[0].of(run), counts[1].of(context)
    chance = (np.maximum(seen - np.float32(DISCOUNT), 0) + np.float32(DISCOUNT) * kinds * lower) / np.maximum(total, 1)
    return np.where(total > 0, np.minimum(chance, 1), lower)


def learn_counts(labelled: DataFrame) -> Models:
    """Models from all rows of (text, toxic); ``toxic`` is 0 or 1.

    Words are counted by class over the whole table, then the letter runs of the distinct
    words. The lower orders count in how many longer runs a run occurs, over
    both classes together, so a rare expression gets its chance from what all text shares.
    """
    labelled = materialize(labelled, "labelled-texts")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update((text or "").split())
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield from _word_rows(counts)
                counts = (Counter(), Counter())
        yield from _word_rows(counts)

    words = labelled.mapInArrow(count_words, "word string, ordinary long, toxic long").groupBy("word").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    fields = [f"{kind}{order}" for order in ORDERS for kind in ("run", "context")]

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [batch.column(c).to_numpy() for c in ("ordinary", "toxic")]
            for row, texts in blocks(batch.column("word")):
                texts.find_words()
                lengths = np.diff(texts.bounds)
                columns = [x.view(np.int64) for pair in texts.letter_runs(ORDERS) for x in pair]
                _, first, at = np.unique(columns[-2], return_index=True, return_inverse=True)
                totals = [np.bincount(at, np.repeat(c[row:row + texts.n], lengths)).astype(np.int64) for c in counts]
                yield pa.record_batch([*[x[first] for x in columns], *totals], names=[*fields, "ordinary", "toxic"])

    runs = materialize(words.mapInArrow(count_runs, ", ".join(f"{f} long" for f in fields) + ", ordinary long, toxic long")
                       .groupBy(fields[-2]).agg(*[F.first(f).alias(f) for f in fields if f != fields[-2]],
                                                F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")),
                       "letter-runs")
    top = ORDERS[-1]
    own = [_table(runs.where(f"{c} > 0").withColumnRenamed(c, "n"), top) for c in ("ordinary", "toxic")]
    shared, longer = [], runs
    for order in reversed(ORDERS[:-1]):
        longer = longer.groupBy(f"run{order}", f"context{order}").agg(
            F.count("*").alias("n"), *[F.first(f"{k}{o}").alias(f"{k}{o}") for o in ORDERS if o < order for k in ("run", "context")])
        shared.insert(0, _table(longer, order))
    return Models(shared, own, learn_phrases(labelled))


def word_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of two and three words, and the text that each run is in. Case and punctuation don't count."""
    plain = Texts(_PLAIN[texts.data], texts.bounds)
    plain.find_words()
    words, owner = plain.word_hashes(), np.repeat(np.arange(texts.n), np.diff(plain.word_bounds))
    run, runs, owners = words, [], []
    for size in range(2, max(WORD_RUNS) + 1):
        run = mixed(run[:-1]) + words[size - 1:]
        inside = owner[:len(run)] == owner[size - 1:]
        if size in WORD_RUNS:
            runs.append(run[inside])
            owners.append(owner[:len(run)][inside])
    return mixed(np.concatenate(runs)), np.concatenate(owners)


def learn_phrases(labelled: DataFrame) -> Counts:
    """The gain of each run of words that two or more toxic texts of (text, toxic) have: its log-likelihood in toxic less in ordinary text.

    A text counts a run once. Toxic counts are discounted, and a run that ordinary text lacks counts as
    met there once, so a run that few texts have says little. Runs in fewer than
    two toxic texts have no gain of their own: their words' letters speak for them.
    """
    def counted(known: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for row, texts in blocks(batch.column("text")):
                runs, owner = word_runs(texts)
                _, once, _ = distinct(mixed(runs + owner.astype(np.uint64)))
                runs, of_toxic = runs[once], toxic[row:row + texts.n][owner[once]] == 1
                if known is not None:
                    runs = np.where(np.isin(runs, known), runs, np.uint64(0))
                runs, _, at = distinct(runs)
                sides = [np.bincount(at[side], minlength=len(runs)) for side in (~of_toxic, of_toxic)]
                yield pa.record_batch([runs.view(np.int64), *sides], names=["run", "ordinary", "toxic"])

    def count(rows: DataFrame, known: np.ndarray | None = None) -> DataFrame:
        return rows.mapInArrow(lambda batches: counted(known, batches), "run long, ordinary long, toxic long").groupBy("run").agg(
            F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))

    shared = np.sort(count(labelled.where("toxic = 1")).where("toxic > 1").select("run").toArrow()[0].to_numpy().view(np.uint64))
    found = count(labelled, shared).toArrow()
    ordinary, toxic = (found[c].to_numpy().astype(float) for c in ("ordinary", "toxic"))
    gain = (np.log(np.maximum(toxic - DISCOUNT, _LEAST) / max(toxic.sum(), 1))
            - np.log(np.maximum(ordinary, 1) / max(ordinary.sum(), 1)))
    telling = (found["run"].to_numpy() != 0) & (gain > 0)
    return Counts(pa.table([found["run"].to_numpy()[telling], gain[telling].astype(np.float32)], names=["run", "gain"]))


def _word_rows(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
    words = list(counts[0] | counts[1])
    for start in range(0, len(words), 50_000):
        part = words[start:start + 50_000]
        yield pa.record_batch([pa.array(part, pa.string()), *[pa.array([c[w] for w in part], pa.int64()) for c in counts]],
                              names=["word", "ordinary", "toxic"])


def _table(runs: DataFrame, order: int) -> tuple[Counts, Counts]:
    """Counts of the runs of an order, and of their contexts with the kinds of continuations."""
    total = F.sum("n").cast("float").alias("n")
    return (Counts(runs.groupBy(f"run{order}").agg(total).toArrow()),
            Counts(runs.groupBy(f"context{order}").agg(total, F.count("*").cast("float").alias("kinds")).toArrow()))


def word_gains(texts: Texts, models: Models) -> np.ndarray:
    """Each word's log-likelihood under the toxic model less that under the ordinary one."""
    words, at = texts.distinct_words()
    runs, lower = words.letter_runs(ORDERS), np.float32(1 / 256)
    for counts, (run, context) in zip(models.shared, runs):
        lower = _backed_off(counts, run, context, lower)
    ordinary, toxic = (_backed_off(c, *runs[-1], lower) for c in models.own)
    gain = np.log(np.maximum(toxic, _LEAST)) - np.log(np.maximum(ordinary, _LEAST))
    return np.add.reduceat(gain, words.starts, dtype=np.float64)[at]


def evidence(texts: Texts, models: Models) -> np.ndarray:
    """Toxic less ordinary log-likelihood of each text: per word in its most toxic word, span of words, and as a whole,
    and of its most toxic known phrase."""
    texts.find_words()
    found, counts = np.zeros((texts.n, 4)), np.diff(texts.word_bounds)
    some = counts > 0
    if some.any():
        word, starts = word_gains(texts, models), texts.word_bounds[:-1][some]
        total = np.concatenate([[0], np.cumsum(word)])
        end = np.minimum(np.arange(len(word)) + SPAN_WORDS, np.repeat(texts.word_bounds[1:], counts))
        found[some, :3] = np.stack([np.maximum.reduceat(word, starts),
                                    np.maximum.reduceat(total[end] - total[:-1], starts) / SPAN_WORDS,
                                    np.add.reduceat(word, starts) / counts[some]], axis=1)
        runs, owner = word_runs(texts)
        np.maximum.at(found[:, 3], owner, models.phrases.of(runs)[0])
    return found


def _inputs(found: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(found)), np.clip(found, -30, 30) / 10])


def calibrated(found: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression from evidence to labels; without both labels, those of the known share."""
    inputs, weights = _inputs(found), np.zeros(found.shape[1] + 1)
    if len(set(toxic.tolist())) < 2:
        weights[0] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
        return weights
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - ridge * weights
        weights += np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights)), slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> Models:
    """Models from the labelled documents; a doc_id with several labels counts as toxic if one says so.

    Four fifths of them, by hash of the id, are all counted. Of the others at most
    ``calibration_rows`` set how evidence becomes a score.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).withColumn("part", F.expr("pmod(xxhash64(doc_id), 5)"))
    texts = docs.select("doc_id", "text")
    models = learn_counts(texts.where("pmod(xxhash64(doc_id), 5) > 0").join(
        known.where("part > 0"), "doc_id").select("text", "toxic"))
    sample = known.where("part = 0").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(calibration_rows)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in blocks(batch.column("text")):
                yield pa.record_batch([*evidence(part, models).T, batch.column("toxic").slice(row, part.n)],
                                      names=["word", "span", "whole", "phrase", "toxic"])

    rows = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic").mapInArrow(
        weigh, "word double, span double, whole double, phrase double, toxic int").toArrow()
    models.weights = calibrated(np.column_stack([rows[k].to_numpy() for k in range(4)]), rows["toxic"].to_numpy())
    return models


def score(docs: DataFrame, models: Models) -> DataFrame:
    """(doc_id, score, worst_word, worst_span, mean, worst_phrase) for every row of (doc_id, text).

    ``score`` is the chance that the document is toxic; the other four are the
    evidence for it. A null text or one without words has evidence 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column("text"), 4 << 20):
                found = evidence(texts, shared.value)
                chance = 1 / (1 + np.exp(-np.clip(_inputs(found) @ shared.value.weights, -30, 30)))
                yield pa.record_batch([batch.column("doc_id").slice(row, texts.n), chance, *found.T],
                                      names=["doc_id", "score", "worst_word", "worst_span", "mean", "worst_phrase"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scores, f"doc_id {kind}, score double, worst_word double, worst_span double, mean double, worst_phrase double")
