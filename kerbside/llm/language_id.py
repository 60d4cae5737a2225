"""Naming the language of documents, word by word."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.texts import Texts, blocks

RUN_BYTES = 4
SLOTS = 1 << 16
SWITCH_PENALTY = 8.0
LEAST_SHARE = 0.01
UNKNOWN = "und"
MOST_SCRIPTS = 256


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """The number of each character's script; 0 is no letter, 1 Latin, 2 Han.

    A letter's script is the first word of its Unicode name, with width and style forms counted as the plain letter.
    """
    numbers, table = {"LATIN": 1, "CJK": 2}, np.zeros(sys.maxunicode + 1, np.uint8)
    for code, letter in enumerate(map(chr, range(sys.maxunicode + 1))):
        if letter.isalpha():
            name = unicodedata.name(unicodedata.normalize("NFKC", letter)[0], "OTHER").split(" ")[0].split("-")[0]
            table[code] = min(numbers.setdefault(name, len(numbers) + 1), MOST_SCRIPTS - 1)
    return table


def _letter_scripts(data: np.ndarray) -> np.ndarray:
    """The script of the character that starts at each byte; 0 for its other bytes."""
    table = script_table()
    scripts = table[:128][data & 127]
    scripts[data > 127] = 0
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    for length, lowest, highest in ((2, 0xC0, 0xDF), (3, 0xE0, 0xEF), (4, 0xF0, 0xF7)):
        at = np.flatnonzero((data >= lowest) & (data <= highest))
        codes = padded[at] - lowest
        for k in range(1, length):
            codes = (codes << 6) | (padded[at + k] & 63)
        scripts[at] = table[codes]
    return scripts


def _word_scripts(texts: Texts) -> np.ndarray:
    """The script of each word's letters, the one with the greatest number if it has several; 0 for words without letters."""
    if not len(texts.starts):
        return np.zeros(0, np.uint8)
    inside = _letter_scripts(texts.data)
    ends = np.stack([texts.starts, np.minimum(texts.ends, len(inside) - 1)], axis=1).ravel()
    return np.where(texts.ends - texts.starts > 1, np.maximum.reduceat(inside, ends)[::2], inside[texts.starts])


def _slots(texts: Texts) -> np.ndarray:
    return (texts.letter_runs((RUN_BYTES,))[0][0] & np.uint64(SLOTS - 1)).astype(np.int64)


class Model:
    """Log-chances of letter runs and the scripts that each language uses."""

    def __init__(self, languages: list[str], runs: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.scores = np.log((runs + 0.1) / (runs.sum(axis=0) + 0.1 * SLOTS)).astype(np.float32)
        self.allowed = scripts >= LEAST_SHARE * np.maximum(scripts.sum(axis=0), 1)
        self.allowed[~self.allowed.any(axis=1)] = True


def learn(labelled: DataFrame) -> Model:
    """A model from every row of (text, lang); rows without a language teach nothing.

    Each task counts hashed runs and scripts by language, so at most ``SLOTS``
    rows a language reach the driver, whatever the size of the corpus.
    """
    size = SLOTS + MOST_SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for row, texts in blocks(batch.column("text")):
                texts.find_words()
                slots, scripts = _slots(texts), _word_scripts(texts)
                lengths = np.cumsum(np.concatenate([[0], texts.ends - texts.starts]))[texts.word_bounds]
                names = {name: k for k, name in enumerate(dict.fromkeys(langs[row:row + texts.n]))}
                owner = np.array([names[x] for x in langs[row:row + texts.n]])
                of_run, of_word = np.repeat(owner, np.diff(lengths)), np.repeat(owner, np.diff(texts.word_bounds))
                for name, k in names.items():
                    total = counts.setdefault(name, np.zeros(size, np.int64))
                    total[:SLOTS] += np.bincount(slots[of_run == k], minlength=SLOTS)
                    total[SLOTS:] += np.bincount(scripts[of_word == k], minlength=MOST_SCRIPTS)
        for name, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(used), pa.string()), used, total[used]], names=["lang", "slot", "n"])

    rows = labelled.select("text", "lang").where("lang IS NOT NULL").mapInArrow(count, "lang string, slot long, n long") \
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((size, len(names)))
    at = {name: k for k, name in enumerate(names)}
    counts[rows["slot"].to_numpy(), [at[x] for x in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
    return Model(names, counts[:SLOTS], counts[SLOTS + 1:])


def word_languages(texts: Texts, model: Model, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The number of each word's language, by the best path through each text; -1 for words without letters.

    A word's script leaves only languages that use it, its letter runs score
    those, and changing language from one word to the next costs ``penalty``.
    The path steps through all texts of the block at once.
    """
    texts.find_words()
    scripts = _word_scripts(texts)
    if not len(scripts):
        return np.zeros(0, np.int64)
    distinct, which = texts.distinct_words()
    scores = np.add.reduceat(model.scores[_slots(distinct)], distinct.starts, axis=0)[which]
    scores[scripts == 0] = 0
    narrowed = np.vstack([np.ones(len(model.languages), bool), model.allowed])[scripts]
    scores = np.where(narrowed, scores - scores.max(axis=1, keepdims=True), np.float32(-50))
    counts = np.diff(texts.word_bounds)
    order = np.argsort(-counts, kind="stable")
    starts, counts = texts.word_bounds[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0]), "left")
    best = scores[starts[:active[0]]].copy()
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(len(model.languages), dtype=np.int16)
    for step in range(1, len(active)):
        before = best[:active[step]]
        top = before.argmax(axis=1)
        switched = before.max(axis=1, keepdims=True) - penalty
        change = switched > before
        at = starts[:active[step]] + step
        came[at] = np.where(change, top[:, None], own)
        best[:active[step]] = np.where(change, switched, before) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    current = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = starts[:active[step]] + step
        labels[at] = current[:active[step]]
        current[:active[step]] = came[at, current[:active[step]]]
    return np.where(scripts > 0, labels, -1)


def identify(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of (doc_id, text).

    ``spans`` are the stretches of words of one language, as language, first
    word and end. The language with most words names the document and its share
    of the lettered words is the score. Null texts and texts without a letter are
    ``und`` with score 0 and no spans.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column("text"), 8 << 20):
                words = word_languages(texts, model, penalty)
                owner = np.repeat(np.arange(texts.n), np.diff(texts.word_bounds))
                sure = words >= 0
                votes = np.bincount(owner[sure] * len(names) + words[sure], minlength=texts.n * len(names)).reshape(texts.n, -1)
                pick, total = votes.argmax(axis=1), votes.sum(axis=1)
                score = votes.max(axis=1) / np.maximum(total, 1)
                pick[total == 0] = len(names) - 1
                owner, words = owner[sure], words[sure]
                place = np.flatnonzero(sure) - texts.word_bounds[owner]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(words))[:len(first)] - 1
                bounds = np.searchsorted(owner[first], np.arange(texts.n + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(names[words[first]], pa.string()), pa.array(place[first]),
                                                    pa.array(place[last] + 1)], names=["lang", "first_word", "end_word"])
                yield pa.record_batch([batch.column("doc_id").slice(row, texts.n), pa.array(names[pick], pa.string()), score,
                                       pa.ListArray.from_arrays(pa.array(bounds), spans)],
                                      names=["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, "
               "spans array<struct<lang: string, first_word: long, end_word: long>>")
