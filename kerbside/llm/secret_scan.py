"""Finding secrets in text: known forms, and strings too random to be words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.texts import blocks
from kerbside.sources.storage import materialize

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 8, 16
KINDS = ("assign", "access", "hex", "random")
LEAST_RANDOM = 20
RANDOM = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_RANDOM},}}(?:=+(?![A-Za-z0-9+/_=-]))?")  # "=" only as padding
FALSE_SHARE = 0.01
LEAST_CHANCE = 0.001
LENGTH_CLASSES = (20, 28, 40, 64, 128)
_STEP = 0.25  # width of a bin of log evidence
_TOKEN = np.zeros(256, bool)
_TOKEN[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]] = True
# Encodings by their alphabets, smallest first; plain numbers are no secrets.
ALPHABETS = {"hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base36": "0123456789abcdefghijklmnopqrstuvwxyz", "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"}
_PLACES = {name: {c: k for k, c in enumerate(letters)} for name, letters in ALPHABETS.items()}


def letter_pairs(docs: DataFrame) -> np.ndarray:
    """Log-chance of each byte after each other byte, from the whole ``text`` column: what ordinary text looks like."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column("text")):
                total += np.bincount(texts.data[:-1].astype(np.int32) << 8 | texts.data[1:], minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], names=["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(1 << 16, 0.5)
    counts[rows["pair"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def encoding_of(token: str) -> str | None:
    """The smallest known encoding that ``token`` can be in, its padding aside; None for numbers and mixed forms."""
    body = set(token.rstrip("="))
    if not body or body <= set("0123456789"):
        return None
    return next((name for name, places in _PLACES.items() if body <= places.keys()), None)


def looks_random(token: str, encoding: str, least: float = LEAST_CHANCE) -> bool:
    """Whether no test of the battery tells ``token`` from random letters of its encoding.

    Each test rejects randomness when its statistic would be as far off with a
    chance below ``least``: chi-squared of the letters' counts, the number of
    runs above and below the middle letter, and the correlation of neighbours.
    """
    places = _PLACES[encoding]
    values = np.array([places[c] for c in token.rstrip("=")], float)
    n, k = len(values), len(places)
    squared = (np.bincount(values.astype(int), minlength=k) ** 2).sum() * k / n - n
    spread = 2 / (9 * (k - 1))
    uniform = ((max(squared, 1e-9) / (k - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread)
    high = values >= k / 2
    ones = int(high.sum())
    expected = 2 * ones * (n - ones) / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = (int((high[1:] != high[:-1]).sum()) + 1 - expected) / math.sqrt(variance) if variance > 0 else math.inf
    centred = values - values.mean()
    serial = (centred[1:] @ centred[:-1]) / max(centred @ centred, 1e-9) * math.sqrt(n)
    return math.erfc(uniform / math.sqrt(2)) / 2 >= least and all(
        math.erfc(abs(z) / math.sqrt(2)) >= least for z in (runs, serial))


def find(docs: DataFrame, pairs: np.ndarray) -> DataFrame:
    """(doc_id, known, candidates) of every row of (doc_id, text).

    ``known`` are the matches of the known forms as (start, kind, end) in code
    points. ``candidates`` are the other long strings of letters that may
    encode something, with the log of how much likelier chance makes them than
    ordinary text does, and whether they pass the battery.
    """
    def scan(text: str, long_token: bool) -> tuple[list, list]:
        known = []
        if "=" in text or ":" in text:
            known += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
        if "AKIA" in text:
            known += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
        if not long_token:
            return sorted(known), []
        known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        others = []
        for match in RANDOM.finditer(text):
            encoding = encoding_of(match[0])
            if encoding is None or any(a < match.end() and match.start() < b for a, _, b in known):
                continue
            codes = np.frombuffer(match[0].rstrip("=").encode(), np.uint8)
            gain = float(-(len(codes) - 1) * math.log(len(_PLACES[encoding])) - pairs[codes[:-1], codes[1:]].sum())
            others.append((match.start(), match.end(), gain, looks_random(match[0], encoding)))
        return sorted(known), others

    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    tokens = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("gain", pa.float64()), ("random", pa.bool_())]))

    def find_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, found = batch.column("text"), []
            for row, texts in blocks(column):
                starts, ends = texts.runs(_TOKEN[texts.data])
                long_ones = starts[ends - starts >= LEAST_RANDOM]
                holders = set((np.searchsorted(texts.bounds, long_ones, "right") - 1).tolist())
                found += [scan(text or "", k in holders) for k, text in enumerate(column.slice(row, texts.n).to_pylist())]
            known, others = zip(*found) if found else ((), ())
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([[dict(zip(("start", "kind", "end"), x)) for x in k] for k in known], spans),
                pa.array([[dict(zip(("start", "end", "gain", "random"), x)) for x in o] for o in others], tokens)],
                names=["doc_id", "known", "candidates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find_all, f"doc_id {kind}, known array<struct<start: long, kind: int, end: long>>, "
                  "candidates array<struct<start: long, end: long, gain: double, random: boolean>>")


def least_gains(found: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each class of lengths the least log evidence at which at most ``false_share`` of the finds are ordinary text.

    The evidence is a likelihood ratio, so its mean over ordinary text is at
    most one and the e-value form of the Benjamini-Hochberg procedure holds
    whatever the candidates share. Ranks come from a histogram of all candidates.
    """
    binned = found.selectExpr("explode(candidates) AS c").selectExpr(
        f"aggregate(array{LENGTH_CLASSES}, 0, (a, x) -> a + CAST(c.end - c.start >= x AS INT)) AS lengths",
        f"CAST(floor(least(greatest(c.gain, -100), 1000) / {_STEP}) AS INT) AS bin", "c.random AS random")
    rows = binned.groupBy("lengths", "bin").agg(F.count("*").alias("n"), F.count_if("random").alias("random")).collect()
    least = {}
    for lengths in {r.lengths for r in rows}:
        own = sorted((r for r in rows if r.lengths == lengths), key=lambda r: -r.bin)
        total, rank = sum(r.n for r in own), 0
        for r in own:
            rank += r.random
            if rank and r.bin * _STEP >= math.log(total / (false_share * rank)):
                least[lengths] = r.bin * _STEP
    return least


def scan(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, spans) for every row of (doc_id, text): all secrets as (start, kind, end), in order.

    ``kind`` is a place in ``KINDS``. Null and empty texts have no spans, and an
    empty table gives no rows.
    """
    found = materialize(find(docs, letter_pairs(docs)), "secret-candidates")
    least = least_gains(found, false_share)
    passes = " OR ".join(f"(c.end - c.start >= {low} AND c.end - c.start < {high} AND c.gain >= {least[k]})"
                         for k, (low, high) in enumerate(zip(LENGTH_CLASSES, (*LENGTH_CLASSES[1:], 1 << 40)), 1)
                         if k in least) or "false"
    return found.selectExpr("doc_id", "array_sort(concat(known, transform(filter(candidates, "
                            f"c -> c.random AND ({passes})), c -> struct(c.start AS start, 3 AS kind, c.end AS end)))) AS spans")


def digest(found: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): the known forms counted and hashed, all spans as text."""
    names = "array('" + "', '".join(KINDS) + "')"
    written = f"array_join(transform({{}}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(spans, s -> s.kind = {k})) AS LONG) AS n_{KINDS[k]}" for k in range(3)]
    return found.selectExpr("doc_id", *counts, f"sha2({written.format('filter(spans, s -> s.kind < 3)')}, 256) AS base_sha256",
                            f"{written.format('spans')} AS spans")
