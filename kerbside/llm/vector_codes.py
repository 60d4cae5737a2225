"""Compressing vectors to a few bytes: one codebook for each part of a vector, searched by Orchard's method."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.storage import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """(vec_id, label, whole): each usable vector in whole numbers, ``floor(scale * x)``, as little-endian 32-bit ones.

    Vectors that are null or hold a null or non-finite component are left out.
    Components beyond a bound, about 260,000 for 64 of them at scale 256, count
    as the bound, so that sums of squares stay exact in 64 bits.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # a null becomes NaN
            ends = np.cumsum(lengths)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            usable = (bad[ends] == bad[ends - lengths]) & column.is_valid().to_numpy(zero_copy_only=False)
            bound = math.isqrt(2**62 // (16 * max(parts, int(lengths.max(initial=0)))))
            numbers = np.floor(np.clip(np.nan_to_num(values) * scale, -bound, bound - 1)).astype("<i4").tobytes()
            found = [numbers[4 * (end - n):4 * end] for n, end in zip(lengths[usable].tolist(), ends[usable].tolist())]
            kept = batch.filter(pa.array(usable))
            yield pa.record_batch([kept.column("vec_id"), kept.column("label"), pa.array(found, pa.binary())],
                                  names=["vec_id", "label", "whole"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.select("vec_id", "label", F.col(vector).cast("array<double>").alias("vector")).mapInArrow(
        whole, f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole binary")


def _cut(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors of a column as (part, row, position); zeros follow a vector shorter than all parts together."""
    size = 4 * parts * width
    data = b"".join(x.ljust(size, b"\0") for x in column.to_pylist())
    return np.frombuffer(data, "<i4").reshape(-1, parts, width).transpose(1, 0, 2).astype(np.int64)


class Codebook:
    """The entries for one part of the vectors, with every entry's neighbours sorted by their distance to it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.distances = np.take_along_axis(between, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) nearest to each point; of equally near entries the first.

        Orchard's search, for all points side by side: each walks along the
        neighbours of the best entry so far and jumps to the list of a better one
        as soon as it meets it. What it has measured is marked and not measured
        again. It stops at neighbours more than twice as far from the entry as the
        point is: by the triangle inequality none of them can be as near.
        """
        best = np.zeros(len(points), np.int64)
        least = ((points - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        active, at = np.arange(len(points)), np.zeros(len(points), np.int64)
        while len(active):
            own = best[active]
            going = self.distances[own, at] <= 4 * least[active]
            active, at, own = active[going], at[going], own[going]
            met = self.neighbours[own, at]
            new = ~visited[active, met]
            rows, entries = active[new], met[new]
            visited[rows, entries] = True
            distance = ((points[rows] - self.entries[entries]) ** 2).sum(axis=1)
            better = (distance < least[rows]) | ((distance == least[rows]) & (entries < best[rows]))
            best[rows[better]], least[rows[better]] = entries[better], distance[better]
            at += 1
            at[np.flatnonzero(new)[better]] = 0
            left = at < len(self.entries)
            active, at = active[left], at[left]
        return best, least


def first_entries(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """(part, entry, position): the parts of the vectors with the smallest ids."""
    width = -(-(vectors.agg(F.max(F.length("whole"))).first()[0] or 0) // (4 * parts)) or 1
    first = vectors.select("vec_id", "whole").orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).toArrow()
    return _cut(first["whole"].combine_chunks(), parts, width)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay.

    Tasks send one sum for each number in the codebooks, so the driver gets as much for any number of vectors.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, points in enumerate(_cut(batch.column("whole"), parts, width)):
                entry, _ = codebooks[part].nearest(points)
                np.add.at(total[part], entry, np.column_stack([points, np.ones(len(points), np.int64)]))
        yield pa.record_batch([np.arange(total.size), total.ravel()], names=["place", "total"])

    sums = vectors.select("whole").mapInArrow(add_up, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[sums["place"].to_numpy()] = sums["total"].to_numpy()
    total = total.reshape(parts, entries, width + 1)
    return np.where(total[:, :, -1:] > 0, total[:, :, :-1] // np.maximum(total[:, :, -1:], 1), books)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for ``whole_vectors``; at most 256 entries a part, so that a code is a byte."""
    books = first_entries(vectors, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the nearest entry of each part, a byte each, and the squared distances summed."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        for batch in batches:
            cut = _cut(batch.column("whole"), len(books), books.shape[2])
            entry, distance = zip(*(book.nearest(points) for book, points in zip(codebooks, cut)))
            code = [row.tobytes() for row in np.stack(entry, axis=1).astype(np.uint8)]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.binary()), sum(distance)],
                                  names=["vec_id", "label", "code", "error"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.mapInArrow(codes, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def compress(rows: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes and errors of all usable vectors in ``rows`` (vec_id, label, ``vector``), with ``label_error``, and the codebooks.

    ``label_error`` sums the errors of all vectors with the same label, null
    ones together (null if that passes 64 bits). Repeated rows are vectors of their own. Vectors of unlike
    lengths are compared as if zeros followed the shorter ones. A table without
    usable vectors gives no rows and empty codebooks.
    """
    vectors = materialize(whole_vectors(rows, vector, parts=parts), "whole-vectors")
    books = learn(vectors, parts, entries, rounds)
    codes = materialize(encode(vectors, books), "vector-codes")
    labels = materialize(codes.groupBy(F.col("label").alias("its label")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, F.expr("label <=> `its label`")).drop("its label"), books
