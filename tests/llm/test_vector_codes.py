"""Codes and codebooks against a plain search of all entries."""

from __future__ import annotations

import math

import numpy as np

from kerbside.llm import vector_codes


def brute_force(vectors, parts, entries, rounds):
    whole = np.floor(256 * vectors).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        apart = ((whole.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part in range(parts if left else 0):
            for entry in set(codes[part].tolist()):
                members = whole[codes[part] == entry, part]
                books[part, entry] = [math.floor(x) for x in members.sum(axis=0) / len(members)]
    return codes.T.astype(np.uint8), apart.min(axis=2).sum(axis=0), books


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    # Few distinct values, so that many entries are equally near.
    vectors = np.concatenate([rng.integers(-3, 4, (300, 12)) / 8, rng.standard_normal((200, 12))])
    rows = [(k, v.tolist(), k % 3 or None, "x") for k, v in enumerate(vectors)]
    rows += [(900, None, 1, "x"), (901, [None] * 12, 1, "x"), (902, [math.nan] * 12, 1, "x"), (903, [math.inf] + [0.0] * 11, None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    found, books = vector_codes.compress(table, parts=4, entries=20)
    codes, errors, want = brute_force(vectors, 4, 20, 2)
    assert (books == want).all()
    got = {r.vec_id: r for r in found.collect()}
    assert sorted(got) == list(range(500))
    assert all(got[k].code == codes[k].tobytes() and got[k].error == errors[k] for k in got)
    assert all(r.label_error == sum(errors[k] for k in got if (k % 3 or None) == r.label) for r in got.values())


def test_odd_vectors(spark):
    rows = [(2, [0.5], 1), (1, [], 1), (3, [1e30, -1e30], 2), (3, [1e30, -1e30], 2)]
    found, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=2)
    assert books.shape == (2, 4, 1) and [r.error for r in found.collect()] == [0] * 4
    none, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int"))
    assert none.count() == 0 and books.size == 0


def test_search_skips_most_entries():
    rng = np.random.default_rng(2)
    centres = rng.integers(-10_000, 10_000, (64, 2))
    book = vector_codes.Codebook(centres)
    points = centres[rng.integers(0, 64, 500)] + rng.integers(-50, 50, (500, 2))
    entry, distance = book.nearest(points)
    apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
