"""Comparing the members of groups pair by pair, and joining linked rows into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.storage import materialize

BLOCK_ROWS = 1024
FILTER_BITS = 1 << 25


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links reach.

    Union-find as joins: each round hooks every id to its smallest neighbour
    below it, then follows each parent to its own parent. Rounds grow with the
    logarithm of the longest chain. Each round is a written table, so a lost
    executor costs one round at most. Null ids and links to itself are ignored.
    """
    edges = materialize(
        links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while True:
        parents = materialize(edges.groupBy("a").agg(F.min("b").alias("parent"), F.count("b").alias("n")), "parents")
        above = parents.selectExpr("a AS parent", "parent AS top")
        climbed = parents.join(above, "parent", "left").selectExpr(
            "a", "coalesce(top, parent) AS b", "top IS NOT NULL AS moved")
        hooked = edges.join(parents.where("n > 1").drop("n"), "a").where("b <> parent").selectExpr(
            "greatest(b, parent) AS a", "least(b, parent) AS b", "true AS moved")
        rounds = materialize(climbed.unionByName(hooked).groupBy("a", "b").agg(F.max("moved").alias("moved")), "links")
        edges = rounds.drop("moved")
        if rounds.where("moved").isEmpty():
            break
    return edges.selectExpr("a AS id", "b AS component").unionByName(
        edges.selectExpr("b AS id", "b AS component").distinct())


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, over the borders of batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            key = tuple(columns[start])
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def compare_groups(members: DataFrame, score: Callable[[pa.Table, pa.Table], np.ndarray], threshold: float,
                   chance: Callable[[np.ndarray], np.ndarray] | None = None, block: int = BLOCK_ROWS) -> DataFrame:
    """Compare all pairs within each group; (id, root, links, expected), to be summed over rows of one id.

    ``members`` has ``grp`` and ``id`` (long), ``weight`` (rows that the member
    stands for) and what ``score`` needs: it gets the members of two blocks and
    returns the matrix of their similarities. A group larger than ``block`` is
    dealt into blocks and each pair of blocks is a task's unit of work, so no
    task holds a group and no pair becomes a row. ``links`` is the weight of a
    member's partners at ``threshold`` or more, ``root`` the smallest id that
    links within the unit reach, and ``expected`` the sum of ``chance`` over the
    similarities of those partners.
    """
    sizes = members.groupBy("grp").agg(F.ceil(F.count("id") / block).alias("parts")).where(
        "parts > 1")
    large = materialize(sizes, "group-sizes")
    dealt = members.join(large, "grp", "left").withColumn("parts", F.expr("coalesce(parts, 1L)"))
    dealt = dealt.withColumn("part", F.expr("pmod(xxhash64(id), parts)")).withColumn(
        "other", F.expr("explode(sequence(0L, parts - 1))"))
    dealt = dealt.selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high").drop("parts", "other")
    keys = ["grp", "low", "high"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = []
        held = 0
        for rows in runs(batches, keys):
            part, low = rows["part"].to_numpy(), rows["low"][0].as_py()
            same = low == rows["high"][0].as_py()
            left = rows if same else rows.filter(pa.array(part == low))
            right = rows if same else rows.filter(pa.array(part != low))
            if not left.num_rows or not right.num_rows or (same and rows.num_rows < 2):
                continue
            similar = score(left, right)
            near = similar >= threshold
            if same:
                np.fill_diagonal(near, False)
            likely = np.where(near, chance(similar), 0.0) if chance else near
            a, b = left["id"].to_numpy(), right["id"].to_numpy()
            wa, wb = left["weight"].to_numpy(), right["weight"].to_numpy()
            root_a, root_b = _roots(near, a, b)
            found.append([a, root_a, near @ wb, likely @ wb])
            if not same:
                found.append([b, root_b, near.T @ wa, likely.T @ wa])
            held += len(a) + len(b)
            if held > 20_000:
                yield _found(found)
                found, held = [], 0
        if found:
            yield _found(found)

    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(n, *keys).sortWithinPartitions(*keys).mapInArrow(
        compared, "id long, root long, links long, expected double")


BUCKET_ROWS = "slot long, singles binary, pairs binary"
CHUNK_ROWS = 300_000


def bucket_slots(spark: SparkSession) -> int:
    """How many slots to deal buckets into: several for each shuffle partition, so that these fill evenly."""
    return 1 << (16 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()


def _by_bucket(buckets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct buckets and the smallest id in each, and (a, b) linking every other id to that one."""
    order = np.argsort(buckets)
    buckets, ids = buckets[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = buckets[1:] != buckets[:-1]
    starts = np.flatnonzero(new)
    roots = np.minimum.reduceat(ids, starts) if len(ids) else ids
    owners = roots[np.cumsum(new) - 1] if len(ids) else ids
    other = ids != owners
    return buckets[starts], roots, ids[other], owners[other]


def bucket_rows(found: Iterator[tuple[np.ndarray, np.ndarray]], slots: int) -> Iterator[pa.RecordBatch]:
    """What a task sends on about (buckets, ids), for ``bucket_links``: one id for each bucket, and the links it has seen.

    However many of its ids share a bucket, one goes on with the bucket; the others are linked to it here. What
    goes to one slot travels as one row.
    """
    def sent(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        buckets, roots, a, b = _by_bucket(*map(np.concatenate, zip(*held)))
        columns = []
        for key, left, right in ((buckets, buckets, roots), (a, a, b)):
            slot = key & (slots - 1)
            order = np.argsort(slot)
            data = np.stack([left[order], right[order]], axis=1).tobytes()
            ends = 16 * np.searchsorted(slot[order], np.arange(slots + 1))
            columns.append(pa.array([data[x:y] for x, y in zip(ends.tolist(), ends[1:].tolist())], pa.binary()))
        filled = pa.array([len(x) + len(y) > 0 for x, y in zip(*(c.to_pylist() for c in columns))])
        return pa.record_batch([pa.array(np.arange(slots)), *columns], names=["slot", "singles", "pairs"]).filter(filled)

    held, count = [], 0
    for buckets, ids in found:
        held.append((buckets, ids))
        count += len(ids)
        if count >= CHUNK_ROWS:
            yield sent(held)
            held, count = [], 0
    if count:
        yield sent(held)


def bucket_links(rows: DataFrame) -> DataFrame:
    """(a, b) linking all ids that share a bucket, from ``bucket_rows``: a star for each bucket, never all pairs."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.columns[1:] for batch in batches if batch.num_rows]
        if not held:
            return
        singles, pairs = (np.frombuffer(b"".join(x for column in columns for x in column.to_pylist()), np.int64).reshape(-1, 2)
                          for columns in zip(*held))
        _, _, a, b = _by_bucket(singles[:, 0], singles[:, 1])
        both = np.unique(np.concatenate([pairs, np.stack([a, b], axis=1)]), axis=0)
        yield pa.record_batch([both[:, 0].copy(), both[:, 1].copy()], names=["a", "b"])

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "slot").mapInArrow(links, "a long, b long")


def seen_bits(ids: DataFrame) -> np.ndarray:
    """Packed bits of the ``FILTER_BITS`` places that the ids (any hashes) fall on; as large for any number of ids."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            seen[batch.column(0).to_numpy() & (FILTER_BITS - 1)] = True
        yield pa.record_batch([pa.array([np.packbits(seen).tobytes()], pa.binary())], names=["bits"])

    total = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in ids.coalesce(8).mapInArrow(bits, "bits binary").toLocalIterator():
        total |= np.frombuffer(row[0], np.uint8)
    return total


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one of the rows that have the same ``doc_id`` and ``text``; only rows that repeat are shuffled whole."""
    key = F.xxhash64("text")
    again = materialize(docs.groupBy("doc_id", key.alias("text_key")).count().where("count > 1").selectExpr(
        "doc_id AS its_id", "text_key"), "repeated-rows")
    if again.isEmpty():
        return docs
    docs, again = docs.alias("document"), again.alias("again")
    same = F.expr("document.doc_id <=> again.its_id AND xxhash64(document.text) = again.text_key")
    return docs.join(again, same, "left_anti").unionByName(
        docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def _found(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    ids, roots, links, expected = (np.concatenate(x) for x in zip(*parts))
    kept = links > 0
    return pa.record_batch([ids[kept], roots[kept], links[kept].astype(np.int64), expected[kept].astype(float)],
                           names=["id", "root", "links", "expected"])


def _roots(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links reach, for the rows and the columns of ``near``."""
    top = np.iinfo(np.int64).max
    root_a, root_b = a.copy(), b.copy()
    while True:
        new_a = np.minimum(root_a, np.where(near, root_b[None, :], top).min(axis=1))
        new_b = np.minimum(root_b, np.where(near, new_a[:, None], top).min(axis=0))
        if (new_a == root_a).all() and (new_b == root_b).all():
            return root_a, root_b
        root_a, root_b = new_a, new_b


def jaccard(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Exact Jaccard similarities between the ``shingles`` (distinct 64-bit hashes as bytes) of two tables."""
    same = left is right
    sets = [[np.frombuffer(x, np.uint64) for x in t["shingles"].to_pylist()] for t in ((left,) if same else (left, right))]
    sizes = [np.array([len(x) for x in s]) for s in sets]
    known, at = np.unique(np.concatenate([x for s in sets for x in s]), return_inverse=True)
    sides = [(np.repeat(np.arange(len(s)), s), x) for s, x in zip(sizes, np.split(at, [sizes[0].sum()]))]
    if same:
        common = np.bincount(at, minlength=len(known)) > 1
    else:
        common = np.isin(np.arange(len(known)), sides[0][1]) & np.isin(np.arange(len(known)), sides[1][1])
    place, width = np.cumsum(common) - 1, int(common.sum())
    shared = np.zeros((len(sets[0]), len(sets[-1])))
    for start in range(0, width, 4096):
        tables = []
        for rows, columns in sides:
            inside = common[columns] & (place[columns] >= start) & (place[columns] < start + 4096)
            table = np.zeros((shared.shape[len(tables)], min(4096, width - start)), np.float32)
            table[rows[inside], place[columns[inside]] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[-1].T
    return shared / np.maximum(sizes[0][:, None] + sizes[-1][None, :] - shared, 1)
