"""Near-duplicate embeddings: a neighbour graph refined by NN-descent, and every link within its components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import compare_groups, components
from kerbside.llm.texts import mixed
from kerbside.sources.storage import materialize

SIMILARITY = 0.9
NEIGHBOURS = 20
TREES = 4
LEAF_ROWS = 48
LARGEST_LEAF = 256
BEST_OF_GROUP = 6
PROBES = 1000
TARGET_RECALL = 0.98
FEW_LINKS = 3
LEAST_GAIN = 0.01
MOST_NEIGHBOURS = 160
CELLS = 1_000_000
ROUNDING = 1e-3  # what half precision can take from a cosine in the graph


def vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(id, vec_id, unit): a number for each row, and the vector at length one, in double precision.

    ``unit`` is null for a vector that is null, empty or zero, or has a null or non-finite component.
    """
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("vector"):
                x = np.array(value.as_py() or [], float) if value.is_valid else np.zeros(0)
                largest = np.abs(x).max(initial=0)
                usable = np.isfinite(largest) and largest > 0
                found.append((x / largest / np.linalg.norm(x / largest)).tobytes() if usable else None)
            yield pa.record_batch([batch.column("vec_id"), pa.array(found, pa.binary())], names=["vec_id", "unit"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    numbered = rows.select("vec_id", F.col(vector).cast("array<double>").alias("vector")).mapInArrow(
        scaled, f"vec_id {kind}, unit binary")
    return materialize(numbered.withColumn("id", F.monotonically_increasing_id()), "unit-vectors")


def _matrix(table: pa.Table) -> np.ndarray:
    return np.stack([np.frombuffer(x, float) for x in table["unit"].to_pylist()])


def cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    return _matrix(left) @ _matrix(right).T


def probes(units: DataFrame, similarity: float, count: int = PROBES) -> DataFrame:
    """(id, unit): for each of ``count`` vectors, a made-up one at exactly ``similarity`` to it, in a random direction.

    Their ids are negative. A vector with one component has no such neighbour.
    """
    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("id").to_numpy(), []
            for k, x in zip(ids.tolist(), batch.column("unit").to_pylist()):
                x = np.frombuffer(x, float)
                away = np.random.default_rng(k).standard_normal(len(x))
                away -= (away @ x) * x
                found.append((similarity * x + math.sqrt(1 - similarity ** 2) * away / np.linalg.norm(away)).tobytes()
                             if len(x) > 1 else None)
            yield pa.record_batch([-1 - ids, pa.array(found, pa.binary())], names=["id", "unit"])

    drawn = units.select("id", "unit").orderBy(F.xxhash64("id")).limit(count)
    return drawn.mapInArrow(beside, "id long, unit binary").where("unit IS NOT NULL")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, cut only where ``grp`` or ``part`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in ("grp", "part")], axis=1)
        last = int(np.argmax((keys == keys[-1]).all(axis=1)))
        if last or (held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in ("grp", "part"))):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def meet(members: DataFrame, similarity: float) -> DataFrame:
    """(id, other, similarity, fresh): what the members of each group (grp, part) find in each other.

    ``members`` has ``id``, ``code`` (the vector in half precision), ``fresh`` (new to the group) and ``floor``
    (the similarity that a neighbour must pass to enter its list). Pairs without a fresh side have met before. Each
    member keeps its ``BEST_OF_GROUP`` nearest, and the smallest id that it links with, so that links between
    crowded places survive full lists.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            ids, fresh, floor = (rows[c].to_numpy() for c in ("id", "fresh", "floor"))
            codes = rows["code"].to_pylist()
            width = max(map(len, codes))
            codes = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in codes), np.float16).reshape(len(ids), -1).astype(np.float32)
            keys = np.stack([rows[k].to_numpy() for k in ("grp", "part")], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            sizes = np.diff(np.r_[starts, len(ids)])
            order = np.argsort(sizes)
            order = order[sizes[order] > 1]
            while len(order):
                largest = int(sizes[order[-1]])
                together = max(1, CELLS // largest ** 2)
                groups, order = order[-together:], order[:-together]
                at = starts[groups][:, None] + np.arange(largest)
                inside = np.arange(largest) < sizes[groups][:, None]
                at = np.where(inside, at, 0)
                who, new = ids[at], fresh[at]
                similar = codes[at] @ codes[at].transpose(0, 2, 1)
                able = inside[:, :, None] & inside[:, None, :] & (who[:, :, None] != who[:, None, :]) & (
                    new[:, :, None] | new[:, None, :])
                linked = np.where(able & (similar >= similarity - ROUNDING), who[:, None, :], np.iinfo(np.int64).max)
                smallest = linked.argmin(axis=2)[:, :, None]
                has_link = np.take_along_axis(linked, smallest, 2) < np.iinfo(np.int64).max
                wanted = np.where(able & (similar > floor[at][:, :, None]), similar, -2)
                kept = min(BEST_OF_GROUP, largest - 1)
                best = np.argpartition(-wanted, kept - 1, axis=2)[:, :, :kept]
                chosen = np.concatenate([best, smallest], axis=2)
                good = np.concatenate([np.take_along_axis(wanted, best, 2) > -2, has_link], axis=2)
                group, member, place = np.nonzero(good)
                other = chosen[group, member, place]
                yield pa.record_batch([who[group, member], who[group, other], similar[group, member, other],
                                       pa.array(np.ones(len(group), bool))], names=["id", "other", "similarity", "fresh"])

    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(n, "grp", "part").sortWithinPartitions("grp", "part").mapInArrow(
        compared, "id long, other long, similarity float, fresh boolean")


def _graph(points: DataFrame, pairs: DataFrame, neighbours: int, similarity: float) -> DataFrame:
    """(id, code, near, root): each point's nearest ``neighbours``, and the smallest id that it was seen to link with.

    A list full of near duplicates is saturated and holds twice as many.
    """
    link = similarity - ROUNDING
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = pairs.repartition(n, "id").groupBy("id", "other").agg(
        F.max("similarity").alias("similarity"), F.min("fresh").alias("fresh"))
    lists = once.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(similarity, other, fresh)), false)").alias("near"),
        F.expr(f"min(IF(similarity >= {link}, other, NULL))").alias("root"))
    full = f"size(filter(slice(near, 1, {neighbours}), x -> x.similarity >= {link})) = {neighbours}"
    lists = lists.withColumn("near", F.expr(f"slice(near, 1, IF({full}, {2 * neighbours}, {neighbours}))"))
    return materialize(points.select("id", "code").join(lists, "id", "left"), "neighbours")


def first_graph(points: DataFrame, neighbours: int, similarity: float) -> DataFrame:
    """The graph to start from: neighbours in the leaves of a few random-hyperplane trees, and among some random others.

    ``points`` has ``id`` and ``code``. Vectors of each length have trees of their own.
    """
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes, depths = batch.column("code").to_pylist(), batch.column("depth").to_numpy()
            lengths = np.array([len(x) for x in codes])
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                depth = int(depths[at[0]])
                if length not in planes:
                    planes[length] = np.random.default_rng(length).standard_normal((length // 2, TREES * depth))
                x = np.frombuffer(b"".join(codes[k] for k in at), np.float16).reshape(len(at), -1).astype(float)
                above = (x @ planes[length] > 0).reshape(len(at), TREES, depth)
                drawn = mixed(batch.column("id").to_numpy()[at].view(np.uint64)) & np.uint64((1 << depth) - 1)
                leaf = np.concatenate([above @ (1 << np.arange(depth, dtype=np.int64)), drawn.astype(np.int64)[:, None]], axis=1)
                leaf += (np.arange(TREES + 1, dtype=np.int64) << 36) + (length << 40)
                rows = pa.array(np.repeat(at, TREES + 1))
                yield pa.record_batch([leaf.ravel(), *[batch.column(c).take(rows) for c in ("id", "code")]],
                                      names=["grp", "id", "code"])

    depths = materialize(points.groupBy(F.length("code").alias("bytes")).agg(
        F.expr(f"CAST(greatest(0, ceil(log2(count(*) / {LEAF_ROWS}))) AS INT)").alias("depth")), "tree-depths")
    members = points.join(depths, F.length("code") == F.col("bytes")).select("id", "code", "depth").mapInArrow(
        leaves, "grp long, id long, code binary")
    sizes = materialize(members.groupBy("grp").agg(F.count("*").alias("n")).where(f"n > {LARGEST_LEAF}"), "leaf-sizes")
    dealt = members.join(sizes, "grp", "left").selectExpr(
        "grp", "id", "code", "true AS fresh", "-2F AS floor",
        f"pmod(xxhash64(id, grp), coalesce(CAST(ceil(n / {LARGEST_LEAF}) AS BIGINT), 1L)) AS part")
    return _graph(points, meet(dealt, similarity), neighbours, similarity)


def descend(graph: DataFrame, neighbours: int, similarity: float, turn: int, anew: bool = False) -> DataFrame:
    """One round of NN-descent: the neighbours of each vector, in both directions, meet and keep their nearest.

    Only pairs with a neighbour that the last round brought are compared, or all if ``anew``. A vector that many
    others name takes part with its own list and a random choice of as many of those, drawn anew for each ``turn``.
    """
    listed = graph.selectExpr("id AS grp", "explode(near) AS x").selectExpr("grp", "x.other AS id", f"x.fresh OR {anew} AS fresh", "x.similarity")
    back = listed.selectExpr("id AS grp", "struct(grp AS id, fresh) AS x", f"xxhash64(grp, id, {turn}) AS luck")
    back = back.groupBy("grp", F.expr(f"pmod(luck, {8 * neighbours})").alias("slot")).agg(
        F.min_by("x", "luck").alias("x"), F.min("luck").alias("luck"))
    back = back.groupBy("grp").agg(F.expr(
        f"slice(sort_array(collect_list(struct(luck, x))), 1, {neighbours})").alias("drawn")).selectExpr(
        "grp", "explode(drawn.x) AS x").selectExpr("grp", "x.id", "x.fresh")
    members = listed.select("grp", "id", "fresh").unionByName(back).unionByName(
        graph.selectExpr("id AS grp", "id", "false AS fresh")).groupBy("grp", "id").agg(F.max("fresh").alias("fresh"))
    points = graph.selectExpr("id", "code", f"IF(size(near) >= {neighbours}, element_at(near, -1).similarity, -2F) AS floor")
    met = meet(members.join(points, "id").withColumn("part", F.lit(0)), similarity)
    before = listed.selectExpr("grp AS id", "id AS other", "similarity", "false AS fresh")
    return _graph(graph, met.unionByName(before), neighbours, similarity)


def recall(graph: DataFrame, similarity: float) -> float | None:
    """The share of the probes in ``graph`` that found a link, or None if that cannot be measured.

    Each was put at the least similarity that counts, so true links are found at least as often. Probes with
    more than ``FEW_LINKS`` lie in crowded places, where one is easily found; they do not count.
    """
    links = F.expr(f"coalesce(size(filter(near, x -> x.similarity >= {similarity - ROUNDING})), 0)")
    return graph.where("id < 0").select(links.alias("n")).where(f"n <= {FEW_LINKS}").agg(
        F.avg(F.expr("IF(n > 0, 1, 0)"))).first()[0]


def linked_graph(units: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links between vectors of ``units`` (id, unit) that join all near duplicates, as far as the audit can tell.

    Rounds of descent go on until enough of the probes have found their vector. When a round brings little and the
    audit still falls short, all lists double. Raises a ``RuntimeError`` if it does so with lists of ``MOST_NEIGHBOURS``.
    """
    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(x, float).astype(np.float16).tobytes() for x in batch.column("unit").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(codes, pa.binary())], names=["id", "code"])

    points = materialize(units.select("id", "unit").unionByName(probes(units, similarity)).mapInArrow(
        halved, "id long, code binary"), "points")
    neighbours, turn = NEIGHBOURS, 0
    graph = first_graph(points, neighbours, similarity)
    seen, share, stuck = graph.select("id", "root"), recall(graph, similarity), False
    while not turn or (share is not None and share < TARGET_RECALL):
        if neighbours > MOST_NEIGHBOURS:
            raise RuntimeError(f"only {share:.1%} of the probes found their vector among {neighbours // 2} neighbours")
        turn += 1
        graph = descend(graph, neighbours, similarity, turn, stuck)
        seen, before, share = seen.unionByName(graph.select("id", "root")), share, recall(graph, similarity)
        stuck = None not in (before, share) and share < min(TARGET_RECALL, before + LEAST_GAIN)
        neighbours *= 2 if stuck else 1
    near = graph.selectExpr("id AS a", "explode(near) AS x").where(f"x.similarity >= {similarity - ROUNDING}")
    return near.selectExpr("a", "x.other AS b").unionByName(seen.where("root IS NOT NULL").toDF("a", "b"))


def near_vectors(rows: DataFrame, vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: its links at ``similarity`` or more by cosine.

    ``component_id`` is the smallest vec_id that links reach. Vectors without a
    direction (see ``vectors``), or of another length, link with nothing; repeated rows link
    with each other. Equal vectors go through the search as one. The graph only says which vectors may belong
    together: within each of its components all pairs are compared in double precision.
    """
    everything = vectors(rows, vector).withColumn("its_key", F.md5("unit"))
    units = materialize(everything.where("unit IS NOT NULL").groupBy("its_key").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.first("unit").alias("unit")), "distinct-vectors")
    members = components(linked_graph(units, similarity)).join(units, "id").selectExpr(
        "component AS grp", "id", "weight", "unit")
    found = materialize(compare_groups(members, cosines, similarity), "vector-links")
    joined = components(found.selectExpr("id AS a", "root AS b"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = units.drop("unit").join(joined, "id", "left").join(links, "id", "left").selectExpr(
        "its_key", "coalesce(component, id) AS component", "coalesce(links, 0L) + weight - 1 AS n_links").where("n_links > 0")
    placed = materialize(everything.select("its_key", "vec_id").join(classes, "its_key", "left"), "vector-places")
    names = materialize(placed.where("component IS NOT NULL").groupBy("component").agg(
        F.min("vec_id").alias("component_id")), "vector-components")
    return placed.join(names, "component", "left").selectExpr(
        "vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept")
