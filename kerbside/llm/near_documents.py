"""Near-duplicate documents: a MinHash LSH forest over word shingles, with every match verified exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import (BUCKET_ROWS, FILTER_BITS, bucket_links, bucket_rows, bucket_slots, compare_groups, components,
                                 jaccard, seen_bits, without_repeats)
from kerbside.llm.texts import blocks, mixed, prefixes, signatures, sums
from kerbside.sources.storage import materialize

SIMILARITY = 0.8
TREES = 32
DEPTHS = (10, 8, 6, 5, 4)
BINS = 512
TARGET_RECALL = 0.995


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, low, high, signature): two hashes that equal texts share, word by word, and a MinHash signature.

    Texts without words (null ones too) have a null signature.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                hashes, bounds = texts.word_shingles()
                sets = signatures(hashes, bounds, BINS, TREES * DEPTHS[0]).astype(np.uint16)
                keys = [sums(mixed(hashes + np.uint64(k)), bounds).view(np.int64) for k in (1, 2)]
                some = np.diff(bounds) > 0
                yield pa.record_batch([
                    *[batch.column(c).slice(row, texts.n) for c in ("doc_id", "text_key")], *keys,
                    pa.array([s.tobytes() if x else None for s, x in zip(sets, some)], pa.binary())],
                    names=["doc_id", "text_key", "low", "high", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        rows, f"doc_id {kind}, text_key long, low long, high long, signature binary")


def forest_links(classes: DataFrame, depth: int) -> DataFrame:
    """(a, b) linking ids whose signatures share the first ``depth`` values in any tree."""
    slots = bucket_slots(classes.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
                yield prefixes(table.reshape(batch.num_rows, -1), TREES, depth).ravel(), np.repeat(batch.column("id").to_numpy(), TREES)

    return bucket_links(classes.select("id", "signature").mapInArrow(lambda batches: bucket_rows(found(batches), slots), BUCKET_ROWS))


def match_chance(similarity: np.ndarray, depth: int) -> np.ndarray:
    """The chance that a pair of this similarity shares a prefix of ``depth`` in some tree."""
    return 1 - (1 - np.clip(similarity, 0, 1) ** depth) ** TREES


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(grp, id, weight, shingles) of the documents in ``wanted`` (grp, id, weight, its_id, its_key).

    A filter of fixed size drops most other documents where they are read; the join drops the rest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seen_bits(wanted.select("its_key")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(known[batch.column("text_key").to_numpy() & (FILTER_BITS - 1)]))
            for row, part in blocks(batch.column("text")):
                hashes, bounds = part.word_shingles()
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([*[batch.column(c).slice(row, part.n) for c in ("doc_id", "text_key")],
                                       pa.array(sets, pa.binary())], names=["doc_id", "text_key", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    likely = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        rows, f"doc_id {kind}, text_key long, shingles binary")
    return likely.join(wanted, F.expr("text_key = its_key AND doc_id <=> its_id")).select("grp", "id", "weight", "shingles")


def share_found(links: DataFrame) -> float | None:
    """The share of all links that ``links`` holds, or None without any; ``expected`` counts those missed too.

    Each group counts once, so that one large group does not decide for all others.
    """
    groups = links.groupBy("root").agg((F.sum("links") / F.sum("expected")).alias("share"))
    return groups.agg(F.avg("share")).first()[0]


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, target: float = TARGET_RECALL) -> DataFrame:
    """(doc_id, text_key, class_id, n_links, kept) for every distinct row of (doc_id, text).

    Two documents link if the Jaccard similarity of their five-word shingles
    is ``similarity`` or more; ``n_links`` counts a document's links, copies included, and
    ``class_id`` is the smallest doc_id that links reach. One document of each class is ``kept``.
    Texts equal word by word are compared once. A text of fewer than five words
    is one shingle; documents without words link with nothing. Rows that repeat an id and text count once.

    The forest matches long prefixes first, which alone would miss some links. The similarities of the verified
    links tell how many; until ``target`` is reached, the prefixes get shorter. Groups that shorter prefixes
    leave as they were are not compared again.
    """
    docs = without_repeats(docs.select("doc_id", "text"))
    described = materialize(describe(docs), "near-signatures")
    classes = materialize(described.where("signature IS NOT NULL").groupBy("low", "high").agg(
        F.count("*").alias("weight"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"),
        F.first("signature").alias("signature")).withColumn("id", F.monotonically_increasing_id()), "near-classes")
    found = before = None
    for depth in DEPTHS:
        grouped = materialize(components(forest_links(classes, depth)), "near-candidates")
        sizes = materialize(grouped.groupBy("component").count(), "near-sizes")
        grown = sizes if before is None else sizes.join(before, ["component", "count"], "left_anti")
        wanted = materialize(classes.join(grouped.join(grown, "component"), "id").selectExpr(
            "component AS grp", "id", "weight", "first.doc_id AS its_id", "first.text_key AS its_key"), "near-wanted")
        links = compare_groups(_shingles(docs, wanted), jaccard, similarity,
                               lambda s, d=depth: 1 / match_chance(np.maximum(s, similarity), d))
        if before is not None:
            links = links.unionByName(found.join(wanted, "id", "left_anti"))
        found, before = materialize(links, "near-links"), sizes
        if match_chance(similarity, depth) >= target or (share_found(found) or 0) >= target:
            break
    joined = components(found.selectExpr("id AS a", "root AS b"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = materialize(classes.drop("signature").join(joined, "id", "left").join(links, "id", "left").selectExpr(
        "low", "high", "first", "coalesce(component, id) AS component", "weight - 1 + coalesce(links, 0) AS n_links"),
        "near-classes")
    firsts = materialize(by_class.groupBy("component").agg(F.min("first").alias("winner")), "near-firsts")
    result = described.drop("signature").join(
        materialize(by_class.join(firsts, "component").drop("first", "component"), "near-classes"), ["low", "high"], "left")
    return result.selectExpr(
        "doc_id", "text_key", "CASE WHEN winner IS NULL THEN doc_id ELSE winner.doc_id END AS class_id",
        "coalesce(n_links, 0L) AS n_links",
        "winner IS NULL OR (winner.doc_id <=> doc_id AND winner.text_key = text_key) AS kept")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs``, all columns, with one document of each class of near duplicates."""
    gone = near_groups(docs, similarity).where("NOT kept").selectExpr("doc_id AS its_id", "text_key AS its_key")
    return without_repeats(docs).alias("document").join(materialize(gone, "near-duplicates").alias("gone"), F.expr(
        "xxhash64(document.text) = gone.its_key AND document.doc_id <=> gone.its_id"), "left_anti")
