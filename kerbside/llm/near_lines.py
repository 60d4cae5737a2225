"""Removing lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import (BUCKET_ROWS, FILTER_BITS, bucket_links, bucket_rows, bucket_slots, compare_groups, components,
                                 jaccard, seen_bits, without_repeats)
from kerbside.llm.texts import Texts, blocks, distinct, prefixes, signatures
from kerbside.sources.storage import materialize

SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 5
_BINS = 128


def _lines(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """The lines that have a word, and the text and number of each."""
    lines, bounds = texts.lines()
    some = np.flatnonzero(lines.written())
    owner = np.searchsorted(bounds, some, "right") - 1
    return lines, some, np.stack([owner, some - bounds[owner]])


def near_line_links(docs: DataFrame) -> DataFrame:
    """(a, b) linking the hashes of lines whose signatures agree in a whole band."""
    slots = bucket_slots(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, texts in blocks(batch.column("text")):
                lines, some, _ = _lines(texts)
                ids, first, _ = distinct(lines.hashes()[some])
                kept = some[first]
                sets = signatures(*lines.cut(lines.bounds[kept], lines.bounds[kept + 1]).byte_shingles(), _BINS, BANDS * BAND_ROWS)
                yield prefixes(sets, BANDS, BAND_ROWS).ravel(), np.repeat(ids.view(np.int64), BANDS)

    return bucket_links(docs.select("text").mapInArrow(lambda batches: bucket_rows(found(batches), slots), BUCKET_ROWS))


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(grp, id, weight, shingles) of one copy of each line in ``wanted`` (id, component).

    A filter of fixed size drops most other lines where they are read; the join drops the rest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seen_bits(wanted.select("id")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for _, texts in blocks(batch.column("text")):
                lines, some, _ = _lines(texts)
                ids, first = np.unique(lines.hashes()[some].view(np.int64), return_index=True)
                likely = known[ids & (FILTER_BITS - 1)]
                ids, kept = ids[likely], some[first[likely]]
                yield pa.record_batch([ids, pa.array(
                    [lines.data[lines.bounds[k]:lines.bounds[k + 1]].tobytes() for k in kept], pa.binary())],
                    names=["id", "line"])

    lines = docs.select("text").mapInArrow(rows, "id long, line binary").join(wanted, "id").groupBy("id", "component").agg(
        F.max("line").alias("line"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in blocks(batch.column("line").cast(pa.string())):
                hashes, bounds = part.byte_shingles()
                yield pa.record_batch([*[batch.column(c).slice(row, part.n) for c in ("component", "id")],
                                       np.ones(part.n, np.int64),
                                       pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])],
                                                pa.binary())], names=["grp", "id", "weight", "shingles"])

    return lines.mapInArrow(sets, "grp long, id long, weight long, shingles binary")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_key, lines): the numbers of the lines of each document that another line stands for.

    Lines link if the Jaccard similarity of their character shingles is
    ``similarity`` or more, and of all lines that links join the first, by doc_id and number,
    stays. Lines without a word are left alone. Equal lines are told by 64-bit hashes.
    """
    candidates = materialize(components(near_line_links(docs)), "line-candidates")
    links = materialize(compare_groups(_shingles(docs, candidates), jaccard, similarity), "line-links")
    joined = components(links.selectExpr("id AS a", "root AS b"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                lines, some, (owner, number) = _lines(texts)
                yield pa.record_batch([*[batch.column(c).slice(row, texts.n).take(pa.array(owner)) for c in ("doc_id", "text_key")],
                                       number, lines.hashes()[some].view(np.int64)], names=["doc_id", "text_key", "line", "id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        rows, f"doc_id {kind}, text_key long, line long, id long"), "line-places")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "line")).alias("first")
    by_line = places.groupBy("id").agg(first, F.count("*").alias("n")).join(joined, "id", "left").withColumn(
        "component", F.expr("coalesce(component, id)"))
    by_line = materialize(by_line, "line-firsts")
    best = by_line.groupBy("component").agg(F.min("first").alias("best"), F.sum("n").alias("total")).where("total > 1")
    stays = materialize(by_line.join(best, "component").select("id", "best"), "line-firsts")
    return places.join(stays, "id").where(
        "NOT (best.doc_id <=> doc_id AND best.text_key = text_key AND best.line = line)").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.col("line").cast("int")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs``, all columns, with ``text`` less its repeated lines, and their number as ``removed lines``.

    A document whose lines all stand elsewhere has an empty text. Null texts
    stay null, and rows that repeat an id and text come out once.
    """
    docs = without_repeats(docs)
    gone = materialize(repeated_lines(docs, similarity), "repeated-lines").selectExpr(
        "doc_id AS `its id`", "text_key AS `its key`", "lines AS `repeated lines`")
    joined = docs.join(gone, F.expr("xxhash64(text) = `its key` AND doc_id <=> `its id`"), "left")
    split = joined.withColumn("all lines", F.expr(
        r"CASE WHEN `repeated lines` IS NULL THEN NULL ELSE split(text, '\n') END"))
    text = (r"CASE WHEN `all lines` IS NULL THEN text ELSE array_join(transform(array_except("
            r"sequence(0, size(`all lines`) - 1), `repeated lines`), i -> `all lines`[i]), '\n') END")
    return split.withColumn("text", F.expr(text)).withColumn(
        "removed lines", F.expr("CAST(coalesce(size(`repeated lines`), 0) AS LONG)")).select(
        *[F.col(f"`{c}`") for c in docs.columns], "removed lines")
