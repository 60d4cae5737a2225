"""Exact duplicates by block naming: equal texts get equal numbers, and no others do, without hashing them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.texts import blocks
from kerbside.sources.storage import materialize

BLOCK_BYTES = 4096
_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True


def _with_local_names(owners: list[pa.Array], names: list[str], bounds: np.ndarray, keys: pa.Array, base: int) -> pa.RecordBatch:
    """A row for each owner, with the local names of its ``keys``, and then one for each distinct key, with its own.

    Copies within a task so share one key, and each local name occurs once in the table.
    """
    encoded = pc.dictionary_encode(keys)
    distinct = len(encoded.dictionary)
    parts = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(encoded.indices.to_numpy().astype(np.int64) + base))
    none = [pa.nulls(distinct, x.type) for x in (*owners, parts)]
    local = pa.concat_arrays([pa.nulls(len(parts), pa.int64()), pa.array(base + np.arange(distinct))])
    key = pa.concat_arrays([pa.nulls(len(parts), pa.binary()), encoded.dictionary.cast(pa.binary())])
    return pa.record_batch([*map(pa.concat_arrays, zip((*owners, parts), none)), local, key], names=[*names, "parts", "local", "key"])


def _first_name() -> int:
    return TaskContext.get().partitionId() << 40


def text_blocks(docs: DataFrame, block: int = BLOCK_BYTES) -> DataFrame:
    """(row, doc_id, chars, digest, parts, local, key): each row's blocks by local name, and the distinct blocks themselves.

    ``row`` numbers the rows. Texts are compared without white space. ``digest`` is the SHA-256 of what is
    left, ``chars`` the length of the whole text. The last block of a text may be shorter.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = _first_name()
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                written = ~_WHITE[texts.data]
                data = texts.data[written]
                ends = np.concatenate([[0], np.cumsum(written)])[texts.bounds]
                letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.bounds]
                lengths = np.diff(ends)
                counts = np.maximum(-(-lengths // block), 1)
                owned = np.concatenate([[0], np.cumsum(counts)])
                starts = np.repeat(ends[:-1], counts) + (np.arange(owned[-1]) - np.repeat(owned[:-1], counts)) * block
                offsets = np.append(starts, len(data)).astype(np.int64)
                keys = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield _with_local_names([*[batch.column(c).slice(first, texts.n) for c in ("row", "doc_id")], pa.array(np.diff(letters)),
                                         pa.array(digests, pa.binary())], ["row", "doc_id", "chars", "digest"], owned, keys, base)
                base += len(keys)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        cut, f"row long, doc_id {kind}, chars long, digest binary, parts array<long>, local long, key binary")


def adjacent_pairs(named: DataFrame) -> DataFrame:
    """(row, parts, local, key): the names of each row two by two, by local name, and the distinct pairs.

    The last of an odd number stands alone, as a pair with -1.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = _first_name()
        for batch in batches:
            names = batch.column("names")
            lengths = names.value_lengths().to_numpy()
            owned = np.concatenate([[0], np.cumsum((lengths + 1) // 2)])
            pairs = np.full((owned[-1], 2), -1, "<i8")
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            pairs[np.repeat(owned[:-1], lengths) + place // 2, place % 2] = names.flatten().to_numpy()
            keys = pa.Array.from_buffers(pa.binary(16), len(pairs), [None, pa.py_buffer(pairs)]).cast(pa.binary())
            yield _with_local_names([batch.column("row")], ["row"], owned, keys, base)
            base += len(keys)

    return named.select("row", "names").mapInArrow(pair, "row long, parts array<long>, local long, key binary")


def number_keys(keys: DataFrame) -> DataFrame:
    """(local, name) for (local, key): equal keys share a whole number and different ones never do.

    Keys are sorted within each partition and counted, so that the partition and the place make the name.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = _first_name() - 1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key")
            new = np.ones(batch.num_rows, np.int64)
            new[0] = key[0].as_py() != last
            new[1:] = pc.not_equal(key.slice(1), key.slice(0, len(key) - 1)).to_numpy(zero_copy_only=False)
            names = name + np.cumsum(new)
            yield pa.record_batch([batch.column("local"), pa.array(names)], names=["local", "name"])
            name, last = int(names[-1]), key[-1].as_py()

    n = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(n, "key").sortWithinPartitions("key").mapInArrow(number, "local long, name long")


def _renamed(step: DataFrame) -> DataFrame:
    """(row, names): each row's parts in order, by the names that all tasks share."""
    named = number_keys(step.where("key IS NOT NULL").select("local", "key"))
    places = step.where("row IS NOT NULL").select("row", F.posexplode("parts").alias("at", "local"))
    return materialize(places.join(named, "local").groupBy("row").agg(
        F.expr("transform(array_sort(collect_list(struct(at, name))), x -> x.name) AS names")), "block-names")


def text_names(cut: DataFrame) -> DataFrame:
    """(row, level, name): the same (level, name) for rows whose parts are equal, and for no others.

    Blocks are named first, then pairs of neighbouring names, until each text has a
    single one. A text twice as long takes one more level, of half as many names.
    """
    done, level = [], 0
    while True:
        named = _renamed(cut)
        done.append(named.where("size(names) = 1").selectExpr("row", f"{level} AS level", "names[0] AS name"))
        longer = named.where("size(names) > 1")
        if longer.isEmpty():
            break
        cut, level = materialize(adjacent_pairs(longer), "name-pairs"), level + 1
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    return names


def exact_groups(docs: DataFrame, block: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_digest) for every row of (doc_id, text), whatever other columns it has.

    Texts are equal if only white space sets them apart; null counts as empty.
    Of equal texts the longest stays, counted in characters with white space,
    then the one with the smallest doc_id (null last). Of repeated rows one is kept.
    An empty table gives no rows.
    """
    cut = materialize(text_blocks(docs, block), "text-blocks")
    known = cut.where("row IS NOT NULL").select("row", "doc_id", "chars", "digest")
    named = materialize(known.join(text_names(cut), "row"), "text-names")
    groups = materialize(named.groupBy("level", "name").agg(
        F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size")).where("group_size > 1"), "equal-texts")
    return named.join(groups, ["level", "name"], "left").selectExpr(
        "doc_id", "CASE WHEN first IS NULL THEN doc_id ELSE first.doc_id END AS keep_id", "coalesce(group_size, 1L) AS group_size",
        "first IS NULL OR first.row = row AS kept", "digest AS text_digest")
