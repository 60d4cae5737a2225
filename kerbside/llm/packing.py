"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.texts import blocks
from kerbside.llm.tokens import word_encoder
from kerbside.sources.storage import materialize

CAPACITY = 2048
TASK_ROWS = 25_000
SPARE_TOKENS = 8


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens, cut only where longer than a sequence.

    A document is its text's ids (``text``; null counts as empty) and then
    ``end_id``, under a vocabulary that ``WordEncoder`` takes. Repeated rows and
    null ids are documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for row, texts in blocks(batch.column("text")):
                ids, bounds = encoder.encode(texts, end_id)
                counts = -(-np.diff(bounds) // capacity)
                owner = np.repeat(np.arange(texts.n), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = bounds[owner] + piece * capacity
                ends = np.minimum(starts + capacity, bounds[owner + 1])
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row + owner)), piece.astype(np.int32), piece * capacity,
                                       ends - starts, pa.array(sums, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of each item, its offset there, length of each bin): longest first, each into the fullest bin that fits."""
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for r tokens
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(used)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        if room > size:
            open_bins[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(used, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, task_rows: int = TASK_ROWS,
         spare: int = SPARE_TOKENS) -> DataFrame:
    """``pieces`` (any columns; ``length`` from 1 to ``capacity``) with their ``sequence_id`` and ``offset``.

    Residual packing: each task packs its items best-fit and emits the bins that
    have at most ``spare`` tokens free. The others go on, each as one item, to
    fewer tasks, until one task has packed the rest or a round no longer
    saves a hundredth of its bins. A task gets about ``task_rows`` items however
    large the table is, and each round is a written table. Sequence numbers are
    unique but not consecutive. An empty table gives none.
    """
    names = pieces.columns
    item = F.struct(*[F.col(f"`{c}`") for c in names]).alias("piece")
    left = pieces.select(F.array(F.struct(item, F.lit(0).cast("long").alias("offset"))).alias("items"),
                         F.col("length").cast("long").alias("used"))
    done, level, count = [], 0, pieces.count()
    while True:
        tasks = -(-count // task_rows) or 1
        packed = materialize(_round(left.repartition(tasks), capacity, spare, level), "packed")
        left = packed.where("NOT full").select("items", "used")
        before, count, level = count, left.count(), level + 1
        done.append(packed.where("full"))
        if tasks == 1 or not count or (level > 1 and count > 0.99 * before):
            done.append(packed.where("NOT full"))
            break
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.select("sequence_id", F.explode("items").alias("item"))
    return placed.select(*[F.col(f"item.piece.`{c}`") for c in names], "sequence_id", F.col("item.offset").alias("offset"))


def _round(items: DataFrame, capacity: int, spare: int, level: int) -> DataFrame:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        bins, offsets, used = best_fit(table["used"].to_numpy(), capacity)
        order = np.lexsort((offsets, bins))
        lists = table["items"].combine_chunks()
        lists = (lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists).take(pa.array(order))
        sizes = np.diff(lists.offsets.to_numpy())
        inner = lists.flatten()
        moved = inner.field("offset").to_numpy() + np.repeat(offsets[order], sizes)
        inner = pa.StructArray.from_arrays([inner.field("piece"), pa.array(moved)], names=["piece", "offset"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(bins[order], weights=sizes, minlength=len(used)))])
        task = (level << 56) + (TaskContext.get().partitionId() << 32)
        yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), inner), pa.array(used),
                               pa.array(task + np.arange(len(used))), pa.array(used + spare >= capacity)],
                              names=["items", "used", "sequence_id", "full"])

    kind = items.schema["items"].dataType.simpleString()
    return items.mapInArrow(packed, f"items {kind}, used long, sequence_id long, full boolean")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token pieces (see ``token_pieces``) and their places in as few sequences as best-fit finds."""
    return pack(materialize(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
