"""The trie of conversations that begin alike: how many share each beginning, and what training them together saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.groups import runs
from kerbside.sources.storage import materialize

ROOT = b""
MOST_COUNTERS = 1 << 28
CHUNK_BYTES = 1 << 16


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, above, words, last): each conversation cut after each of its turns.

    ``node`` is a 128-bit digest of all roles and texts so far, ``above`` that of
    the turns before, ``words`` the number in this turn's text, and ``last`` marks
    the whole conversation. Turns stand in the order of ``turn`` (null first), then
    role and text; null roles and texts count as empty. Only digests are held, however long a conversation is.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, depth = None, 0
        for batch in batches:
            found = []
            for conv, key, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "words"))):
                new = held is None or held[0] != conv
                if held:
                    found.append((*held, new))
                depth, above = (1, ROOT) if new else (depth + 1, held[2])
                held = (conv, depth, hashlib.blake2b(above + key, digest_size=16).digest(), above, words)
            yield _rows(found)
        if held:
            yield _rows([(*held, True)])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 6
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], names=names)

    names = ["conv_id", "depth", "node", "above", "words", "last"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    told = turns.selectExpr("CAST(conv_id AS LONG) AS conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = told.repartition(n, "conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.selectExpr("conv_id", r"unhex(sha2(concat(length(role), ' ', role, text), 256)) AS key",
                              r"CAST(regexp_count(text, '[^\\x20\\x09-\\x0D]+') AS LONG) AS words").mapInArrow(
        cut, "conv_id long, depth long, node binary, above binary, words long, last boolean")


class Screen:
    """A count-min sketch of digests whose counters stop at two: whether each was seen at least once, and again.

    Two rows of counters, chosen by the two halves of a digest. A digest that
    either row has seen once only is certainly the only one of its kind; one that
    both have seen again may still be.
    """

    def __init__(self, planes: np.ndarray):
        self.again = planes[:, 1]

    @staticmethod
    def places(nodes: pa.Array, counters: int) -> np.ndarray:
        halves = np.frombuffer(b"".join(nodes.to_pylist()), "<u8").reshape(-1, 2)
        return (halves & np.uint64(counters - 1)).astype(np.int64)

    def single(self, nodes: pa.Array) -> np.ndarray:
        """Whether each digest is proved to be the only one of its kind; the root's never is."""
        real = np.array([x != ROOT for x in nodes.to_pylist()], bool)
        at = self.places(nodes.filter(pa.array(real)), self.again.shape[1] * 8)
        seen = [(row[x >> 3] >> (x & 7).astype(np.uint8)) & 1 for row, x in zip(self.again, at.T)]
        out = np.zeros(len(nodes), bool)
        out[real] = (seen[0] & seen[1]) == 0
        return out


def screen(cut: DataFrame) -> Screen:
    """The sketch of all beginnings in ``cut``, with four counters or more for each.

    It has at most ``MOST_COUNTERS`` a row, 64 MB in all, which is what every executor
    gets. Beyond that more single beginnings are taken for shared and shuffled; results stay the same.
    """
    counters = min(MOST_COUNTERS, max(1 << 12, 1 << (4 * cut.count()).bit_length()))
    chunk = min(CHUNK_BYTES, counters // 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.zeros((2, 2, counters // 8), np.uint8)
        for batch in batches:
            for row, at in enumerate(Screen.places(batch.column("node"), counters).T):
                own, times = np.unique(at, return_counts=True)
                bit = np.left_shift(1, own & 7).astype(np.uint8)
                before = (planes[row, 0, own >> 3] & bit) > 0
                np.bitwise_or.at(planes[row, 0], own >> 3, bit)
                again = before | (times > 1)
                np.bitwise_or.at(planes[row, 1], own[again] >> 3, bit[again])
        for place in np.flatnonzero(planes[:, 0].reshape(2, -1, chunk).any(axis=2)).tolist():
            row, at = divmod(place, counters // 8 // chunk)
            yield pa.record_batch([pa.array([place]), pa.array([planes[row, :, at * chunk:(at + 1) * chunk].tobytes()], pa.binary())],
                                  names=["place", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["place"]):
            once = again = np.zeros(chunk, np.uint8)
            for bits in rows["bits"]:
                new = np.frombuffer(bits.as_py(), np.uint8).reshape(2, chunk)
                again = again | new[1] | (once & new[0])
                once = once | new[0]
            yield pa.record_batch([rows["place"].combine_chunks()[:1], pa.array([np.stack([once, again]).tobytes()], pa.binary())],
                                  names=["place", "bits"])

    n = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = cut.select("node").mapInArrow(count, "place long, bits binary").repartition(n, "place").sortWithinPartitions(
        "place").mapInArrow(merge, "place long, bits binary")
    planes = np.zeros((2, 2, counters // 8), np.uint8)
    for place, bits in merged.toLocalIterator():
        row, at = divmod(place, counters // 8 // chunk)
        planes[row, :, at * chunk:(at + 1) * chunk] = np.frombuffer(bits, np.uint8).reshape(2, chunk)
    return Screen(planes)


def _screened(cut: DataFrame, sketch: Screen) -> DataFrame:
    """``cut`` with ``alone``: proved single like the beginning before it, so that no other conversation bears on it."""
    shared = cut.sparkSession.sparkContext.broadcast(sketch)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = batch.column("above")
            top = np.array([x == ROOT for x in above.to_pylist()], bool)
            alone = shared.value.single(batch.column("node")) & (top | shared.value.single(above))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone)], names=[*batch.schema.names, "alone"])

    return cut.mapInArrow(mark, "conv_id long, depth long, node binary, above binary, words long, last boolean, alone boolean")


def joined_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) for (node, conv_id): the SHA-256 of each node's ids, ascending, with commas between.

    The ids are sorted and written in many tasks, node by node in ranges; only the finished stretches of text meet in one.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [k for k in range(len(ids)) if not k or nodes[k] != nodes[k - 1]]
            yield pa.record_batch([pa.array([nodes[k] for k in starts], pa.binary()), pa.array([ids[k] for k in starts], pa.int64()),
                                   pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])], pa.string())],
                                  names=["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if new != node:
                    if total:
                        done.append((node, total.hexdigest()))
                    node, total = new, hashlib.sha256()
                else:
                    total.update(b",")
                total.update(ids.encode())
            yield pa.record_batch([pa.array([x[k] for x in done], t) for k, t in enumerate((pa.binary(), pa.string()))],
                                  names=["node", "ends_sha256"])
        if total:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([total.hexdigest()])], names=["node", "ends_sha256"])

    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    written = ends.select("node", "conv_id").repartitionByRange(n, "node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        write, "node binary, first long, ids string")
    return written.repartition(n, "node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included, from (conv_id, turn, role, text) rows.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number
    of turns, ``parent_conv_id`` the conv_id of the beginning one turn shorter,
    ``n_convs`` and ``n_children`` count conversations and beginnings one turn
    longer, ``n_leaves`` those below that no conversation goes on from,
    ``saved_tokens`` the words that need not be repeated there if each turn is
    written once, and ``ends_sha256`` digests the conversations that end here.

    ``conversations`` (conv_id) names all conversations, also those without turns.
    See ``beginnings`` for the order of turns; rows without a conv_id are ignored.
    Beginnings that a sketch proves single are finished where they are read. Only
    the others are grouped. Without conversations there are no rows.
    """
    turns = turns.where("conv_id IS NOT NULL")
    cut = materialize(beginnings(turns), "chat-beginnings")
    whole = cut.where("last").select("conv_id")
    silent = None
    if conversations is not None:
        silent = materialize(conversations.where("conv_id IS NOT NULL").selectExpr("CAST(conv_id AS LONG) AS conv_id").distinct().join(
            whole, "conv_id", "left_anti").selectExpr("X'' AS node", "conv_id"), "silent-chats")
        whole = whole.unionByName(silent.select("conv_id"))
    smallest, count = whole.agg(F.min("conv_id"), F.count("*")).first()
    cut = materialize(_screened(cut, screen(cut)), "chat-beginnings")
    nothing = hashlib.sha256(b"").hexdigest()
    single = cut.where("alone").selectExpr(
        "conv_id", "depth", f"IF(depth = 1, {smallest or 0}L, conv_id) AS parent_conv_id", "1L AS n_convs", "IF(last, 0L, 1L) AS n_children",
        "1L AS n_leaves", "0L AS saved_tokens", f"IF(last, sha2(string(conv_id), 256), '{nothing}') AS ends_sha256")

    shared = cut.where("NOT alone").drop("alone")
    sizes = shared.groupBy("node").agg(F.min("conv_id").alias("first"), F.count_if("last").alias("ends"), F.count("*").alias("n"))
    own = shared.join(sizes, "node").withColumn("own", F.expr("first = conv_id"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    # The next deeper row may be missing: it then is single, like all below it, and belongs to this conversation.
    lengths = own.select(
        "conv_id", "depth", "node", "first", "last", "ends", F.lead(F.struct("depth", "first")).over(upwards).alias("before"),
        F.lag(F.struct("depth", "own")).over(upwards).alias("after"),
        F.sum(F.expr("IF(own, 0L, words)")).over(upwards).alias("saved"),
        F.max(F.expr("IF(last, own AND ends = n, NULL)")).over(upwards).alias("leaf"))
    told = materialize(lengths.selectExpr(
        "node", "conv_id", "depth", "last", "ends", "saved", "coalesce(leaf, true) AS leaf",
        "NOT last AND (after IS NULL OR after.depth > depth + 1 OR after.own) AS child",
        f"CASE WHEN depth = 1 THEN {smallest or 0}L WHEN before.depth = depth - 1 THEN before.first ELSE conv_id END AS parent"), "shared-beginnings")
    ends = told.where("last AND ends > 1").select("node", "conv_id")
    digests = materialize(joined_digests(ends if silent is None else ends.unionByName(silent)), "chat-ends")
    grouped = told.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.max(F.expr("IF(last, conv_id, NULL)")).alias("end")).join(digests, "node", "left")
    several = grouped.withColumn("ends_sha256", F.expr(f"coalesce(ends_sha256, sha2(string(end), 256), '{nothing}')"))
    nodes = materialize(several.select(single.columns).unionByName(single), "chat-nodes")
    top = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    end = digests.where("node = X''").first()
    root = top.where(F.lit(count > 0)).selectExpr(
        f"{smallest or 0}L AS conv_id", "0L AS depth", "CAST(NULL AS LONG) AS parent_conv_id", f"{count}L AS n_convs", "n_children",
        "coalesce(leaves, 1L) AS n_leaves", "coalesce(saved, 0L) AS saved_tokens", f"'{end.ends_sha256 if end else nothing}' AS ends_sha256")
    return nodes.unionByName(root)
