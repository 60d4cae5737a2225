"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.quality_rules import WORD
from kerbside.sources.storage import materialize

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
LEVEL_BITS = 12
LEVELS = 4


def place(docs: DataFrame) -> Column:
    """A document's fixed place from 0 to 2**63 - 1, by its id and text; repeated rows share it."""
    return F.expr("shiftrightunsigned(xxhash64(doc_id, text), 1)")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
            most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) by water-filling, from one row of ``source`` and ``size`` a document.

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all sizes by them. A target stops at ``most`` times its
    source's size and the others share what it leaves.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", turn).withColumn("level", most * F.col("source_size") / F.col("weight"))
    filling = Window.orderBy("level", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = weighed.withColumn(
        "water", (budget * F.sum("source_size").over(everything)
                  - most * F.coalesce(F.sum("source_size").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    first_below = F.min(F.when(F.col("water") <= F.col("level"), F.struct("level", "water"))).over(everything)["water"]
    return shared.withColumn("water", first_below).select(
        "source", F.col("source_size").cast("long").alias("source_size"),
        F.expr(f"least({most} * source_size, coalesce(water * weight, {most} * source_size))").alias("target"))


def thresholds(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, below): take each document ``whole`` times, and once more if its place is lower.

    Sizes are summed by source and hash bucket. The bucket in which a source's
    rest runs out is the only one that the next level divides, by the next bits
    of the place; after the last level the nearer side of that bucket is taken.
    """
    state = goals.withColumn("whole", F.expr("CASE WHEN source_size > 0 THEN CAST(floor(target / source_size) AS INT) ELSE 0 END")) \
        .withColumn("rest", F.expr("target - whole * source_size")).withColumn("prefix", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        state = materialize(state, "mixing-thresholds")
        shift = 63 - LEVEL_BITS * level
        inside = sizes.withColumn("bucket", F.expr(f"shiftright(place, {shift})"))
        open_buckets = state.selectExpr("source AS wanted", "prefix", "rest")
        joined = inside.join(open_buckets, F.expr(
            f"source <=> wanted AND shiftright(bucket, {LEVEL_BITS}) = prefix"))
        histogram = joined.groupBy("wanted", "bucket").agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
        upto = Window.partitionBy("wanted").orderBy("bucket")
        border = histogram.withColumn("total", F.sum("held").over(upto)).where("total > rest") \
            .groupBy("wanted").agg(F.min_by(F.struct("bucket", "held", "total"), "bucket").alias("border"))
        state = state.join(border, F.expr("source <=> wanted"), "left").selectExpr(
            "source", "source_size", "target", "whole",
            "CASE WHEN border IS NULL THEN rest ELSE rest - (border.total - border.held) END AS rest",
            f"coalesce(border.bucket, shiftleft(prefix + 1, {LEVEL_BITS})) AS prefix", "border.held AS held")
    return state.selectExpr("source", "source_size", "target", "whole",
                            f"shiftleft(prefix + CAST(coalesce(2 * rest >= held, false) AS INT), {shift}) AS below")


def take(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, each row as often as the mix takes it (see ``mix``)."""
    sizes = materialize(document_sizes(docs), "document-sizes")
    chosen = materialize(thresholds(sizes, targets(sizes)).selectExpr(
        "source AS `its source`", "whole", "below"), "mixing-thresholds")
    joined = docs.withColumn("its place", place(docs)).join(chosen, F.expr("source <=> `its source`"))
    repeats = F.expr("explode(array_repeat(0, whole + CAST(`its place` < below AS INT))) AS `a copy`")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], repeats).drop("a copy")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place): the number of words of each whole text, and its place in the order of choice."""
    return docs.select("doc_id", "source", F.expr(f"coalesce(regexp_count(text, '{WORD}'), 0)").cast("long").alias("size"),
                       place(docs).alias("place"))


def mix(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, repeats, taken) for every row of ``docs``.

    ``size`` counts the words of the whole text (null: none) and ``taken`` the
    words that the mix takes, repeats counted. The choice depends on ids and texts alone, so
    reruns agree. Empty documents have nothing to take; an empty table gives none.
    """
    sizes = materialize(document_sizes(docs), "document-sizes")
    chosen = materialize(thresholds(sizes, targets(sizes)), "mixing-thresholds")
    return sizes.join(chosen.withColumnRenamed("source", "wanted"), F.expr("source <=> wanted")).selectExpr(
        "doc_id", "source", "size", "source_size", "target",
        "whole + CAST(place < below AS INT) AS repeats",
        "size * (whole + CAST(place < below AS INT)) AS taken")
