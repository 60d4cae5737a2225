"""Rejecting low-quality documents by thresholds that follow each language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.storage import materialize

WORD = r"[^\\x20\\x09-\\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_GROUP = 200
# Measures of a text that junk raises, and the least distance from the median that counts as unusual.
MEASURES = {"symbols": 0.05, "marks": 0.25, "dup_lines": 0.5, "repeated": 0.35, "word_length": 1.5}
SPREADS = 6.0


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, marks) of texts.

    Null texts have no words. ``n_repeat_words`` counts the words that lie in a
    run of three found twice or more in the text, the first included; runs are
    compared by 64-bit hashes. ``marks`` counts characters of words that are neither letters nor digits.
    """
    words = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.expr(f"regexp_extract_all(text, '{WORD}', 0)"))
    runs = words.selectExpr(
        "doc_id", "text_key", "lang", "source", "CAST(size(words) AS LONG) AS n_words",
        "CAST(length(array_join(words, '')) AS LONG) AS word_chars",
        "CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS LONG) AS n_symbols",
        r"CAST(length(regexp_replace(text, '[\\p{L}\\p{N}\\x20\\x09-\\x0D]+', '')) AS LONG) AS marks",
        r"filter(split(text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]') AS lines",
        "CASE WHEN size(words) < 4 THEN array() ELSE transform(slice(words, 1, size(words) - 2), "
        "(w, i) -> xxhash64(w, words[i + 1], words[i + 2])) END AS runs")
    repeated = runs.withColumn("n_lines", F.expr("CAST(size(lines) AS LONG)")).withColumn("n_dup_lines", F.expr("CAST(size(lines) - size(array_distinct(lines)) AS LONG)")).drop(
        "lines").withColumn("sorted", F.expr(
            "CASE WHEN size(array_distinct(runs)) = size(runs) THEN NULL ELSE "
            "array_sort(transform(runs, (h, i) -> struct(h AS h, i AS i))) END"))
    places = repeated.drop("runs").withColumn("places", F.expr(
        "CASE WHEN sorted IS NULL THEN NULL ELSE array_sort(transform(filter(sorted, (x, k) -> "
        "(k > 0 AND sorted[k - 1].h = x.h) OR (k < size(sorted) - 1 AND sorted[k + 1].h = x.h)), x -> x.i)) END"))
    return places.withColumn("n_repeat_words", F.expr(
        "CASE WHEN places IS NULL THEN 0L ELSE aggregate(transform(places, (p, k) -> "
        "CASE WHEN k = size(places) - 1 THEN 3 ELSE least(3, places[k + 1] - p) END), 0L, (a, b) -> a + b) END")) \
        .drop("sorted", "places")


def fences(measured: DataFrame, least_group: int = LEAST_GROUP, spreads: float = SPREADS) -> DataFrame:
    """(lang, source, one upper fence for each measure) from quantile sketches of the documents with enough words.

    Each language and source has a sketch of each measure. A group of fewer than
    ``least_group`` documents uses its language's sketch, merged from those of
    its sources, and a small language the sketch of all. A fence stands above
    the median by ``spreads`` times the distance between the quartiles, or by the measure's least distance.
    """
    sketched = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES])
    sketched = materialize(sketched, "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]]
    by_lang = sketched.groupBy("lang").agg(*merged)
    overall = sketched.agg(*merged)

    def bounds(sketches: DataFrame, prefix: str) -> list[str]:
        at = "kll_sketch_get_quantile_double({m}, {q}D)"
        return [f"{at.format(m=m, q=0.5)} + greatest({least}D, {spreads}D * ({at.format(m=m, q=0.75)} - "
                f"{at.format(m=m, q=0.25)})) AS {prefix}{m}" for m, least in MEASURES.items()]

    own = sketched.selectExpr("lang", "source", "n", *bounds(sketched, "own_"))
    lang = by_lang.selectExpr("lang AS its_lang", "n AS n_lang", *bounds(by_lang, "lang_"))
    whole = overall.where("n > 0").selectExpr(*bounds(overall, "all_"))
    joined = own.join(lang, F.expr("lang <=> its_lang")).join(whole)
    return joined.selectExpr("lang", "source", *[
        f"CASE WHEN n >= {least_group} THEN own_{m} WHEN n_lang >= {least_group} THEN lang_{m} ELSE all_{m} END AS most_{m}"
        for m in MEASURES])


def judge(docs: DataFrame) -> DataFrame:
    """Each row's measures (see ``text_measures``), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    runs. Others are kept unless a measure lies above the fence of their
    language and source (null is a group of its own).
    """
    measured = text_measures(docs).selectExpr(
        "*", f"n_words < {LEAST_WORDS} OR n_repeat_words > {MOST_REPEATED} * n_words AS base_failed",
        "n_symbols / greatest(n_words, 1) AS symbols", "marks / greatest(n_words, 1) AS marks_per_word",
        "n_dup_lines / greatest(n_lines, 1) AS dup_lines", "n_repeat_words / greatest(n_words, 1) AS repeated",
        "word_chars / greatest(n_words, 1) AS word_length").drop("marks").withColumnRenamed("marks_per_word", "marks")
    measured = materialize(measured, "quality-measures")
    limits = materialize(fences(measured.where("NOT base_failed")), "quality-fences")
    limits = limits.withColumnsRenamed({"lang": "its_lang", "source": "its_source"})
    over = " OR ".join(f"{m} > most_{m}" for m in MEASURES)
    return measured.join(limits, F.expr("lang <=> its_lang AND source <=> its_source"), "left").selectExpr(
        *measured.columns, f"NOT base_failed AND NOT coalesce({over}, false) AS kept")
