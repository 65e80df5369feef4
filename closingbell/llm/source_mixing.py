"""Mixes document sources to target weights without sorting documents.

Every document draws a fixed pseudo-random number from its id. Word counts are
summed per source and range of draws; the range in which a source's budget
ends is refined, and only that one, until a threshold stands. A document is
taken when its draw is below its source's threshold, so a larger budget always
takes what a smaller one took, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.shared import stored

WEIGHTS = (5, 2, 1)  # repeated over the sources in the order of their names
BUDGET = 1.5         # words to take, as a share of all words
MOST_COPIES = 2      # a source gives each of its words this often at most
STEP_BITS, STEPS = 12, 3
DRAW_BITS = STEP_BITS * STEPS
WORD = r"[^\x20\x09-\x0D]+"


def draw(id_col: str) -> Column:
    """A document's number below 2^36."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - DRAW_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (``source``, ``source_size``) each.

    Sources share the budget by weight; what exceeds ``most_copies`` times a
    source's size is shared again among the others. That is one common level
    (words per weight), found by going through the sources from the one that
    fills up first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = (by_fill.rowsBetween(Window.unboundedPreceding, -1),
                     by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   (F.row_number().over(by_name) - 1) % len(weights))
    return (
        sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * budget
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
        .select("source", "source_size", "target"))


def source_rates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", **mix) -> DataFrame:
    """Per source what it gives: ``copies`` of every document, and one more below ``threshold``.

    ``mix`` holds the options of ``source_targets``.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(source_col).alias("source"), words.alias("size"),
                               draw(id_col).alias("draw")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = stored(
        source_targets(sizes, **mix)
        .withColumn("copies", F.when(F.col("source_size") > 0,
                                     F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")), "source-rates")
    for step in range(1, STEPS + 1):
        width = DRAW_BITS - STEP_BITS * step  # bits of a draw that this step leaves open
        ranged = sized.join(rates.select(F.col("source").alias("name"), "threshold", "rest"),
                            F.col("source").eqNullSafe(F.col("name")))
        # Only draws in the range that the last step found; the first one takes all.
        inside = F.expr(f"draw >> {width + STEP_BITS} = threshold >> {width + STEP_BITS}")
        summed = (ranged.where(inside).groupBy("name", "rest", F.expr(f"draw >> {width}").alias("range"))
                  .agg(F.sum("size").alias("size")))
        running = F.sum("size").over(Window.partitionBy("name").orderBy("range"))
        over = F.col("until") > F.col("rest")
        if step == STEPS:  # the range is not refined further: take it whole if that is nearer
            over = F.col("until") - F.col("rest") > F.col("size") / 2
        found = (summed.withColumn("until", running).groupBy("name").agg(
            F.min(F.when(over, F.col("range"))).alias("at"),
            F.max(F.when(~over, F.col("until"))).alias("used"), F.max("range").alias("last")))
        # When all ranges fit, the threshold stands behind the last of them.
        place = F.coalesce("at", F.col("last") + 1)
        rates = stored(
            rates.join(found, F.col("source").eqNullSafe(F.col("name")), "left").select(
                "source", "source_size", "target", "copies",
                (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
                F.coalesce(F.shiftleft(place, width), "threshold").alias("threshold")), "source-rates")
    return rates.select("source", "source_size", "target", "copies", "threshold")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **mix) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (all its columns), ``source_size``, ``target``, ``copies``.

    ``copies`` says how often the mix takes the document, 0 included. A null
    source is a source, the last by name; a null text has no words. Rows that
    repeat an id are taken together.
    """
    rates = source_rates(docs, id_col, text_col, source_col, **mix)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("name"), draw(id_col).alias("draw"))
    copies = F.col("copies") + (F.col("draw") < F.col("threshold")).cast("long")
    return (rows.join(rates, F.col("name").eqNullSafe(F.col("source")))
            .select("doc", "source_size", "target", copies.alias("copies")))
