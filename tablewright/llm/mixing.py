"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential number from a hash of its row and divides it by its quality
weight; taking documents in that order samples each source in proportion to quality
(Efraimidis and Spirakis).  A source whose target exceeds its size is first taken whole, once
for every complete epoch; the rest of the target is filled in sampling order up to the budget.

The order is only needed where the budget runs out.  Sizes are summed for each source and slice
of the order, a running sum over the slices finds the slice that crosses the budget, and only
that slice is sorted.  Slices are cut at quantiles of the measured order, so each holds about the
same number of documents whatever their weights.  A source of any size therefore never meets in one task, and the mix is
described by one row for each source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.words import WORD_PATTERN
from tablewright.session import ensure_checkpoint_dir

SLICES = 4096
SYMBOLS = r"[#*$%&|<>{}\[\]\\^~]+"


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: falls with the share of symbols that prose rarely holds."""
    n = F.greatest(F.length(text), F.lit(1))
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.05), 1 - 10 * symbols / n)


def draws(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row`` (the document as a struct), ``source``, ``size`` in words and ``draw``.

    ``draw`` rises with the sampling order and depends on nothing but the row's id and text.  It
    is a struct of the exponential number ``at``, the id and a hash of the text, so only repeated
    rows are equal.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = F.xxhash64(F.col(id_col), text)
    uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / float(1 << 53)
    return docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.struct((-F.log(uniform) / quality_weight(text)).alias("at"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("draw"),
    )


def slice_of(drawn: DataFrame) -> Column:
    """The slice of each ``draw.at``: about one in ``SLICES`` of all rows; the bounds leave the executors."""
    cuts = [k / SLICES for k in range(1, SLICES)]
    bounds = np.array(drawn.agg(F.percentile_approx("draw.at", cuts, 4 * SLICES)).first()[0] or [], float)

    @F.arrow_udf("int")
    def place(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, at.to_numpy(zero_copy_only=False), "right"), pa.int32())

    return place(F.col("draw.at"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row for each source (``source``, ``source_size``).

    Sources in order of code point, null last, take ``weights`` in turn and share ``share``
    times all words; none gets over ``most`` times its size, and what it leaves goes to the
    others by weight.  That is the level at which ``min(cap, level * weight)`` adds up to the
    whole, found by a running sum over the sources in the order in which they fill up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    capped = listed.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The first source that the level at its turn does not fill sets the level for all others;
    # levels taken at later turns count sources as full that are not, and are lower.
    levels = capped.withColumn("all", share * F.sum("source_size").over(everything)).withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix_plan(
    drawn: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row for each source: its target, complete ``epochs`` and where sampling stops.

    Documents with a ``draw`` below ``stop`` are taken once more; those at ``stop`` (one, or
    repeated rows) share the ``rest`` of the budget as their first words.  Without a budget
    ``stop`` is null.
    """
    drawn = drawn.select("source", "size", "draw", slice_of(drawn).alias("slice"))
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budgets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        slices.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(budgets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= budget and budget < before + words")
        .select(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"), "before", "budget")
    )
    ties = drawn.join(crossing, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice"))).groupBy(
        "source", "draw"
    ).agg(F.sum("size").alias("words"), F.count("*").alias("tied"), F.min("before").alias("before"), F.min("budget").alias("budget"))
    inside = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    stops = (
        ties.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(inside), F.lit(0)))
        .where("before <= budget and budget < before + words")
        .select(F.col("source").alias("of"), F.col("draw").alias("stop"), F.floor((F.col("budget") - F.col("before")) / F.col("tied")).alias("rest"))
    )
    # Without a crossing the budget is zero words or, by rounding, the whole source.
    return budgets.join(stops, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source",
        "source_size",
        "target",
        (F.col("epochs") + F.when(F.col("stop").isNull() & (F.col("budget") > 0), 1).otherwise(0)).alias("epochs"),
        "stop",
        F.coalesce("rest", F.lit(0)).alias("rest"),
    )


def taken_words(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn`` with its source's plan and ``taken``: the words that the mix takes of each row.

    One source may hold most rows, so each is joined in as many parts as the shuffle has.
    """
    parts = int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = plan.withColumnRenamed("source", "of").withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    drawn = drawn.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(parts)).cast("int"))
    extra = F.when(F.col("draw") < F.col("stop"), F.col("size")).when(F.col("draw") == F.col("stop"), F.least("rest", "size")).otherwise(0)
    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return joined.withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("long")).drop("of", "part", "of_part")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes are words.  Null and empty texts have size 0 and are never taken; a null source is a
    source.  Repeated rows draw the same number and are taken together.  Columns other than
    id, text and source are ignored; an empty table gives no rows.  Reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = draws(docs, id_col).select(F.col(f"row.{id_col}").alias("id"), "source", "size", "draw").checkpoint()
    plan = mix_plan(drawn, **options)
    return taken_words(drawn, plan).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    The document at which a source's budget ends is cut to its first words, and ``chars_col``,
    if there, to their length.
    """
    drawn = draws(docs)
    ensure_checkpoint_dir(docs.sparkSession)
    taken = taken_words(drawn, mix_plan(drawn.select("source", "size", "draw").checkpoint(), **options))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = taken.where("taken > 0").select("row", "size", "taken", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.col(f"row.{text_col}")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), F.lit(1), words), " ")
    cut = each.select("row", F.when(words < F.col("size"), start).otherwise(text).alias("text"))
    new = {text_col: F.col("text"), chars_col: F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
