"""Variable-order character models compared by log-likelihood ratio, in Spark SQL.

Two Markov models are learnt from labelled strings.  Each predicts a character
from the two before it, and falls back to one or none by as much as the longer
context is thin (Witten-Bell smoothing).  Characters fall into 40 classes, so
the table of all log ratios has 64,000 entries whatever the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsentry.llm.store import Workspace

#: Class 1 to 39 of a character is its place here; all others are class 0.
CLASSES = "abcdefghijklmnopqrstuvwxyz0123456789/.-"
SIZE = len(CLASSES) + 1


def _codes(text: Column) -> Column:
    """The classes of a string's characters."""
    chars = F.filter(F.split(F.lower(text), ""), lambda c: c != "")
    return F.transform(chars, lambda c: F.instr(F.lit(CLASSES), c))


def _triples(text: Column) -> Column:
    """Every character with the two before it, as one number below SIZE cubed."""
    codes, none = _codes(text), F.lit(0)
    context = F.zip_with(F.concat(F.array(none, none), codes), F.concat(F.array(none), codes),
                         lambda first, second: first * SIZE + second)
    triples = F.zip_with(context, codes, lambda before, code: before * SIZE + code)
    return F.filter(triples, lambda t: t.isNotNull())


def train(samples: DataFrame, work: Workspace) -> Column:
    """The array of log P(char | likely) - log P(char | unlikely) per triple, as a constant.

    ``samples`` has a string ``text`` and a boolean ``likely``.  A class without
    samples is a uniform model.
    """
    seen = (samples.filter("text is not null and likely is not null")
            .select("likely", F.explode(_triples(F.col("text"))).alias("id"))
            .groupBy("id").agg(F.count_if("likely").alias("yes"), F.count_if(~F.col("likely")).alias("no")))
    seen = work.save(seen, "triples")
    grid = (samples.sparkSession.range(SIZE**3).join(seen, "id", "left").fillna(0)
            .withColumns({"pair": F.expr(f"id div {SIZE}"), "middle": F.expr(f"id div {SIZE} % {SIZE}"),
                          "char": F.col("id") % SIZE}))
    for side in ("yes", "no"):
        over = lambda *keys: Window.partitionBy(*keys)
        grid = grid.withColumn("n2", F.sum(side).over(over("middle", "char")))
        grid = grid.withColumn("n1", F.sum(side).over(over("char")))
        kinds = lambda count, per: F.sum(F.when(F.col(count) > 0, 1.0 / per).otherwise(0.0))
        grid = grid.withColumns({
            "all3": F.sum(side).over(over("pair")), "kinds3": kinds(side, 1).over(over("pair")),
            "all2": F.sum(side).over(over("middle")), "kinds2": kinds("n2", SIZE).over(over("middle"))})
        total = F.sum(side).over(Window.partitionBy(F.lit(0)))  # over the 64,000 triples
        grid = grid.withColumn("p", (F.col("n1") + 0.5) / (total + 0.5 * SIZE))
        for count, context, kind in (("n2", "all2", "kinds2"), (side, "all3", "kinds3")):
            mixed = (F.col(count) + F.col(kind) * F.col("p")) / (F.col(context) + F.col(kind))
            grid = grid.withColumn("p", F.when(F.col(context) > 0, mixed).otherwise(F.col("p")))
        grid = grid.withColumnRenamed("p", f"p_{side}")
    ratio = (F.log("p_yes") - F.log("p_no")).alias("ratio")
    ordered = F.array_sort(F.collect_list(F.struct("id", ratio)))
    told = F.array_join(F.transform(ordered, lambda x: F.round(x["ratio"], 4).cast("string")), ",")
    # The optimiser folds this into one array, which every task gets with the plan.
    return F.split(F.lit(grid.agg(told.alias("ratios")).first().ratios), ",").cast("array<double>")


def score(text: Column, ratios: Column) -> Column:
    """Mean log ratio per character: above 0 the string looks more like the likely samples.

    Null and empty strings score 0.
    """
    total = F.aggregate(_triples(text), F.lit(0.0), lambda total, triple: total + F.get(ratios, triple))
    return F.coalesce(total / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))


def best_cut(scored: DataFrame) -> float:
    """The score that best separates ``likely`` rows from others, both counting alike; 0 if one kind is missing."""
    step = 0.02
    bins = (scored.groupBy(F.greatest(F.lit(-500), F.least(F.lit(500), F.floor(F.col("score") / step))).alias("bin"))
            .agg(F.count_if("likely").alias("yes"), F.count_if(~F.col("likely")).alias("no")))
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)  # at most 1,001 bins
    all_bins = Window.partitionBy(F.lit(0))
    lost = (F.coalesce(F.sum("yes").over(before), F.lit(0)) / F.sum("yes").over(all_bins)
            - F.coalesce(F.sum("no").over(before), F.lit(0)) / F.sum("no").over(all_bins))
    # Division by zero is null, so a table of one kind gives no cut.
    safe = bins.withColumn("lost", F.when((F.sum("yes").over(all_bins) > 0) & (F.sum("no").over(all_bins) > 0), lost))
    found = safe.filter("lost is not null").orderBy("lost", F.abs("bin")).first()
    return found.bin * step if found else 0.0
