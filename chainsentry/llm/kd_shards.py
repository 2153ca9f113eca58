"""Shards of near equal size that hold similar documents, by a k-d tree.

The documents are points in a space of metadata: length, language and source
group.  A node is split at its weighted median along the dimension in which it
is widest, until there are as many leaves as shards.  Medians come from
distributed counts, and all nodes of a level are split together.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsentry.llm.selection import RANK_BITS, crossings
from chainsentry.llm.store import Workspace

#: Copies of one text stay together unless one half of a node would then miss its
#: size by more than this share of a shard.
TOLERANCE = 0.03
#: Rows that are numbered in one task.
SLOT_ROWS = 5_000

DIMENSIONS = ("length", "language", "kind")
_HALF = RANK_BITS // 2


def _points(docs: DataFrame) -> DataFrame:
    """One row per document with its weight and its place in [0, 1) per dimension."""
    have = set(docs.columns)
    text = F.coalesce("text", F.lit(""))
    part = lambda c: (F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) / 2.0 ** 32) if c in have else F.lit(0.0)
    size = (F.octet_length(text) + F.lit(1)).cast("long")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(text).alias("text_crc32"),
        F.least(F.log2(size.cast("double")) / 40, F.lit(0.999999)).alias("length"),
        part("lang").alias("language"),
        # Markup, tables and prose differ in how many bytes a character needs.
        (F.length(text) / size).alias("kind"),
        F.xxhash64("doc_id").alias("spread"), F.xxhash64(text).alias("digest"))


def _copies_in_one_place(points: DataFrame) -> DataFrame:
    """Give copies of a text that are marked with several languages the first of these."""
    mixed = (points.groupBy("digest").agg(F.min("language").alias("first"), F.max("language").alias("last"))
             .filter("first < last").drop("last"))
    return points.join(mixed, "digest", "left").withColumn("language", F.coalesce("first", "language")).drop("first", "digest")


def kd_shards(spark: SparkSession, docs: DataFrame, shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text and, if present, lang) into a shard.

    Give the number of ``shards`` or the ``target_bytes`` of one.  Returns
    doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot, which
    numbers the rows of a shard from 0 without gaps.  Shards are near equal in
    size.  Equal texts stay together, whatever their language, unless the shards'
    sizes don't allow it.  Repeated rows count as often as they occur.  Null texts count as empty; missing metadata is a
    value of its own; an empty table has no shards.
    """
    work = Workspace(spark, "kd-shards")
    points = work.save(_copies_in_one_place(work.save(_points(docs), "texts")), "points")
    total = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, ceil(total / (target_bytes or 1 << 30)))
    leaf = total / shards
    tree: dict[int, tuple[int, int]] = {0: (0, shards)}  # node: its shards, from and to
    placed = points.withColumn("node", F.lit(0))
    while open_nodes := {n: s for n, s in tree.items() if s[1] - s[0] > 1}:
        placed = work.save(_split(placed, open_nodes, leaf), "level")
        tree = {child: span for node, (low, high) in tree.items()
                for child, span in (((low, (low, (low + high) // 2)), ((low + high) // 2, ((low + high) // 2, high)))
                                    if high - low > 1 else ((node, (low, high)),))}
    return _numbered(placed.withColumnRenamed("node", "shard"))


def _split(rows: DataFrame, nodes: dict[int, tuple[int, int]], leaf: float) -> DataFrame:
    """Send the rows of every node to its two halves; a node is named by its first shard."""
    inside = rows.filter(F.col("node").isin(list(nodes)))
    spans = inside.groupBy("node").agg(F.sum("size").alias("total"), *[
        (F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
    widest = {r.node: max(DIMENSIONS, key=lambda d: r[d]) for r in spans}
    if not widest:
        return rows
    targets = {r.node: r.total * ((sum(nodes[r.node]) // 2) - nodes[r.node][0])
               // (nodes[r.node][1] - nodes[r.node][0]) for r in spans}
    place = F.coalesce(*[F.when(F.col("node") == n, F.col(d)) for n, d in widest.items()])
    # Points in the same place are told apart by their text's checksum.
    rank = (F.shiftleft((place * (1 << _HALF)).cast("long"), _HALF)
            + F.shiftright("text_crc32", 32 - _HALF))
    ranked = inside.select("node", rank.alias("rank"), F.col("size").alias("weight"), "spread")
    cuts = crossings(ranked.drop("spread"), targets)

    heavy = {n: c for n, c in cuts.items() 
             if min(targets[n] - c.before, c.before + c.weight - targets[n]) > TOLERANCE * leaf}
    inner = {}
    if heavy:
        at = F.coalesce(*[F.when(F.col("node") == n, F.lit(c.rank)) for n, c in heavy.items()])
        hot = ranked.filter(F.col("rank") == at).select(
            "node", F.shiftrightunsigned("spread", 64 - RANK_BITS).alias("rank"), "weight")
        inner = crossings(hot, {n: targets[n] - c.before for n, c in heavy.items()})
    goes_left = F.lit(False)
    for n, c in cuts.items():
        if n in inner:
            tie = F.shiftrightunsigned("spread", 64 - RANK_BITS) < F.lit(inner[n].rank)
        else:
            tie = F.lit(2 * (targets[n] - c.before) >= c.weight)
        goes_left = F.when(F.col("node") == n, (rank < c.rank) | ((rank == c.rank) & tie)).otherwise(goes_left)
    node = F.col("node")
    for n, (low, high) in nodes.items():
        node = F.when((F.col("node") == n) & ~goes_left, F.lit((low + high) // 2)).otherwise(node)
    return rows.withColumn("node", node)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard in bounded parts that follow one another."""
    parts = max(1, ceil(rows.count() / SLOT_ROWS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts)))
    before = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("own", own).join(before.drop("n"), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own") - 1).alias("slot")))
