"""A signed-off state of a corpus: hash trees over all documents, with a proof for each.

The documents of a language are the leaves of one binary tree, the trees' roots
are the leaves of a last one.  Nodes are labelled by level and place.  Digests
travel forward in label order: a queue hands each parent the digests of its
children.  A sweep in the reverse order hands every node the proof of its parent,
lengthened by its own sibling, until the leaves have theirs.

Trees are cut into blocks of a few levels.  Between blocks the queue is a
shuffle by block, sorted by place; only within a block is it held in memory.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsentry.llm.store import Workspace

#: Levels that one task joins at a time; a block has 2**BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 12
#: Which side a node's sibling stands on, bottom up; ALONE where it has none.
LEFT, RIGHT, ALONE = "l", "r", "-"

#: The columns that a document's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 (lower-case hex) of a document's FIELDS.

    Each is written as its length in UTF-8 bytes, a colon and the value; a null as
    ``-``.  ``changed`` replaces columns by other values.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def combine(digests: str) -> str:
    """The digest of a node whose children's digests follow each other in ``digests``."""
    return hashlib.sha256(digests.encode()).hexdigest()


def fold(digest: str, path: str, proof: str) -> str:
    """The root that a leaf's digest leads to along its proof."""
    at = 0
    for side in path:
        sibling = proof[at:at + 64] if side != ALONE else ""
        digest = combine(sibling + digest if side == LEFT else digest + sibling)
        at += len(sibling)
    return digest


def sweep(digests: list[str], levels: int) -> list[list[str]]:
    """All nodes above ``digests``, level by level, ``levels`` of them."""
    nodes = [digests] + [[] for _ in range(levels)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    while queue[0][0] < levels:
        level, place, children = heapq.heappop(queue)
        if queue and queue[0][:2] == (level, place + 1):
            children += heapq.heappop(queue)[2]
        nodes[level + 1].append(combine(children))
        heapq.heappush(queue, (level + 1, place // 2, nodes[level + 1][-1]))
    return nodes


def proofs(nodes: list[list[str]], path: str, proof: str) -> list[tuple[str, str]]:
    """(path, proof) of every leaf, given those of the top node."""
    given = [(path, proof)]
    for level in reversed(nodes[:-1]):
        below = []
        for place, _ in enumerate(level):
            path, proof = given[place // 2]
            other = place ^ 1
            side = (LEFT if place & 1 else RIGHT) if other < len(level) else ALONE
            below.append((side + path, (level[other] if side != ALONE else "") + proof))
        given = below
    return given


def _numbered(rows: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """``rows`` with place, from 0 in each ``tree`` by ``order``, and size, the tree's number of rows."""
    spread = [*order, "spread"]  # the last deals out rows that are equal in all else
    sorted_rows = work.save(
        rows.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange("tree", *spread)
        .sortWithinPartitions("tree", *spread).drop("spread")
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sorted")
    parts = sorted_rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(of_tree).alias("size"))
    return work.save(sorted_rows.join(starts, ["tree", "part"])
                     .withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift"), "numbered")


class _Blocks:
    """Trees cut into blocks of ``levels`` levels each."""

    def __init__(self, levels: int, work: Workspace):
        self.levels, self.work = levels, work

    def _number(self) -> Column:
        return F.shiftright("place", self.levels).alias("block")

    def rounds(self, leaves: DataFrame) -> list[DataFrame]:
        """The nodes at the foot of each block, from the leaves to the roots."""
        rounds, size, levels = [leaves], leaves.agg(F.max("size")).first()[0] or 0, self.levels

        def join(table: pa.Table) -> pa.Table:
            size, place = table.column("size")[0].as_py(), table.column("place")[0].as_py()
            top = _nodes(table.sort_by("place"), levels)[-1][0]
            return pa.table({"tree": table.column("tree")[:1], "size": [-(-size >> levels)],
                             "place": [place >> levels], "digest": [top]})
        while size > 1:
            size = -(-size >> levels)
            nodes = rounds[-1].select("tree", "size", "place", "digest").groupBy("tree", self._number())
            rounds.append(self.work.save(nodes.applyInArrow(join, "tree string, size long, place long, digest string"), "nodes"))
        return rounds

    def proofs(self, rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
        """The leaves of ``rounds`` with path and proof, handed down from ``tops`` (tree, place, path, proof)."""
        levels = self.levels

        def hand_down(nodes: pa.Table, top: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("place")
            given = [top.column(c)[0].as_py() for c in ("path", "proof")]
            paths, found = zip(*proofs(_nodes(nodes, levels), *given))
            return nodes.drop_columns(["size", "block"]).append_column(
                "path", pa.array(paths)).append_column("proof", pa.array(found))
        for nodes in reversed(rounds[:-1]):
            fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.drop("size").schema)
            above = tops.select("tree", F.col("place").alias("block"), "path", "proof").groupBy("tree", "block")
            tops = (nodes.withColumn("block", self._number()).groupBy("tree", "block").cogroup(above)
                    .applyInArrow(hand_down, f"{fields}, path string, proof string"))
        return tops if len(rounds) > 1 else rounds[0].join(tops.select("tree", "path", "proof"), "tree")


def _nodes(table: pa.Table, levels: int) -> list[list[str]]:
    """All nodes of a block, given those at its foot."""
    return sweep(table.column("digest").to_pylist(), min(levels, (table.column("size")[0].as_py() - 1).bit_length()))


def manifest(spark: SparkSession, docs: DataFrame, received: Column | None = None,
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every document's digest and its proof against one root for all of ``docs``.

    ``docs`` has the columns FIELDS.  Within a language, documents stand by doc_id;
    languages stand by their UTF-8 bytes, those without one first.  Two
    neighbours at a time become the digest of their digests, an odd last one that of
    its own.  Returns doc_id, leaf, subroot (the language's), root, path and
    proof: :func:`fold` leads from the leaf to the root.  ``received``, the
    :func:`leaf_digest` of the same document as someone else has it, is handed
    through as a column for :func:`checked`.

    Documents that share a doc_id stand by their digests; equal rows are leaves each.
    No documents give no rows.
    """
    work = Workspace(spark, "manifest")
    blocks = _Blocks(block_levels, work)
    # A language's tree has its name with "=" before it, that of no language none.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree")
    digests = work.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree, leaf_digest().alias("digest"),
                                    *([received.alias("received")] if received is not None else [])), "digests")
    below = blocks.rounds(_numbered(digests, ["doc_id", "digest"], work))
    subroots = below[-1].select("tree", "digest")
    above = blocks.rounds(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
                                    ["name"], work))
    root = above[-1].first()
    top = above[-1].select("tree", "place", F.lit("").alias("path"), F.lit("").alias("proof"))
    tops = (blocks.proofs(above, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                                             F.col("digest").alias("subroot"), "path", "proof"))
    tops = work.save(tops.withColumn("root", F.lit(root.digest if root else None).cast("string")), "subroots")
    return (blocks.proofs(below, tops).join(tops.select("tree", "subroot", "root"), "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "proof",
                    *(["received"] if received is not None else [])))


def checked(proven: DataFrame) -> DataFrame:
    """A manifest with folded_root, where ``received`` leads, and verified, whether that is the root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("received", "path", "proof")]
            yield batch.append_column("folded_root", pa.array([fold(*row) for row in zip(*columns)], pa.string()))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in proven.schema)
    return (proven.mapInArrow(run, f"{fields}, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
