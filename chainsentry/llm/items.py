"""Sets of test items that documents are compared with, in parts that fit into a task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_blocks(items: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct (item_id, text) of ``items`` in blocks of about ``chars`` characters.

    Rows that share an item_id are in one block.  Null and empty texts are left out.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("length(text) > 0").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // chars)
    for block in range(count):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).collect()]
