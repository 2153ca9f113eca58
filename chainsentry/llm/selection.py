"""Find where a running total crosses a target, without sorting the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranks are whole numbers from 0 up to, not including, 2**RANK_BITS.
RANK_BITS = 52
_DIGIT = 13


@dataclass
class Crossing:
    """The rank at which the total reaches the target, the total before it and its own weight."""

    rank: int
    before: int
    weight: int


def crossings(rows: DataFrame, targets: dict[int, int]) -> dict[int, Crossing]:
    """For each node, the smallest rank whose running total exceeds the node's target.

    ``rows`` has node (int), rank and weight (long).  Each of four passes counts
    the weights by the next 13 bits of the rank and keeps the interval that holds
    the target, so at most 8,192 totals per node reach the driver, whatever the
    number of rows.  A node whose total never exceeds its target gets its last
    rank.  Nodes without rows are left out.
    """
    state = {node: Crossing(0, 0, 0) for node in targets}
    for done in range(0, RANK_BITS, _DIGIT):
        below = RANK_BITS - done - _DIGIT
        prefix = F.create_map(*[F.lit(x) for n, c in state.items() for x in (n, c.rank)])
        inside = rows.filter(F.shiftright("rank", below + _DIGIT)
                             == F.try_element_at(prefix, F.col("node"))) if done else rows
        digit = F.shiftright("rank", below).bitwiseAND((1 << _DIGIT) - 1).alias("digit")
        totals: dict[int, list[tuple[int, int]]] = {}
        for row in inside.groupBy("node", digit).agg(F.sum("weight").alias("w")).collect():
            if row.node in state:
                totals.setdefault(row.node, []).append((row.digit, row.w))
        state = {n: _step(c, sorted(totals[n]), targets[n]) for n, c in state.items() if n in totals}
    return state


def _step(found: Crossing, totals: list[tuple[int, int]], target: int) -> Crossing:
    before = found.before
    for digit, weight in totals:
        if before + weight > target:
            break
        before += weight
    else:
        before -= weight
    return Crossing((found.rank << _DIGIT) | digit, before, weight)
