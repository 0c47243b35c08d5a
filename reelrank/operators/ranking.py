"""Top-k selection and row numbering that never sort an unbounded group in one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from reelrank.runtime import materialize

Order = Sequence[Column | str]

PAGE_SIZE = 64

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    partition_by: str | list[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, which mitigates skew.
    """
    rank = row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of the whole DataFrame, with a 1-based ``rank``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank)


def dedupe_first(
    df: DataFrame, key: str | list[str], order_by: Order = ("row_id",)
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``."""
    return top_k(df, key, order_by, 1, "_place").drop("_place")


def with_position(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Add a global 0-based ``position`` in a total order; return the result and its row count.

    The sort is distributed; only one count per partition is collected to the driver.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(ordered.withColumn("position", monotonically_increasing_id()))
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0)
    )
    position = (
        lit(offsets).cast("array<bigint>")[partition_id]
        + col("position") % 2**_ROW_BITS
    )
    return indexed.withColumn("position", position), sum(sizes.values())


def first_free_positions(
    lists: DataFrame, occupied: DataFrame, key: list[str], k: int
) -> DataFrame:
    """For each row of ``lists``, return positions below its ``length`` not in ``occupied``.

    The result contains the first ``k`` free positions per key and may include later ones. Occupied
    positions are stored as one bitmap per page. Beyond the initial pages needed for ``k``
    positions, a page is scanned only if it follows one with fewer than ``k`` free positions. No
    task ever holds all the occupied positions of a key.
    """
    # Each position sets a bit in its own page's bitmap and in the ``before`` bitmap of the next
    # pages. The initial pages get an all-ones ``before`` bitmap so they are always eligible.
    page = f"position div {PAGE_SIZE}"
    bit = f"shiftleft(1L, int(position % {PAGE_SIZE}))"
    stack_rows = [f"{page}, {bit}, 0L"]
    for offset in range(math.ceil(k / PAGE_SIZE)):
        stack_rows += [f"{page} + {offset + 1}, 0L, {bit}", f"{offset}L, 0L, -1L"]
    pages = (
        occupied.selectExpr(
            *key,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (page, own, before)",
        )
        .groupBy(*key, "page")
        .agg(bit_or("own").alias("taken"), bit_or("before").alias("before"))
        .filter(
            f"bit_count(before) > {PAGE_SIZE - k} AND bit_count(taken) < {PAGE_SIZE}"
        )
    )
    candidate_pages = top_k(pages, key, ["page"], k).select(*key, "page", "taken")
    n_slots = f"if(page IS NULL, {k}, least({k} + bit_count(taken), {PAGE_SIZE}))"
    return (
        lists.join(candidate_pages.hint("merge"), key, "left")
        .withColumn("slot", expr(f"explode(sequence(0, {n_slots} - 1))"))
        .fillna(0, ["page", "taken"])
        .withColumn("position", expr(f"page * {PAGE_SIZE} + slot"))
        .filter(f"getbit(taken, slot % {PAGE_SIZE}) = 0 AND position < length")
        .select(*lists.drop("length").columns, "position")
    )
