"""Gap-free record numbers without a window over a whole entity.

A debtor can hold a large share of all rows, so numbering its rows with one
row_number() window would put them all in one task. Instead rows are counted
per page (a partial aggregate), pages are grouped in blocks, and offsets are
prefix sums over blocks and then over the pages of each block. Both windows
see at most one row per page or per block. Each row's number is its page's
offset plus its rank among the (at most a page of) positions on that page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGES_PER_BLOCK = 1024


def record_numbers(
    rows: DataFrame,
    group: list[str],
    page: str = "page_no",
    pos: str = "row_pos",
    pages_per_block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """(group..., pos, record_no) for rows unique per (group, pos), numbered by pos from 1.

    `page` must be non-decreasing in `pos` within a group (it is pos div page size).
    """
    per_page = rows.groupBy(*group, page).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(pos)).alias("_positions"),
    ).withColumn("_block", F.floor(F.col(page) / F.lit(pages_per_block)))

    per_block = per_page.groupBy(*group, "_block").agg(F.sum("_n").alias("_bn"))
    wb = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = per_block.select(*group, "_block", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_boff"))

    wp = Window.partitionBy(*group, "_block").orderBy(page).rowsBetween(Window.unboundedPreceding, -1)
    page_offsets = per_page.select(
        *group, page, "_block", "_positions", F.coalesce(F.sum("_n").over(wp), F.lit(0)).alias("_poff")
    ).join(block_offsets, [*group, "_block"])

    return rows.select(*group, page, pos).join(page_offsets, [*group, page]).select(
        *group,
        pos,
        (F.col("_boff") + F.col("_poff") + F.array_position("_positions", F.col(pos))).cast("int").alias("record_no"),
    )


def previous_in_order(
    rows: DataFrame, group: list[str], order: str, value: str, block_size: int = PAGES_PER_BLOCK
) -> DataFrame:
    """(group..., order, value, previous): `value` of the closest earlier row of the group.

    Rows must be unique per (group, order), and `value` must be non-NULL (a
    struct works). Inside a block of `block_size` consecutive order values a
    lag finds the previous row; the first row of a block takes the last row of
    the nearest earlier block, found by a lag over one summary row per block.
    No window spans a whole group.
    """
    blocked = rows.select(*group, order, value).withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    w_in = Window.partitionBy(*group, "_blk").orderBy(order)
    inner = blocked.withColumn("_prev_in", F.lag(value).over(w_in))
    last = blocked.groupBy(*group, "_blk").agg(F.max_by(value, F.col(order)).alias("_last"))
    w_blk = Window.partitionBy(*group).orderBy("_blk")
    prev_blk = last.select(*group, "_blk", F.lag("_last").over(w_blk).alias("_prev_blk"))
    return inner.join(prev_blk, [*group, "_blk"]).select(
        *group, order, value, F.coalesce("_prev_in", "_prev_blk").alias("previous")
    )


def sums_before(
    rows: DataFrame, group: list[str], order: str, values: list[str], block_size: int = PAGES_PER_BLOCK
) -> DataFrame:
    """(group..., order, values...): sums over the group's rows with a smaller `order`.

    One row per distinct order value, so rows that tie share it and don't count for each other.
    Like the record numbers, sums run over blocks first and then inside each block.
    """
    at = rows.groupBy(*group, order).agg(*[F.sum(v).alias(v) for v in values])
    at = at.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    blocks = at.groupBy(*group, "_blk").agg(*[F.sum(v).alias(v) for v in values])

    def earlier(value: str, within: list[str], by: str) -> Column:
        window = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    before = blocks.select(*group, "_blk", *[earlier(v, group, "_blk").alias(f"_{v}") for v in values])
    inside = at.select(*group, "_blk", order, *[earlier(v, [*group, "_blk"], order).alias(v) for v in values])
    return inside.join(before, [*group, "_blk"]).select(*group, order, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
