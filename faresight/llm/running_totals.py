"""Running totals and gapless numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.frames import free_name

#: Parts that each group is dealt into, by the top bits of its order.
PART_BITS = 12
ORDER_BITS = 63


def order_of(*values: Column) -> Column:
    """A pseudorandom order of ORDER_BITS bits, the same on every run for the same values."""
    return F.xxhash64(*values).bitwiseAND((1 << ORDER_BITS) - 1)


def with_running_total(rows: DataFrame, groups: list[str], order: str, amount: Column, name: str) -> DataFrame:
    """The rows with, as ``name``, the sum of ``amount`` over all rows before them in their group.

    ``order`` is a column made by ``order_of``. Each group is cut into parts
    by the top bits of the order; parts are summed first, and only a part is
    ordered in one task. With an amount of 1 the totals are gapless numbers
    from 0. Rows that are equal in ``order`` come in any order.
    """
    part, before, value = (free_name(rows, f"_{x}") for x in ("part", "before", "value"))
    dealt = rows.withColumn(part, F.shiftright(order, ORDER_BITS - PART_BITS)).withColumn(value, amount)
    sums = dealt.groupBy(*groups, part).agg(F.sum(value).alias(before))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))

    within = Window.partitionBy(*groups, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = dealt.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0))).alias("rows")
    keys = [*groups, part]
    sums = sums.alias("sums")
    same = reduce(Column.__and__, (F.col(f"rows.{k}").eqNullSafe(F.col(f"sums.{k}")) for k in keys))
    kept = [F.col(f"rows.`{c}`") for c in rows.columns]
    total = (F.col(f"rows.{name}") + F.col(f"sums.{before}")).cast("long")
    return running.join(sums, same).select(*kept, total.alias(name))
