"""Running totals and row numbers over a whole sorted table.

A window without partitions would bring all rows to one task. Here the table is
cut into ranges of its sort order, totals run within each range, and every range
adds what the ranges before it hold. Tasks follow the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import stage_table

RANGE = "__range"


def in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Write the table range by range, with each row's range number beside it."""
    cut = df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id())
    return stage_table(cut, "ranges")


def running_totals(ranges: DataFrame, order: Sequence[Column], totals: dict[str, Column | str],
                   within: Sequence[str] = ()) -> DataFrame:
    """Add one column per entry of ``totals``: its sum over all rows up to this
    one in ``order``; a total of ``F.lit(1)`` numbers the rows.

    ``ranges`` comes from :func:`in_ranges`, cut by ``within`` and ``order``.
    With ``within`` (columns that are never null), totals start anew in each group.
    """
    keys = [*within, RANGE]
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*within).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.sum(F.col(v) if isinstance(v, str) else v) for name, v in totals.items()}
    per_range = ranges.groupBy(*keys).agg(*[s.alias(name) for name, s in sums.items()])
    starts = per_range.select(*keys, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__{name}") for name in sums])
    summed = ranges.select("*", *[s.over(here).alias(name) for name, s in sums.items()]).join(starts, keys)
    return summed.select(*ranges.drop(RANGE).columns,
                         *[(F.col(name) + F.col(f"__{name}")).alias(name) for name in sums])
