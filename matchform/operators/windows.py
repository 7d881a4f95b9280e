"""Window operators: rolling prior means, per-group top-n and latest rows.

Rolling prior mean
------------------
The model's form features are "mean of the previous ``width`` rows of an
entity, current row excluded, ignoring nulls (a null still uses a slot)".
The plain form is ``avg(c) over (partition by entity order by ... rows between
width preceding and 1 preceding)``, which sends every row of an entity to one
task. Entities are keyed on names, and a single common name can hold a large
share of all rows, so a sequence can be split into chunks (for players: one
per season). Each chunk computes its own sums and counts with a window
partitioned by the chunk, and receives a "halo": the last ``width`` rows before
it, gathered from the last ``width`` rows of each earlier chunk. No task holds
more than one chunk, and the window over chunks runs over one row for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prior_means(df: DataFrame, entity: Sequence[str], order: Sequence[str],
                values: dict[str, ColumnLike], width: int = 5,
                split_by: Sequence[str] | None = None,
                include_current: bool = False) -> DataFrame:
    """Add one column per ``values`` entry: the mean of the value over the
    entity's previous ``width`` rows in ``order`` (current row excluded), or
    over the last ``width`` rows up to and including the current one with
    ``include_current``.

    ``split_by`` names leading columns of ``order`` (for example season) that
    cut every entity's sequence into chunks; see the module notes. They and the
    entity's columns must not be null. Without ``split_by`` the plain window is
    used.
    """
    lag = 0 if include_current else 1
    if not split_by:
        w = Window.partitionBy(*entity).orderBy(*order).rowsBetween(-(width - 1 + lag), -lag)
        return df.select("*", *[F.avg(_c(v)).over(w).alias(name) for name, v in values.items()])
    return _prior_means_split(df, list(entity), list(order), values, width, list(split_by), lag)


def _prior_means_split(df: DataFrame, entity: list[str], order: list[str],
                       values: dict[str, ColumnLike], width: int,
                       split_by: list[str], lag: int) -> DataFrame:
    if order[: len(split_by)] != split_by:
        raise ValueError("split_by must be a prefix of order")
    chunk = entity + split_by
    names = list(values)
    tmp = {n: f"__v{i}" for i, n in enumerate(names)}

    base = df.select("*", *[_c(values[n]).cast("double").alias(tmp[n]) for n in names])
    in_chunk = Window.partitionBy(*chunk).orderBy(*order)
    frame = in_chunk.rowsBetween(-(width - 1 + lag), -lag)
    ranked = base.select(
        "*",
        F.row_number().over(in_chunk).alias("__rn"),
        *[F.sum(tmp[n]).over(frame).alias(f"{tmp[n]}_s") for n in names],
        *[F.count(tmp[n]).over(frame).alias(f"{tmp[n]}_n") for n in names],
    )

    # The last `width` values of each chunk, in order.
    inner = [c for c in order if c not in split_by]
    tail_rows = F.struct(*[F.col(c) for c in inner], *[F.col(tmp[n]) for n in names])
    tails = (base.select(*chunk, tail_rows.alias("__row"), F.lead(F.lit(1), width).over(in_chunk).alias("__later"))
             .where("__later is null").groupBy(*chunk)
             .agg(F.array_sort(F.collect_list("__row")).alias("__tail")))
    # The halo of a chunk: the tails of the entity's previous `width` chunks
    # (each chunk has at least one row), flattened, last `width` entries. The
    # entity is one struct here, so that the join below puts no filter on its
    # columns before the shuffle, which both sides then share.
    over_chunks = Window.partitionBy(F.struct(*entity)).orderBy(*split_by).rowsBetween(-width, -1)
    gathered = F.flatten(F.collect_list("__tail").over(over_chunks))
    halos = tails.select(
        *chunk,
        F.slice(gathered, F.greatest(F.size(gathered) - width + 1, F.lit(1)),
                F.lit(width)).alias("__halo"))

    joined = ranked.join(halos, on=chunk, how="left")
    # Rows of the frame that lie before the chunk: the frame reaches
    # width - 1 + lag rows back and the chunk holds rn - 1 of them.
    need = F.greatest(F.lit(width - 1 + lag) - (F.col("__rn") - 1), F.lit(0))
    halo = F.coalesce(F.col("__halo"), F.array().cast(halos.schema["__halo"].dataType))
    used = F.slice(halo, F.greatest(F.size(halo) - need + 1, F.lit(1)), need)
    out = []
    for n in names:
        t = tmp[n]
        h_sum = F.aggregate(used, F.lit(0.0), _adder(t))
        h_cnt = F.size(F.filter(used, _present(t)))
        total = F.coalesce(F.col(f"{t}_s"), F.lit(0.0)) + h_sum
        count = F.col(f"{t}_n") + h_cnt
        out.append(F.when(count > 0, total / count).alias(n))
    return joined.select(*df.columns, *out)


def _adder(field: str):
    return lambda acc, x: acc + F.coalesce(x[field], F.lit(0.0))


def _present(field: str):
    return lambda x: x[field].isNotNull()


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Planned as a window group limit, so each task keeps at most ``n`` rows per
    group before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def latest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike],
                     keep: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple in each group, as an
    aggregate (partial max on the map side), so a hot group costs one row per
    task rather than a sorted partition."""
    keep = [c for c in (keep or df.columns) if c not in group]
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]),
                      F.struct(*[_c(o) for o in order])).alias("__row")
    return df.groupBy(*group).agg(picked).select(*group, "__row.*")


def earliest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike],
                       keep: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` tuple in each group, as an aggregate."""
    keep = [c for c in (keep or df.columns) if c not in group]
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]),
                      F.struct(*[_c(o) for o in order])).alias("__row")
    return df.groupBy(*group).agg(picked).select(*group, "__row.*")
