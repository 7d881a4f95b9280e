"""Backtest metrics over scored rows: errors, top-n overlap and precision,
ranking curves and probability losses.

Exact curves at scale
---------------------
ROC AUC, average precision and the precision-recall curve all need, for each
distinct score s, the positives and negatives scoring at least s. Rows are
first counted per (group, score), the counts are cut into ranges of scores, and
totals run over the ranges (``operators/ranges.py``), so no task has to hold all
scores of a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.ranges import in_ranges, running_totals

EPS = 2.220446049250313e-16
TIES = ["name", "kickoff_time", "element"]


def tie_break() -> list[Column]:
    return [F.col(c).asc() for c in TIES]


def _grouped(fn):
    """Let a metric run over the whole input when no group columns are given."""
    def run(df: DataFrame, group: Sequence[str], *args, **kwargs) -> DataFrame:
        if group:
            return fn(df, list(group), *args, **kwargs)
        return fn(df.withColumn("__all", F.lit(0)), ["__all"], *args, **kwargs).drop("__all")
    run.__doc__ = fn.__doc__
    run.__name__ = fn.__name__
    return run


def score_counts(df: DataFrame, group: Sequence[str], score: str, label: Column) -> DataFrame:
    """Positive and negative row counts per (group, distinct score)."""
    y = label.cast("int")
    return (df.where(F.col(score).isNotNull())
            .groupBy(*group, F.col(score).alias("score"))
            .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")))


def cumulative_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and distinct score, highest first, ``tp`` and ``fp``: positives and
    negatives with at least that score; ``P`` and ``N``: those of the whole group."""
    group = list(group)
    order = [F.col("score").desc()]
    ranges = in_ranges(counts, [*map(F.col, group), *order])
    totals = ranges.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return running_totals(ranges, order, {"tp": "pos", "fp": "neg"}, within=group).join(totals, group)


@_grouped
def pr_curve(df: DataFrame, group: Sequence[str], score: str, label: Column) -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    cum = cumulative_counts(score_counts(df, group, score, label), group)
    return cum.select(*group, F.col("score").alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
                      F.col("fp").cast("bigint").alias("fp"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))


@_grouped
def ranking_metrics(df: DataFrame, group: Sequence[str], score: str, label: Column) -> DataFrame:
    """n, positives, ROC AUC (ties count a half) and average precision
    (step-wise, not trapezoid) per group."""
    group = list(group)
    cum = cumulative_counts(score_counts(df, group, score, label), group)
    auc_term = F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") / F.lit(2.0))
    ap_term = F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = cum.groupBy(*group).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(auc_term).alias("__auc"), F.sum(ap_term).alias("__ap"))
    return agg.select(
        *group, (F.col("P") + F.col("N")).cast("bigint").alias("n"), F.col("P").cast("bigint").alias("n_positive"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__auc") / (F.col("P") * F.col("N"))).alias("auc"),
        F.when(F.col("P") > 0, F.col("__ap") / F.col("P")).alias("average_precision"))


@_grouped
def binned_auc(df: DataFrame, group: Sequence[str], score: str, label: Column,
               halvings: int = 10) -> DataFrame:
    """Approximate ROC AUC from score bins that hold about equally many rows,
    two to the power of ``halvings`` per group, however close together the
    scores lie; pairs inside one bin count a half."""
    group = list(group)
    scored = df.where(F.col(score).isNotNull())
    shares = F.array(*[F.lit(i / 2**halvings) for i in range(1, 2**halvings)])
    rng = scored.groupBy(*group).agg(F.percentile_approx(score, shares, 20_000).alias("__cuts"))
    steps = F.array(*[F.lit(2**i) for i in reversed(range(halvings))])
    b = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("__cuts", at + step - 1) < F.col(score), at + step).otherwise(at))
    y = label.cast("int")
    per_bin = (scored.join(rng, group).groupBy(*group, b.alias("__b"))
               .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")))
    below = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_bin.withColumn("__nb", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = cum.groupBy(*group).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("__nb") + F.col("neg") / F.lit(2.0))).alias("__s"))
    return agg.select(*group, (F.col("P") + F.col("N")).cast("bigint").alias("n"),
                      F.col("P").cast("bigint").alias("n_positive"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("__s") / (F.col("P") * F.col("N"))).alias("auc_approx"))


def log_loss(df: DataFrame, group: Sequence[str], prob: str, label: Column) -> DataFrame:
    """Mean log loss with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(prob), F.lit(EPS)), F.lit(1 - EPS))
    y = label.cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return (df.where(F.col(prob).isNotNull()).groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss")))


def mae_by_cohort(df: DataFrame, group: Sequence[str], pred: str, actual: str = "total_points",
                  minutes: str = "minutes", cutoff: int = 60) -> DataFrame:
    """MAE and row count for all rows with a forecast and for rows where the
    player played at least ``cutoff`` minutes."""
    err = F.abs(F.col(actual) - F.col(pred))
    played = F.col(minutes) >= cutoff
    agg = df.where(F.col(pred).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_all"), F.avg(err).alias("mae_all"),
        F.count_if(played).alias("n_60"), F.avg(F.when(played, err)).alias("mae_60"))
    return agg


def gameweek_lists(df: DataFrame, gameweek: Sequence[str], pred: str, n: int,
                   actual: str = "total_points", tasks: Sequence[int] = ()) -> DataFrame:
    """Per gameweek: predicted and actual top-``n`` rows (ties by name, kickoff,
    player id) reduced to their overlap of distinct names and the predicted
    top-``n``'s hits at 6+ points. One shuffle by gameweek, to as many ``tasks`` as given."""
    gameweek = list(gameweek)
    rows = df.where(F.col(pred).isNotNull()).repartition(*tasks, *gameweek)
    wp = Window.partitionBy(*gameweek).orderBy(F.col(pred).desc(), *tie_break())
    wa = Window.partitionBy(*gameweek).orderBy(F.col(actual).desc(), *tie_break())
    ranked = rows.withColumn("__rp", F.row_number().over(wp)).withColumn("__ra", F.row_number().over(wa))
    return ranked.groupBy(*gameweek).agg(
        F.size(F.array_intersect(F.collect_set(F.when(F.col("__rp") <= n, F.col("name"))),
                                 F.collect_set(F.when(F.col("__ra") <= n, F.col("name"))))).alias("overlap"),
        *[F.count_if((F.col("__rp") <= k) & (F.col(actual) >= 6)).alias(f"hits_{k}") for k in (5, 10, 15)])
