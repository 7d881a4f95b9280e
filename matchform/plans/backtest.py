"""Backtest jobs: forecast quality of scored hold-out rows, and the five-match
form baseline backtested over every past season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import features as feat
from matchform.operators import metrics as M
from matchform.operators.windows import top_n_per_group
from matchform.plans.picks import THRESHOLDS
from matchform.sources.tables import Tables

MODEL_GAMEWEEK = ["model", "league", "season", "round"]


def _six_plus() -> F.Column:
    return F.col("total_points") >= 6


def forecast_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE of each model's points forecast, for all scored rows and for
    players who played at least an hour."""
    agg = M.mae_by_cohort(Tables(spark, root).backtest_scores, ["model"], "pred_points")
    cohorts = F.array(
        F.struct(F.lit("all").alias("cohort"), F.col("n_all").alias("n"), F.col("mae_all").alias("mae")),
        F.struct(F.lit("minutes_60").alias("cohort"), F.col("n_60").alias("n"), F.col("mae_60").alias("mae")))
    return agg.select("model", F.inline(cohorts))


def _lists(spark: SparkSession, root: str, n: int) -> DataFrame:
    return M.gameweek_lists(Tables(spark, root).backtest_scores, MODEL_GAMEWEEK, "pred_points", n)


def top_n_hit_rate(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Mean share of each gameweek's actual top-n names also in the model's
    predicted top n (dividing by n even for smaller gameweeks)."""
    return _lists(spark, root, n).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_gameweeks"), F.avg(F.col("overlap") / F.lit(float(n))).alias("hit_rate"))


def overlap_by_gameweek(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per model: mean, sample deviation, min and max of the per-gameweek
    overlap between predicted and actual top n."""
    return _lists(spark, root, n).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_gameweeks"), F.avg("overlap").alias("mean_overlap"),
        F.stddev_samp("overlap").alias("std_overlap"),
        F.min("overlap").cast("int").alias("min_overlap"), F.max("overlap").cast("int").alias("max_overlap"))


def precision_at_n(spark: SparkSession, root: str) -> DataFrame:
    """Mean share of the predicted top n (5, 10, 15) per gameweek reaching six points."""
    per = _lists(spark, root, 10)
    rows = F.array(*[F.struct(F.lit(k).alias("n"), (F.col(f"hits_{k}") / F.lit(float(k))).alias("p"))
                     for k in (5, 10, 15)])
    return (per.select("model", F.inline(rows)).groupBy("model", "n")
            .agg(F.avg("p").alias("precision")))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of each model's 6+ probability (ties count a half)."""
    r = M.ranking_metrics(Tables(spark, root).backtest_scores, ["model"], "prob_6plus", _six_plus())
    return r.select("model", "n", "n_positive", "auc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision (step-wise) of each model's 6+ probability."""
    r = M.ranking_metrics(Tables(spark, root).backtest_scores, ["model"], "prob_6plus", _six_plus())
    return r.select("model", "average_precision")


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each model's 6+ probability at every distinct score."""
    return M.pr_curve(Tables(spark, root).backtest_scores, ["model"], "prob_6plus", _six_plus())


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean log loss of each model's 6+ probability."""
    return M.log_loss(Tables(spark, root).backtest_scores, ["model"], "prob_6plus", _six_plus())


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ROC AUC from 65,536 score bins per model."""
    return M.binned_auc(Tables(spark, root).backtest_scores, ["model"], "prob_6plus", _six_plus())


def backtest_picks(spark: SparkSession, root: str, model: str = "default", threshold: str = "6plus",
                   round: int | None = None, offset: int = 0, n: int = 10) -> DataFrame:
    """A model's top predicted players for one backtest round per league,
    beside the points they actually scored. The round is given, or each
    league's last round minus ``offset``."""
    if threshold not in THRESHOLDS:
        raise ValueError(f"threshold must be one of {sorted(THRESHOLDS)}")
    prob = THRESHOLDS[threshold]
    rows = Tables(spark, root).backtest_scores.where(F.col("model") == model)
    if round is None:
        target = rows.groupBy("league").agg((F.max("round") - F.lit(offset)).alias("__round"))
    else:
        target = rows.select("league").distinct().withColumn("__round", F.lit(round))
    chosen = rows.join(target, "league").where((F.col("round") == F.col("__round")) & F.col(prob).isNotNull())
    top = top_n_per_group(chosen, ["league"], [F.col(prob).desc(), *M.tie_break()], n)
    return top.select("league", "rank", "season", "round", "element", "name", "position",
                      F.col(prob).alias("prob"), "total_points", "minutes")


def baseline_backtest(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Five-match form as a points forecast for every past season: error,
    top-ten overlap and six-point precision."""
    rounds = Tables(spark, root).player_rounds
    formed = feat.points_form(rounds).where(F.col("form").isNotNull())
    err = M.mae_by_cohort(formed, ["season"], "form")
    lists = M.gameweek_lists(formed, ["league", "season", "round"], "form", n, tasks=feat.task_count(rounds))
    ranks = lists.groupBy("season").agg(
        F.avg(F.col("overlap") / F.lit(float(n))).alias("hit_rate_10"),
        F.avg(F.col(f"hits_{n}") / F.lit(float(n))).alias("precision_10"))
    return err.join(ranks, "season", "left").select(
        "season", F.col("n_all").alias("n"), F.col("mae_all").alias("mae"), "n_60", "mae_60",
        "hit_rate_10", "precision_10")


def prediction_calibration(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Per model and probability bin (equal width over [0, 1]): rows, mean
    predicted 6+ probability and the observed 6+ rate, to check that the
    probabilities mean what they say."""
    rows = Tables(spark, root).backtest_scores.where(F.col("prob_6plus").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("prob_6plus") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (rows.groupBy("model", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("prob_6plus").alias("mean_prob"),
                 F.avg(_six_plus().cast("double")).alias("observed_rate"))
            .select("model", "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"), "n", "mean_prob",
                    "observed_rate"))
