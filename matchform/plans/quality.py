"""Data-quality reports over the raw player-match table. Each is one or two
aggregates, so they stay cheap whatever the table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions import columns as C
from matchform.operators import features as feat
from matchform.operators import odds as O
from matchform.sources.tables import Tables

THRESHOLDS = (5, 6, 8)
QUANTILES = (0.5, 0.9, 0.99)


def _missing(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    """The ``top`` columns of the raw player-match table with the most missing
    values (null, or NaN in floating-point columns)."""
    df = Tables(spark, root).player_rounds
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])
    flat = counts.select(F.inline(pairs))
    order = [F.col("nulls").desc(), F.col("column_name").asc()]
    # One row per column of the table, so the global ranking window is small.
    return flat.withColumn("rank", F.row_number().over(Window.orderBy(*order))).where(F.col("rank") <= top)


def season_coverage(spark: SparkSession, root: str, column: str = "expected_goals") -> DataFrame:
    """Rows per season and how many carry a value in ``column``."""
    df = Tables(spark, root).player_rounds
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    return df.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(~_missing(df, column)).alias("n_present"))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of position, team and opponent_team as text (a null
    appears once as null), in one pass over the table."""
    df = Tables(spark, root).player_rounds
    cols = ["position", "team", "opponent_team"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs)).distinct()


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct non-assistant rows reaching 5, 6 and 8 points, per season."""
    df = Tables(spark, root).player_rounds.where(C.not_assistant_manager("position")).select(
        "element", "kickoff_time", "season", "total_points").distinct()
    agg = df.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"),
                                   *[F.count_if(F.col("total_points") >= t).alias(f"p{t}") for t in THRESHOLDS])
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"p{t}").alias("n_positive"))
                     for t in THRESHOLDS])
    return agg.select("season", "n_rows", F.inline(rows)).select(
        "season", "threshold", "n_rows", "n_positive",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"))


def approx_player_counts(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per league and season."""
    return (Tables(spark, root).player_rounds.groupBy("league", "season")
            .agg(F.approx_count_distinct("element", rsd).cast("bigint").alias("approx_players")))


def approx_points_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per season and
    position among players who played (rank error at most n / accuracy)."""
    df = (Tables(spark, root).player_rounds
          .select("element", "kickoff_time", "season", "position", "minutes", "total_points").distinct()
          .where(F.col("position").isNotNull() & (F.col("position") != "AM") & (F.col("minutes") > 0))
          .withColumn("position", C.clean_position("position")))
    qs = F.percentile_approx("total_points", F.array(*[F.lit(q) for q in QUANTILES]), accuracy)
    agg = df.groupBy("season", "position").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select("season", "position", "n", *[F.col("q")[i].cast("int").alias(name)
                                                   for i, name in enumerate(["p50", "p90", "p99"])])


def history_lookup(spark: SparkSession, root: str, pattern: str = "vell$", n: int = 5,
                   season: str | None = None) -> DataFrame:
    """The most recent ``n`` match rows (repeats included) of players whose
    name matches a regular expression anywhere, ignoring case (Unicode too)."""
    df = Tables(spark, root).player_rounds
    rows = df.where(F.col("name").isNotNull() & F.col("name").rlike("(?iu)" + pattern))
    if season is not None:
        rows = rows.where(F.col("season") == season)
    order = [F.col(c).desc() for c in ["season", "round", "kickoff_time", "element", "league"]]
    return rows.orderBy(*order).limit(n).select(
        "league", "element", "name", "team", "season", "round", "kickoff_time", "total_points", "minutes")


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between the form-based and the market-implied
    clean-sheet probability over player-match rows that have both, per season and
    over all of them."""
    t = Tables(spark, root)
    form = feat.player_features(feat.clean_panel(t.player_rounds, chunked=True, columns=feat.FEATURE_INPUTS))
    both = O.market_features_for_panel(feat.with_opponent_name(form, t.clubs),
                                       O.historical_team_odds(t.match_odds, t.team_aliases)).dropna(
        subset=["estimated_cs_prob", "market_cs_prob"])
    return both.rollup("season").agg(
        F.count("*").alias("n"), F.corr("estimated_cs_prob", "market_cs_prob").alias("correlation")).select(
        F.coalesce("season", F.lit("all")).alias("season"), "n", "correlation")
