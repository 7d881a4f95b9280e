"""Form jobs over the past-season panel: feature tables, club strength,
opponent joins and in-form rankings. Each job takes a session and the folder
holding the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import features as feat
from matchform.session import fresh_path, spread_for_write
from matchform.operators.windows import top_n_per_group
from matchform.plans.ingest import whole_panel
from matchform.sources.tables import Tables

GAMEWEEK = ["league", "season", "round"]


def tie_break():
    """Ties between equal scores go to the earlier name, kickoff and player id."""
    return [F.col("name").asc(), F.col("kickoff_time").asc(), F.col("element").asc()]


def form_top_n(rounds: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most in-form players going into each gameweek."""
    formed = feat.points_form(rounds).where(F.col("form").isNotNull())
    top = top_n_per_group(formed, GAMEWEEK, [F.col("form").desc(), *tie_break()], n)
    return top.select("league", "season", "round", "rank", "element", "name",
                      "kickoff_time", "form")


def form_top_n_per_gameweek(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten most in-form players per (league, season, round); form is the mean
    points of a player's previous five matches."""
    return form_top_n(Tables(spark, root).player_rounds, n)


def player_feature_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rolling player features for every past player-match row, written
    partitioned by league and season to ``out_path`` (by default a new folder
    under the shared checkpoint location) and read back from there."""
    feats = feat.build_player_features(Tables(spark, root).player_rounds)
    out_path = out_path or fresh_path(spark, "player_features")
    (spread_for_write(feats, ["league", "season"]).write.mode("overwrite")
     .partitionBy("league", "season").parquet(out_path))
    back = spark.read.parquet(out_path)
    return back.select(*feats.columns)


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Per club and round: goals for and against and their rolling prior means."""
    return feat.team_strength(Tables(spark, root).player_rounds)


def latest_team_form(spark: SparkSession, root: str) -> DataFrame:
    """Each club's most recent rolling goals form over all past seasons."""
    return feat.latest_team_form(feat.team_strength(Tables(spark, root).player_rounds))


def opponent_strength_join(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row with its opponent's name and rolling goals form; a row
    whose opponent played twice in the round appears once per such match."""
    t = Tables(spark, root)
    rounds = t.player_rounds
    panel = feat.clean_panel(rounds, columns=["team", "opponent_team"])
    joined = feat.opponent_strength_join(panel, t.clubs, feat.team_strength(rounds))
    return joined.select(
        "element", "kickoff_time", "opponent_kickoff_time", "league", "season", "round", "name",
        "team", "opponent_team_name", "opponent_rolling_5_goals_for",
        "opponent_rolling_5_goals_against")


def price_trend(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    """Per player of a league's latest season, how price and mean points moved
    over the last ``width`` matches; form is set against the matches before."""
    panel = whole_panel(Tables(spark, root)).select(
        "league", "element", "season", "round", "kickoff_time", "name", "team", "position", "value", "total_points")
    latest = panel.groupBy("league").agg(F.max("season").alias("latest"))
    rows = top_n_per_group(panel, ["league", "element"], [F.desc("season"), F.desc("round"), F.desc("kickoff_time")],
                           2 * width, "back")
    recent = F.col("back") <= width
    last = F.min_by(F.struct("season", "name", "team", "position", "kickoff_time", "value"), "back").alias("last")
    trend = rows.groupBy("league", "element").agg(
        last, F.max_by("value", F.when(recent, F.col("back"))).alias("first_value"),
        F.avg(F.when(recent, F.col("total_points"))).alias("form"),
        F.avg(F.when(~recent, F.col("total_points"))).alias("earlier"))
    return trend.join(latest, "league").where("last.season = latest").select(
        "league", "element", "last.name", "last.team", "last.position", F.col("last.kickoff_time").alias("last_kickoff"),
        "last.value", (F.col("last.value") - F.col("first_value")).alias("value_change"),
        "form", (F.col("form") - F.col("earlier")).alias("form_change"))
