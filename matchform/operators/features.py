"""Player and club form features over the player-match panel.

A player is identified by ``(league, name)`` — namesakes merge, as the model
was trained — and a player's rows are ordered by season, round, kickoff time
and player id. A club is ``(league, team)``. Windows cross seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators.windows import earliest_per_group, latest_per_group, prior_means

PLAYER = ["league", "name"]
# Rows equal in these columns are copies of one player-match row.
ROW_KEY = ["element", "kickoff_time"]
PLAYER_ORDER = ["season", "round", "kickoff_time", "element"]
PLAYER_SPLIT = ["season"]
CLUB = ["league", "team"]
CLUB_ORDER = ["season", "round", "kickoff_time"]
# What tells a club's side of a match, the same for all of its players.
MATCH_SIDE = ["league", "season", "round", "kickoff_time", "team", "opponent_team", "was_home"]
WIDTH = 5
# A task sorts and de-duplicates about so many player-match rows at a time.
ROWS_PER_TASK = 200_000

# The eight rolling features computed per player, besides the clean-sheet pair.
FORM_FEATURES = [
    "rolling_5_avg", "rolling_5_defcon_rate", "rolling_5_xGI_points", "rolling_5_xGA",
    "rolling_5_expected_goals", "rolling_5_expected_assists",
    "rolling_5_expected_goal_involvements", "rolling_5_minutes",
]
# The twelve model features that need no odds, in model order.
NO_ODDS_FEATURES = [
    "rolling_5_avg", "rolling_5_expected_goals", "rolling_5_expected_assists",
    "rolling_5_expected_goal_involvements", "rolling_5_minutes", "rolling_5_xGI_points",
    "estimated_cs_prob", "estimated_cs_points", "opponent_rolling_5_goals_for",
    "opponent_rolling_5_goals_against", "was_home", "position",
]
# All eighteen model features, in model order.
MODEL_FEATURES = NO_ODDS_FEATURES + C.MARKET_FEATURES
# Raw columns the feature jobs read besides the player, order and copy keys.
FEATURE_INPUTS = ["team", "opponent_team", "was_home", "total_points", "minutes",
                  "defensive_contribution", *C.EXPECTED_STATS]


def task_count(rounds: DataFrame) -> list[int]:
    """How many tasks player-match rows are dealt to, for ``repartition``; empty if
    the session's own number will do."""
    tasks = rounds.count() // ROWS_PER_TASK
    return [tasks] if tasks > rounds.sparkSession.sparkContext.defaultParallelism else []


def clean_panel(rounds: DataFrame, chunked: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Distinct player-match rows without assistant-manager rows; 'GKP' read as
    'GK' and NaN expected stats read as null.

    Rows equal in player id and kickoff time are copies of one row, so with
    ``columns`` (the columns a job needs) the rows are projected to those
    columns plus the player, order and copy keys before the hash-based
    de-duplication: the result is the same and the scan reads only what the
    job uses.

    With ``chunked`` the rows are first hash-partitioned by player and season;
    the de-duplication and the rolling windows then reuse that one shuffle
    instead of each shuffling again.
    """
    df = rounds.where(C.not_assistant_manager("position"))
    if columns is not None:
        keep = list(dict.fromkeys(list(columns) + PLAYER + PLAYER_ORDER + ROW_KEY + ["position"]))
        df = df.select(*keep)
    if chunked:
        df = df.repartition(*task_count(rounds), *PLAYER, *PLAYER_SPLIT)
    df = df.distinct()
    return df.select(*[
        C.clean_position("position").alias("position") if c == "position"
        else C.nan_to_null(c).alias(c) if c in C.EXPECTED_STATS
        else F.col(c)
        for c in df.columns
    ])


def player_features(panel: DataFrame, width: int = WIDTH, split: bool = True,
                    include_latest: bool = False) -> DataFrame:
    """Rolling form, expected-stat and clean-sheet features for every panel row.

    By default each row's features summarise the matches before it (what the
    model is trained on); ``include_latest`` makes them cover the row's own
    match too, which is what serving the next match from a player's last
    played row wants."""
    values = {
        "rolling_5_avg": "total_points",
        "__defcon": C.defcon_flag("position", "defensive_contribution"),
        "rolling_5_xGI_points": C.xgi_points("position", "expected_goals", "expected_assists"),
        "rolling_5_xGA": "expected_goals_conceded",
        "rolling_5_expected_goals": "expected_goals",
        "rolling_5_expected_assists": "expected_assists",
        "rolling_5_expected_goal_involvements": "expected_goal_involvements",
        "rolling_5_minutes": "minutes",
    }
    df = prior_means(panel, PLAYER, PLAYER_ORDER, values, width,
                     split_by=PLAYER_SPLIT if split else None, include_current=include_latest)
    cs_prob = F.exp(-F.col("rolling_5_xGA"))
    return (df.withColumn("rolling_5_defcon_rate", F.coalesce(F.col("__defcon"), F.lit(0.0)))
            .drop("__defcon")
            .withColumn("estimated_cs_prob", cs_prob)
            .withColumn("estimated_cs_points", C.clean_sheet_points("position", cs_prob)))


def build_player_features(rounds: DataFrame, width: int = WIDTH) -> DataFrame:
    """The feature table: one row per distinct, non-assistant panel row."""
    panel = clean_panel(rounds, chunked=True, columns=FEATURE_INPUTS)
    feats = player_features(panel, width)
    return feats.select(
        "element", "kickoff_time", "league", "name", "season", "round", "position", "team",
        "total_points", "rolling_5_avg", "rolling_5_defcon_rate", "rolling_5_xGI_points",
        "rolling_5_xGA", "estimated_cs_prob", "estimated_cs_points",
        "rolling_5_expected_goals", "rolling_5_expected_assists",
        "rolling_5_expected_goal_involvements", "rolling_5_minutes",
    )


def club_matches(rounds: DataFrame, per_fixture: bool = False) -> DataFrame:
    """One row per club and match as the club-form model sees it.

    Per (league, season, round, team, venue) only the earliest-kickoff match
    counts; goals are oriented for and against the club; rows of one club and
    round with equal goals for and against merge, keeping the earliest kickoff.
    Grouping runs as partial aggregates, so repeated and hot keys cost nothing
    extra. With ``per_fixture`` every match of a club is kept as its own row.
    """
    if per_fixture:
        per_match = (rounds.where(C.not_assistant_manager("position"))
                     .groupBy("league", "season", "round", "team", "kickoff_time", "was_home")
                     .agg(F.first("team_h_score").alias("h"), F.first("team_a_score").alias("a")))
        return per_match.select(
            "league", "season", "round", "team",
            F.when(F.col("was_home"), F.col("h")).otherwise(F.col("a")).alias("goals_for"),
            F.when(F.col("was_home"), F.col("a")).otherwise(F.col("h")).alias("goals_against"),
            "kickoff_time")
    per_venue = (rounds.where(C.not_assistant_manager("position"))
                 .groupBy("league", "season", "round", "team", "was_home")
                 .agg(F.min_by(F.struct("kickoff_time", "team_h_score", "team_a_score"),
                               "kickoff_time").alias("m")))
    oriented = per_venue.select(
        "league", "season", "round", "team", F.col("m.kickoff_time").alias("kickoff_time"),
        F.when(F.col("was_home"), F.col("m.team_h_score")).otherwise(F.col("m.team_a_score")).alias("goals_for"),
        F.when(F.col("was_home"), F.col("m.team_a_score")).otherwise(F.col("m.team_h_score")).alias("goals_against"),
    )
    return (oriented.groupBy("league", "season", "round", "team", "goals_for", "goals_against")
            .agg(F.min("kickoff_time").alias("kickoff_time")))


def team_strength(rounds: DataFrame, width: int = WIDTH, per_fixture: bool = False,
                  include_latest: bool = False) -> DataFrame:
    """Per club row, goals for and against and their rolling prior means."""
    matches = club_matches(rounds, per_fixture)
    df = prior_means(matches, CLUB, CLUB_ORDER,
                     {"rolling_5_goals_for": "goals_for", "rolling_5_goals_against": "goals_against"},
                     width, include_current=include_latest)
    return df.select("league", "season", "round", "team", "kickoff_time", "goals_for",
                     "goals_against", "rolling_5_goals_for", "rolling_5_goals_against")


def with_opponent_name(panel: DataFrame, clubs: DataFrame) -> DataFrame:
    """Name each row's opponent from the club list of its league and season."""
    names = clubs.select("league", "season", F.col("id").alias("opponent_team"),
                         F.col("name").alias("opponent_team_name")).distinct()
    return panel.join(names, ["league", "season", "opponent_team"], "left")


def opponent_strength_join(panel: DataFrame, clubs: DataFrame, strength: DataFrame,
                           per_fixture: bool = False) -> DataFrame:
    """Attach the opponent's rolling goals form. A row whose opponent has two
    club rows in the round appears twice; one with none appears once. With
    ``per_fixture`` (and club rows built per fixture) the opponent's row of
    the same kickoff is joined, so every row appears exactly once."""
    named = with_opponent_name(panel, clubs)
    form = strength.select(
        "league", "season", "round", F.col("team").alias("opponent_team_name"),
        F.col("kickoff_time").alias("opponent_kickoff_time"),
        F.col("rolling_5_goals_for").alias("opponent_rolling_5_goals_for"),
        F.col("rolling_5_goals_against").alias("opponent_rolling_5_goals_against"))
    keys = ["league", "season", "round", "opponent_team_name"]
    if per_fixture:
        cond = [named[k] == form[k] for k in keys] + [named["kickoff_time"] == form["opponent_kickoff_time"]]
        return named.join(form, cond, "left").drop(*[form[k] for k in keys])
    return named.join(form, keys, "left")


def latest_team_form(strength: DataFrame) -> DataFrame:
    """Each club's last row over all seasons, with its (already lagged) form
    renamed as an opponent's."""
    last = latest_per_group(strength, CLUB, CLUB_ORDER,
                            keep=["season", "round", "kickoff_time", "rolling_5_goals_for",
                                  "rolling_5_goals_against"])
    return last.select(
        "league", "team", "season", "round", "kickoff_time",
        F.col("rolling_5_goals_for").alias("opponent_rolling_5_goals_for"),
        F.col("rolling_5_goals_against").alias("opponent_rolling_5_goals_against"))


def points_form(rounds: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct non-assistant rows with ``form``: mean points of the player's
    previous ``width`` rows."""
    panel = clean_panel(rounds, chunked=True, columns=["total_points", "minutes"])
    return prior_means(panel, PLAYER, PLAYER_ORDER, {"form": "total_points"}, width, split_by=PLAYER_SPLIT)


__all__ = [
    "clean_panel", "player_features", "build_player_features", "club_matches", "team_strength",
    "with_opponent_name", "opponent_strength_join", "latest_team_form", "points_form",
    "earliest_per_group", "FORM_FEATURES", "NO_ODDS_FEATURES", "MODEL_FEATURES",
]
