"""Declared schemas for every table and landed document the library reads.

Reading with a declared schema (rather than inferring one per file) keeps the
column types stable across seasons and file layouts, and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER_ROUNDS = _struct(
    ("name", _S), ("position", _S), ("team", _S), ("element", _L), ("league", _S),
    ("season", _S), ("round", _I), ("kickoff_time", _TS), ("opponent_team", _I),
    ("was_home", _B), ("team_h_score", _I), ("team_a_score", _I), ("total_points", _I),
    ("minutes", _I), ("expected_goals", _D), ("expected_assists", _D),
    ("expected_goal_involvements", _D), ("expected_goals_conceded", _D),
    ("defensive_contribution", _I), ("value", _I),
)

CLUBS = _struct(("league", _S), ("season", _S), ("id", _I), ("name", _S), ("short_name", _S))

TEAM_ALIASES = _struct(("source", _S), ("league", _S), ("alias", _S), ("name", _S))

MATCH_ODDS = _struct(
    ("league", _S), ("division", _S), ("match_day", _S), ("match_time", _S),
    ("home_team", _S), ("away_team", _S), ("avg_home", _D), ("avg_draw", _D),
    ("avg_away", _D), ("avg_over_25", _D), ("avg_under_25", _D),
)

OUTCOME = _struct(("name", _S), ("price", _D), ("point", _D))
MARKET = _struct(("key", _S), ("last_update", _S), ("outcomes", T.ArrayType(OUTCOME)))
BOOKMAKER = _struct(("key", _S), ("title", _S), ("last_update", _S), ("markets", T.ArrayType(MARKET)))

LIVE_ODDS = _struct(
    ("id", _S), ("snapshot_at", _TS), ("league", _S), ("sport_key", _S),
    ("commence_time", _S), ("home_team", _S), ("away_team", _S),
    ("bookmakers", T.ArrayType(BOOKMAKER)),
)

BOOTSTRAP_DOCS = _struct(("league", _S), ("fetched_at", _TS), ("body", _S))

FIXTURE_LIST = _struct(
    ("id", _L), ("league", _S), ("event", _I), ("kickoff_time", _S), ("team_h", _I),
    ("team_a", _I), ("finished", _B), ("team_h_score", _I), ("team_a_score", _I),
)

PLAYER_FEEDS = _struct(("element", _L), ("league", _S), ("fetched_at", _TS), ("status", _I), ("body", _S))

GAMEWEEK_FILES = _struct(("path", _S), ("league", _S), ("season", _S), ("body", _S))

PREDICTION_LOG = _struct(
    ("id", _L), ("league", _S), ("season", _S), ("gw", _I), ("name", _S), ("position", _S),
    ("team", _S), ("opponent_team_name", _S), ("was_home", _B), ("price", _D),
    ("prob_5plus", _D), ("prob_6plus", _D), ("actual_points", _I), ("run_timestamp", _TS),
)

PREDICTION_BATCH = _struct(
    ("league", _S), ("season", _S), ("gw", _I), ("name", _S), ("position", _S), ("team", _S),
    ("opponent_team_name", _S), ("was_home", _B), ("kickoff_time", _TS), ("price", _D),
    ("prob_5plus", _D), ("prob_6plus", _D), ("run_timestamp", _TS),
)

BACKTEST_SCORES = _struct(
    ("model", _S), ("league", _S), ("season", _S), ("round", _I), ("element", _L),
    ("name", _S), ("position", _S), ("kickoff_time", _TS), ("minutes", _I),
    ("total_points", _I), ("pred_points", _D), ("prob_5plus", _D), ("prob_6plus", _D),
)

TABLES: dict[str, T.StructType] = {
    "player_rounds": PLAYER_ROUNDS,
    "clubs": CLUBS,
    "team_aliases": TEAM_ALIASES,
    "match_odds": MATCH_ODDS,
    "live_odds": LIVE_ODDS,
    "bootstrap_docs": BOOTSTRAP_DOCS,
    "fixture_list": FIXTURE_LIST,
    "player_feeds": PLAYER_FEEDS,
    "prediction_log": PREDICTION_LOG,
    "prediction_batch": PREDICTION_BATCH,
    "backtest_scores": BACKTEST_SCORES,
    "gameweek_files": GAMEWEEK_FILES,
}

# Game-state snapshot document (the body of a bootstrap_docs row).
BOOTSTRAP_BODY = _struct(
    ("events", T.ArrayType(_struct(
        ("id", _I), ("name", _S), ("deadline_time", _S), ("finished", _B),
        ("is_current", _B), ("is_next", _B),
    ))),
    ("teams", T.ArrayType(_struct(("id", _I), ("name", _S), ("short_name", _S)))),
    ("elements", T.ArrayType(_struct(
        ("id", _L), ("first_name", _S), ("second_name", _S), ("web_name", _S), ("team", _I),
        ("element_type", _I), ("now_cost", _I), ("total_points", _I),
        ("expected_goal_involvements", _S), ("status", _S),
    ))),
)

# One entry of a player's per-match history. The expected stats arrive as text
# and are parsed separately so that a bad value nulls one field, not the row.
HISTORY_ENTRY = _struct(
    ("element", _L), ("fixture", _L), ("opponent_team", _I), ("total_points", _I),
    ("was_home", _B), ("kickoff_time", _S), ("team_h_score", _I), ("team_a_score", _I),
    ("round", _I), ("minutes", _I), ("expected_goals", _S), ("expected_assists", _S),
    ("expected_goal_involvements", _S), ("expected_goals_conceded", _S),
    ("defensive_contribution", _I), ("value", _I),
)

PLAYER_FEED_BODY = _struct(("history", T.ArrayType(HISTORY_ENTRY)))

# Stored prediction log: one row per (league, season, name, gw) after an upsert.
LOG_COLUMNS = [
    "league", "season", "gw", "name", "position", "team", "opponent_team_name", "was_home",
    "price", "prob_5plus", "prob_6plus", "actual_points", "run_timestamp",
]
LOG_PARTITIONS = ["league", "season", "gw"]
