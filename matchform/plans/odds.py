"""Odds jobs: typed historical odds, implied goal rates, market features per
player-match row, live odds flattening, consensus and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import features as feat
from matchform.operators import odds as O
from matchform.session import fresh_path, spread_for_write, stage_table
from matchform.sources import csv_files as CSV
from matchform.sources.tables import Tables


def ingest_historical_odds(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Raw odds-file rows -> typed match odds (season label, match date,
    usable prices), written partitioned by league and season and read back."""
    typed = O.typed_match_odds(Tables(spark, root).match_odds)
    out_path = out_path or fresh_path(spark, "match_odds")
    (spread_for_write(typed, ["league", "season"])
     .write.mode("overwrite").partitionBy("league", "season").parquet(out_path))
    return spark.read.parquet(out_path).select(*typed.columns)


def load_season_files(clubs_path: str, odds_path: str, aliases: DataFrame, out_path: str | None = None) -> DataFrame:
    """Typed odds of all seasons with the clubs' ids, from CSV files.

    Club files lie in ``league=../season=..`` folders, odds files in
    ``league=../division=..``; their columns may be in any order. Club names are
    replaced once by the historical aliases; of several clubs with a name the
    smallest id counts. The table is written partitioned by league and season, and
    lines that don't fit their file's header go to ``_damaged_lines`` beside it."""
    spark = aliases.sparkSession
    clubs = (CSV.club_columns(CSV.scan_csv(spark, clubs_path, base=clubs_path)).where(f"{CSV.DAMAGED} is null")
             .groupBy("league", "season", "name").agg(F.min("id").alias("id")))
    lines = stage_table(CSV.odds_columns(CSV.scan_csv(spark, odds_path, base=odds_path)), "odds_lines")
    rows = lines.where(f"{CSV.DAMAGED} is null").select(
        "league", C.season_from_division("division").alias("season"), C.day_first_date("match_day").alias("match_date"),
        "home_team", "away_team", *[C.nan_to_null(p).alias(n) for p, n in zip(O.PRICES, O.PRICE_NAMES)])
    named = O.apply_aliases(rows.withColumns({"home": F.col("home_team"), "away": F.col("away_team")}),
                            aliases, "historical", ["home", "away"])
    for side in ("home", "away"):
        ids = clubs.select("league", "season", F.col("name").alias(side), F.col("id").alias(f"{side}_id"))
        named = named.join(ids, ["league", "season", side], "left")
    found = named.select("league", "season", "match_date", "home_team", "away_team", "home_id", "away_id", *O.PRICE_NAMES)

    out_path = out_path or fresh_path(spark, "season_odds")
    spread_for_write(found, ["league", "season"]).write.mode("overwrite").partitionBy("league", "season").parquet(out_path)
    (lines.where(f"{CSV.DAMAGED} is not null").select(CSV.FILE, CSV.DAMAGED)
     .write.mode("overwrite").parquet(f"{out_path}/_damaged_lines"))
    return spark.read.schema(found.schema).parquet(out_path).select(*found.columns)


def implied_total_goals(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct historical match row: the margin-free over-2.5 probability
    and the Poisson total-goals rate that implies it."""
    odds = Tables(spark, root).match_odds.distinct()
    po = C.devig_two_way("avg_over_25", "avg_under_25")
    return odds.select("league", "division", "home_team", "away_team",
                       po.alias("prob_over_25")).withColumn(
        "match_expected_goals", C.implied_goal_rate("prob_over_25"))


def historical_market_panel(t: Tables) -> DataFrame:
    """Distinct non-assistant panel rows, opponent named, with the six
    historical market features (null when no odds row matches)."""
    panel = feat.with_opponent_name(
        feat.clean_panel(t.player_rounds, columns=["team", "opponent_team", "was_home"]), t.clubs)
    return O.market_features_for_panel(panel, O.historical_team_odds(t.match_odds, t.team_aliases))


def market_features_historical(spark: SparkSession, root: str) -> DataFrame:
    """Margin-free market win, draw and goal expectations for each past
    player-match row."""
    df = historical_market_panel(Tables(spark, root))
    return df.select("element", "kickoff_time", "league", "season", "team", "opponent_team_name",
                     "was_home", *C.MARKET_FEATURES)


def probability_sum_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of home + draw + away probabilities after margin removal
    (they should sum to one): count, mean, sample deviation, min, quartiles
    by linear interpolation, max."""
    odds = Tables(spark, root).match_odds.distinct()
    priced = odds.where((F.col("avg_home") > 0) & (F.col("avg_draw") > 0) & (F.col("avg_away") > 0))
    ph, pd_, pa = C.devig_three_way("avg_home", "avg_draw", "avg_away")
    s = priced.select((ph + pd_ + pa).alias("s"))
    q = F.percentile("s", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return s.agg(
        F.count("s").alias("n"), F.avg("s").alias("mean"), F.stddev_samp("s").alias("std"),
        F.min("s").alias("min"), q.alias("q"), F.max("s").alias("max"),
    ).select("n", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p75"), "max")


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per league and season: panel rows without a historical odds row, and
    the sorted clubs those rows belong to."""
    t = Tables(spark, root)
    panel = feat.with_opponent_name(
        feat.clean_panel(t.player_rounds, columns=["team", "opponent_team", "was_home"]), t.clubs)
    typed = O.apply_aliases(O.typed_match_odds(t.match_odds), t.team_aliases, "historical",
                            ["home_team", "away_team"])
    keys = (typed.select("league", "season", F.col("match_date").alias("__date"),
                         F.col("home_team").alias("__home"), F.col("away_team").alias("__away"))
            .distinct().withColumn("__covered", F.lit(True)))
    keyed = panel.select(
        "league", "season", "team", C.utc_date("kickoff_time").alias("__date"),
        F.when(F.col("was_home"), F.col("team")).otherwise(F.col("opponent_team_name")).alias("__home"),
        F.when(F.col("was_home"), F.col("opponent_team_name")).otherwise(F.col("team")).alias("__away"))
    joined = keyed.join(keys, ["league", "season", "__date", "__home", "__away"], "left")
    missing = F.col("__covered").isNull()
    return joined.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_without_odds"),
        F.sort_array(F.collect_set(F.when(missing, F.col("team")))).alias("teams_without_odds"))


def team_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Club spellings found only in the historical odds (after one alias
    lookup) or only in the player panel, per league and season."""
    t = Tables(spark, root)
    typed = O.apply_aliases(
        t.match_odds.select("league", C.season_from_division("division").alias("season"),
                            "home_team", "away_team"),
        t.team_aliases, "historical", ["home_team", "away_team"])
    odds_names = typed.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("team"))
    sides = (odds_names.select("league", "season", "team", F.lit(1).alias("o"), F.lit(0).alias("p"))
             .unionByName(t.player_rounds.select("league", "season", "team", F.lit(0).alias("o"),
                                                 F.lit(1).alias("p"))))
    per_name = sides.groupBy("league", "season", "team").agg(F.max("o").alias("o"), F.max("p").alias("p"))
    return (per_name.where(F.col("o") != F.col("p"))
            .select("league", "season", "team",
                    F.when(F.col("o") == 1, F.lit("odds_only")).otherwise(F.lit("panel_only")).alias("side")))


def ingest_live_odds(spark: SparkSession, root: str) -> DataFrame:
    """Polled live odds documents flattened to one row per quoted outcome."""
    return O.flatten_live_odds(Tables(spark, root).live_odds)


def live_team_odds(spark: SparkSession, root: str) -> DataFrame:
    """Six market features per club for upcoming matches, from each match's
    latest poll."""
    t = Tables(spark, root)
    return O.live_team_odds(t.live_odds, t.team_aliases)


def live_odds_audit(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming matches whose latest poll lacks full result prices or
    over/under 2.5 prices."""
    cons = O.latest_consensus(Tables(spark, root).live_odds)
    has_result = F.col("avgh").isNotNull() & F.col("avgd").isNotNull() & F.col("avga").isNotNull()
    has_totals = F.col("avg_over_25").isNotNull() & F.col("avg_under_25").isNotNull()
    return (cons.select("id", "league", "home_team", "away_team", "snapshot_at", "n_bookmakers",
                        has_result.alias("has_result"), has_totals.alias("has_totals"))
            .where(~F.col("has_result") | ~F.col("has_totals")))
