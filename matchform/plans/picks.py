"""Serving queries over the prediction log: top-k picks, name search, display
report, greedy lineups and team of the week."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import lineup as LU
from matchform.operators.squad import best_squad
from matchform.operators.windows import top_n_per_group
from matchform.plans.ingest import played_matches
from matchform.plans.log import settle
from matchform.session import materialize
from matchform.sources.tables import Tables

THRESHOLDS = {"5plus": "prob_5plus", "6plus": "prob_6plus"}
LIMITS = (10, 15, 20, 25)
GAMEWEEK = ["league", "season", "gw"]


def validate(threshold: str, limit: int | None = None, position: str | None = None) -> str:
    """Check request parameters; returns the probability column to rank by."""
    if threshold not in THRESHOLDS:
        raise ValueError(f"threshold must be one of {sorted(THRESHOLDS)}")
    if limit is not None and limit not in LIMITS:
        raise ValueError(f"limit must be one of {LIMITS}")
    if position is not None and position not in C.POSITIONS:
        raise ValueError(f"position must be one of {C.POSITIONS}")
    return THRESHOLDS[threshold]


def ranking(prob: str) -> list[Column]:
    """Chosen probability descending (nulls last), then name, then id."""
    return [F.col(prob).desc_nulls_last(), F.col("name").asc(), F.col("id").asc()]


def latest_gameweek_rows(log: DataFrame) -> DataFrame:
    """Rows of each league's latest logged gameweek: greatest (season, gw)."""
    latest = log.groupBy("league").agg(F.max(F.struct("season", "gw")).alias("__l"))
    return (log.join(latest, "league")
            .where((F.col("season") == F.col("__l.season")) & (F.col("gw") == F.col("__l.gw")))
            .drop("__l"))


def _pick_columns(prob: str) -> list:
    return ["league", "rank", "season", "gw", "name", "team", "position", "opponent_team_name",
            "was_home", "price", F.col(prob).alias("prob")]


def top_latest(log: DataFrame, threshold: str = "6plus", limit: int = 10,
               position: str | None = None) -> DataFrame:
    prob = validate(threshold, limit, position)
    cands = latest_gameweek_rows(log).where(F.col("price").isNotNull())
    if position:
        cands = cands.where(F.col("position") == position)
    return top_n_per_group(cands, ["league"], ranking(prob), limit).select(*_pick_columns(prob))


def top_latest_predictions(spark: SparkSession, root: str, threshold: str = "6plus",
                           limit: int = 10, position: str | None = None) -> DataFrame:
    """Top-k priced predictions of each league's latest logged gameweek."""
    return top_latest(Tables(spark, root).prediction_log, threshold, limit, position)


def top_gameweek_predictions(spark: SparkSession, root: str, season: str = "2025-26", gw: int = 10,
                             threshold: str = "6plus", limit: int = 10,
                             position: str | None = None) -> DataFrame:
    """Top-k priced predictions for a requested gameweek in every league."""
    prob = validate(threshold, limit, position)
    log = Tables(spark, root).prediction_log
    cands = log.where((F.col("season") == season) & (F.col("gw") == gw) & F.col("price").isNotNull())
    if position:
        cands = cands.where(F.col("position") == position)
    return top_n_per_group(cands, ["league"], ranking(prob), limit).select(*_pick_columns(prob))


def top_by_position(spark: SparkSession, root: str, threshold: str = "6plus",
                    limit: int = 10) -> DataFrame:
    """Top-k priced predictions per position in each league's latest gameweek."""
    prob = validate(threshold, limit)
    cands = (latest_gameweek_rows(Tables(spark, root).prediction_log)
             .where(F.col("price").isNotNull() & F.col("position").isin(*C.POSITIONS)))
    top = top_n_per_group(cands, ["league", "position"], ranking(prob), limit)
    return top.select("league", "position", "rank", "season", "gw", "name", "team",
                      "opponent_team_name", "was_home", "price", F.col(prob).alias("prob"))


def search_predictions(spark: SparkSession, root: str, term: str = "vell",
                       threshold: str = "6plus", n: int = 10) -> DataFrame:
    """Search each league's latest gameweek by a name fragment with SQLite LIKE
    rules; the ten most likely matches per league."""
    prob = validate(threshold)
    term = term.strip()
    if len(term) < 2:
        raise ValueError("search term must have at least 2 characters")
    cands = (latest_gameweek_rows(Tables(spark, root).prediction_log)
             .where(F.col("price").isNotNull() & C.sqlite_contains("name", term)))
    top = top_n_per_group(cands, ["league"], ranking(prob), n)
    return top.select("league", "rank", "season", "gw", "name", "team", "position",
                      "opponent_team_name", "was_home", "price", "prob_5plus", "prob_6plus")


def percent_text(c: str) -> Column:
    """'37.5%' (one decimal, half away from zero) or '-' when null."""
    return F.when(F.col(c).isNull(), F.lit("-")).otherwise(
        F.concat(F.round(F.col(c).cast("decimal(20,17)") * 100, 1).cast("string"), F.lit("%")))


def picks_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Display-ready text for the top priced 6+ picks of each league's latest
    gameweek: probability, price and fixture."""
    cands = (latest_gameweek_rows(Tables(spark, root).prediction_log)
             .where(F.col("price").isNotNull()))
    top = top_n_per_group(cands, ["league"], ranking("prob_6plus"), n)
    return top.select(
        "league", "rank", "name", "team", "position",
        percent_text("prob_6plus").alias("prob_text"),
        F.concat(F.lit("£"), F.format_string("%.1f", F.round("price", 1)), F.lit("m")).alias("price_text"),
        F.when(F.col("was_home"), F.concat(F.lit("vs "), F.col("opponent_team_name")))
        .otherwise(F.concat(F.lit("@ "), F.col("opponent_team_name"))).alias("fixture_text"))


def lineup_candidates(log: DataFrame, threshold: str) -> DataFrame:
    prob = validate(threshold)
    return (log.where(F.col("price").isNotNull() & F.col(prob).isNotNull()
                      & F.col("position").isin(*C.POSITIONS))
            .select(*GAMEWEEK, "name", "position", "team", "id", F.col(prob).alias("prob")))


def lineup_per_formation(spark: SparkSession, root: str, threshold: str = "6plus") -> DataFrame:
    """For every logged gameweek, the greedy eleven of each formation."""
    cands = lineup_candidates(Tables(spark, root).prediction_log, threshold)
    lineups = LU.formation_lineups(cands, GAMEWEEK)
    out = LU.explode_lineup(lineups, GAMEWEEK)
    return out.select(*GAMEWEEK, "formation", "slot", "name", "position", "team", "prob", "total_prob")


def team_of_week(spark: SparkSession, root: str, threshold: str = "6plus") -> DataFrame:
    """Team of the week per logged gameweek: the formation eleven with the
    highest summed probability."""
    cands = lineup_candidates(Tables(spark, root).prediction_log, threshold)
    best = LU.best_formation(LU.formation_lineups(cands, GAMEWEEK), GAMEWEEK)
    out = LU.explode_lineup(best, GAMEWEEK)
    return out.select(*GAMEWEEK, "slot", "formation", "name", "position", "team", "prob", "total_prob")


def team_of_week_review(spark: SparkSession, root: str, threshold: str = "6plus") -> DataFrame:
    """How each gameweek's team of the week did: the points and the hauls (6+) of the
    players whose match is known, beside the number of hauls that was expected. Only
    the picked predictions are looked up among the matches."""
    t = Tables(spark, root)
    best = LU.best_formation(LU.formation_lineups(lineup_candidates(t.prediction_log, threshold), GAMEWEEK), GAMEWEEK)
    slots = materialize(best.select(*GAMEWEEK, F.col("formation.name").alias("formation"), "total_prob",
                                    F.explode("taken").alias("p")).select("*", "p.id", "p.prob").drop("p"))
    picked = t.prediction_log.join(slots.select("id"), "id", "left_semi")
    known = F.col("actual_points").isNotNull()
    return (slots.join(settle(picked, played_matches(t, picked)).select("id", "actual_points"), "id", "left")
            .groupBy(*GAMEWEEK, "formation", "total_prob").agg(
                F.count("actual_points").cast("int").alias("n_known"), F.sum("actual_points").cast("int").alias("points"),
                F.count_if(F.col("actual_points") >= 6).cast("int").alias("n_hits"),
                F.sum(F.when(known, F.col("prob")).otherwise(0.0)).alias("expected_known")))


def value_picks(spark: SparkSession, root: str, threshold: str = "6plus", limit: int = 10) -> DataFrame:
    """Top priced picks of each league's latest gameweek ranked by the chosen
    probability per million of price (ties by name, then id)."""
    prob = validate(threshold, limit)
    cands = (latest_gameweek_rows(Tables(spark, root).prediction_log)
             .where(F.col("price").isNotNull() & (F.col("price") > 0) & F.col(prob).isNotNull())
             .withColumn("value", F.col(prob) / F.col("price")))
    top = top_n_per_group(cands, ["league"], [F.col("value").desc(), F.col("name").asc(), F.col("id").asc()], limit)
    return top.select("league", "rank", "season", "gw", "name", "team", "position", "price",
                      F.col(prob).alias("prob"), "value")


def budget_squad(spark: SparkSession, root: str, budget: float = 100.0) -> DataFrame:
    """For every logged gameweek the fifteen-player squad with the most expected 6+
    hauls (within a hundredth of the greatest possible) that ``budget`` millions can
    buy. The predictions of one league's gameweek are one group."""
    cands = Tables(spark, root).prediction_log.where(F.col("price").isNotNull() & F.col("position").isin(*C.POSITIONS)).select(
        *GAMEWEEK, "id", "name", "position", "team", "price", F.col("prob_6plus").alias("prob"))

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        squad = rows.iloc[best_squad(rows, budget)].copy()
        squad["place"] = squad["position"].map(C.POSITIONS.index)
        squad = squad.sort_values(["place", "prob", "name", "id"], ascending=[True, False, True, True])
        return squad.drop(columns="place").assign(slot=range(1, len(squad) + 1), total_price=squad["price"].sum(),
                                                  total_prob=squad["prob"].sum())

    columns = [*GAMEWEEK, "slot", "id", "name", "position", "team", "price", "prob", "total_price", "total_prob"]
    return cands.groupBy(*GAMEWEEK).applyInPandas(
        pick, "league string, season string, gw int, id bigint, name string, position string, team string, "
              "price double, prob double, slot int, total_price double, total_prob double").select(*columns)
