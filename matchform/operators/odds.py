"""Bookmaker odds: typing, margin removal, implied goal rates, consensus
prices of live documents and per-club market features.

Live documents are reduced to consensus prices row by row with higher-order
array functions, so no shuffle is needed to average over bookmakers; only the
pick of each match's latest poll groups rows, and it runs as a partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform import schemas as S
from matchform.functions import columns as C
from matchform.operators.windows import latest_per_group

PRICES = ["avg_home", "avg_draw", "avg_away", "avg_over_25", "avg_under_25"]
PRICE_NAMES = ["avgh", "avgd", "avga", "avg_over_25", "avg_under_25"]


def typed_match_odds(match_odds: DataFrame) -> DataFrame:
    """Distinct historical odds rows with a season label, a match date and
    usable prices (null or non-positive prices become null)."""
    df = match_odds.distinct()
    return df.select(
        "league",
        C.season_from_division("division").alias("season"),
        C.day_first_date("match_day").alias("match_date"),
        F.col("match_time").alias("kickoff_hhmm"),
        "home_team", "away_team",
        *[F.when(F.col(p) > 0, F.col(p)).alias(n) for p, n in zip(
            PRICES, PRICE_NAMES)],
    )


def apply_aliases(df: DataFrame, aliases: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Replace each named club column once by its canonical name for the same
    league; spellings without an alias pass through unchanged. A single
    lookup per column, never chained."""
    table = (aliases.where(F.col("source") == source)
             .select("league", "alias", "name").distinct())
    out = df
    for i, c in enumerate(columns):
        a = table.select(F.col("alias").alias(c), F.col("league"),
                         F.col("name").alias(f"__name{i}"))
        out = (out.join(a, ["league", c], "left")
               .withColumn(c, F.coalesce(F.col(f"__name{i}"), F.col(c)))
               .drop(f"__name{i}"))
    return out


def with_match_probabilities(df: DataFrame, home: str, draw: str, away: str,
                             over: str, under: str) -> DataFrame:
    """Margin-free result and over-2.5 probabilities plus the implied goal rate."""
    ph, pd_, pa = C.devig_three_way(home, draw, away)
    po = C.devig_two_way(over, under)
    return (df.withColumn("p_home", ph).withColumn("p_draw", pd_).withColumn("p_away", pa)
            .withColumn("prob_over_25", po)
            .withColumn("match_expected_goals", C.implied_goal_rate("prob_over_25")))


def by_team(df: DataFrame, keep: list[str]) -> DataFrame:
    """Two rows per match (home side and away side) carrying the six market
    features, built in one pass with ``inline`` over a two-element array."""
    rate = F.col("match_expected_goals")
    ph, pd_, pa = F.col("p_home"), F.col("p_draw"), F.col("p_away")

    def side(is_home: bool, team: str, opponent: str, win: Column, lose: Column) -> Column:
        feats = C.side_market_features(win, pd_, lose, rate)
        return F.struct(F.lit(is_home).alias("was_home"), F.col(team).alias("team"),
                        F.col(opponent).alias("opponent_team_name"),
                        *[v.alias(k) for k, v in feats.items()])

    sides = F.array(side(True, "home_team", "away_team", ph, pa),
                    side(False, "away_team", "home_team", pa, ph))
    return df.select(*keep, F.inline(sides))


def historical_team_odds(match_odds: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per past match and side: league, season, match date, club, opponent,
    venue and the six market features."""
    typed = typed_match_odds(match_odds)
    named = apply_aliases(typed, aliases, "historical", ["home_team", "away_team"])
    probs = with_match_probabilities(named, "avgh", "avgd", "avga", "avg_over_25", "avg_under_25")
    return by_team(probs, ["league", "season", "match_date"])


def market_features_for_panel(panel: DataFrame, team_odds: DataFrame) -> DataFrame:
    """Left-join the six market features to panel rows (which carry
    ``opponent_team_name``) on league, season, UTC match date, club, opponent
    and venue."""
    keyed = panel.withColumn("__date", C.utc_date("kickoff_time"))
    odds = team_odds.withColumnRenamed("match_date", "__date")
    return keyed.join(odds, ["league", "season", "__date", "team", "opponent_team_name", "was_home"],
                      "left").drop("__date")


# ---------------------------------------------------------------- live documents

def _outcomes(bookmakers: Column) -> Column:
    """Every quoted outcome of a document as struct(market, name, price, point)."""
    empty_b = F.array().cast(T.ArrayType(S.BOOKMAKER))
    empty_m = F.array().cast(T.ArrayType(S.MARKET))
    empty_o = F.array().cast(T.ArrayType(S.OUTCOME))
    return F.flatten(F.transform(
        F.coalesce(bookmakers, empty_b),
        lambda b: F.flatten(F.transform(
            F.coalesce(b["markets"], empty_m),
            lambda m: F.transform(
                F.coalesce(m["outcomes"], empty_o),
                lambda o: F.struct(m["key"].alias("market"), o["name"].alias("name"),
                                   o["price"].alias("price"), o["point"].alias("point")))))))


def _mean_price(outcomes: Column, keep) -> Column:
    chosen = F.filter(outcomes, lambda o: keep(o) & o["price"].isNotNull())
    total = F.aggregate(chosen, F.lit(0.0), lambda acc, o: acc + o["price"])
    return F.when(F.size(chosen) > 0, total / F.size(chosen))


def _h2h(o: Column) -> Column:
    return o["market"] == "h2h"


def _line(o: Column) -> Column:
    return (o["market"] == "totals") & (o["point"] == C.TOTALS_LINE)


def consensus_prices(live: DataFrame) -> DataFrame:
    """Per document: mean home, draw, away, over-2.5 and under-2.5 prices over
    its bookmakers (null when nothing is quoted) and the bookmaker count.

    h2h outcomes named exactly as the home or away side are that side's; any
    other h2h outcome is a draw. Totals outcomes at the 2.5 line named 'Over'
    are overs; the others at that line are unders.
    """
    outs = _outcomes(F.col("bookmakers"))
    home, away = F.col("home_team"), F.col("away_team")
    return live.select(
        "id", "snapshot_at", "league", "commence_time", "home_team", "away_team",
        _mean_price(outs, lambda o: _h2h(o) & (o["name"] == home)).alias("avgh"),
        _mean_price(outs, lambda o: _h2h(o) & ~o["name"].eqNullSafe(home)
                    & ~o["name"].eqNullSafe(away)).alias("avgd"),
        _mean_price(outs, lambda o: _h2h(o) & (o["name"] == away)).alias("avga"),
        _mean_price(outs, lambda o: _line(o) & (o["name"] == "Over")).alias("avg_over_25"),
        _mean_price(outs, lambda o: _line(o) & ~o["name"].eqNullSafe("Over")).alias("avg_under_25"),
        F.coalesce(F.size("bookmakers"), F.lit(0)).cast("int").alias("n_bookmakers"),
    ).withColumn("n_bookmakers", F.greatest(F.col("n_bookmakers"), F.lit(0)))

def latest_consensus(live: DataFrame) -> DataFrame:
    """Consensus prices of each match's latest poll (copies count once)."""
    per_doc = consensus_prices(live)
    latest = latest_per_group(per_doc, ["id"], ["snapshot_at"])
    return latest.withColumn("commence_time", C.iso_timestamp("commence_time"))


def live_team_odds(live: DataFrame, aliases: DataFrame) -> DataFrame:
    """Six market features per club for each upcoming match, from its latest
    poll; club names are mapped to canonical spellings after the outcomes are
    classified."""
    cons = latest_consensus(live)
    named = apply_aliases(cons, aliases, "live", ["home_team", "away_team"])
    probs = with_match_probabilities(named, "avgh", "avgd", "avga", "avg_over_25", "avg_under_25")
    return by_team(probs, ["id", "league", "commence_time"]).select(
        "id", "was_home", "league", "commence_time", "team", "opponent_team_name",
        *C.MARKET_FEATURES)


def flatten_live_odds(live: DataFrame) -> DataFrame:
    """One row per (document, bookmaker, market, outcome); documents,
    bookmakers and markets that quote nothing keep one row with nulls below."""
    docs = live.distinct()
    b = docs.select("id", "snapshot_at", "league", "commence_time", "home_team", "away_team",
                    F.explode_outer("bookmakers").alias("b"))
    m = b.select("*", F.explode_outer("b.markets").alias("m"))
    o = m.select("*", F.explode_outer("m.outcomes").alias("o"))
    return o.select(
        "id", "snapshot_at", "league", C.iso_timestamp("commence_time").alias("commence_time"),
        "home_team", "away_team", F.col("b.key").alias("bookmaker"), F.col("m.key").alias("market"),
        F.col("o.name").alias("outcome_name"), F.col("o.price").alias("price"),
        F.col("o.point").alias("point"))
