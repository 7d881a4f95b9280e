"""Landed JSON documents: game-state snapshots, fixture lists and per-player
history fetches.

Documents are parsed with declared schemas (``from_json``), never inferred, and
only after the snapshot each job needs has been chosen, so a league's older
snapshots are not parsed when only its latest one matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform import schemas as S
from matchform.functions import columns as C
from matchform.operators.windows import latest_per_group


def latest_snapshots(docs: DataFrame) -> DataFrame:
    """Each league's game-state document with the greatest ``fetched_at``."""
    return latest_per_group(docs, ["league"], ["fetched_at"], keep=["fetched_at", "body"])


def parse_snapshots(docs: DataFrame) -> DataFrame:
    """league, fetched_at and the parsed document ``doc``."""
    return docs.select("league", "fetched_at", F.from_json("body", S.BOOTSTRAP_BODY).alias("doc"))


def snapshot_teams(parsed: DataFrame) -> DataFrame:
    """(league, fetched_at, team_id, team_name) for every club of each snapshot."""
    return (parsed.select("league", "fetched_at", F.inline_outer("doc.teams"))
            .where(F.col("id").isNotNull())
            .select("league", "fetched_at", F.col("id").alias("team_id"), F.col("name").alias("team_name"))
            .dropDuplicates(["league", "fetched_at", "team_id"]))


def snapshot_elements(parsed: DataFrame, players_only: bool = True) -> DataFrame:
    """Every element of each snapshot with its display name and position.

    ``name`` is first name, one space, second name exactly as stored (null if
    either part is null). With ``players_only`` managers (type 5) are dropped.
    """
    els = parsed.select("league", "fetched_at", F.inline_outer("doc.elements")).where(F.col("id").isNotNull())
    if players_only:
        els = els.where(F.col("element_type").between(1, 4))
    return els.select(
        "league", "fetched_at", F.col("id").alias("element"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("second_name")).alias("name"),
        "web_name", C.position_of_element_type("element_type").alias("position"),
        F.col("team").alias("team_id"), "now_cost", "total_points", "element_type")


def roster(parsed: DataFrame, keep_unnamed_teams: bool = False) -> DataFrame:
    """Players of the given snapshots with club name and price (now_cost / 10).
    Players whose club id has no entry in the same snapshot are dropped unless
    ``keep_unnamed_teams``."""
    els = snapshot_elements(parsed)
    teams = snapshot_teams(parsed)
    how = "left" if keep_unnamed_teams else "inner"
    return (els.join(teams, ["league", "fetched_at", "team_id"], how)
            .withColumn("price", F.col("now_cost") / F.lit(10.0))
            .withColumnRenamed("team_name", "team"))


def next_gameweek(parsed: DataFrame) -> DataFrame:
    """(league, gw): the smallest event id flagged as next in each snapshot."""
    return (parsed.select("league", F.inline_outer("doc.events"))
            .where(F.col("is_next"))
            .groupBy("league").agg(F.min("id").alias("gw")))


def fixture_sides(fixtures: DataFrame, gw: DataFrame, teams: DataFrame) -> DataFrame:
    """Two rows per fixture of each league's next gameweek (home and away
    side) with both club names; fixtures with an unnamed club are dropped."""
    chosen = (fixtures.join(gw.withColumnRenamed("gw", "event"), ["league", "event"], "inner")
              .withColumn("gw", F.col("event")))
    home = teams.select("league", F.col("team_id").alias("team_h"), F.col("team_name").alias("home_name"))
    away = teams.select("league", F.col("team_id").alias("team_a"), F.col("team_name").alias("away_name"))
    named = chosen.join(home, ["league", "team_h"], "inner").join(away, ["league", "team_a"], "inner")
    sides = F.array(
        F.struct(F.lit(True).alias("was_home"), F.col("home_name").alias("team"),
                 F.col("away_name").alias("opponent_team_name")),
        F.struct(F.lit(False).alias("was_home"), F.col("away_name").alias("team"),
                 F.col("home_name").alias("opponent_team_name")))
    return named.select("league", "gw", F.col("id").alias("fixture_id"),
                        C.iso_timestamp("kickoff_time").alias("kickoff_time"), F.inline(sides))


# ------------------------------------------------------------- player history

def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Distinct fetches with ``history`` parsed; ``usable`` marks a successful
    fetch whose body is JSON holding a history array.

    The parser stops at the end of a document and would overlook what follows it.
    So the body is read as the first of two entries, of which the second repeats its
    length: text after the document breaks the list or moves that entry."""
    docs = feeds.distinct()
    size = F.length("body")
    pair = F.concat(F.lit("["), F.col("body"), F.lit(',{"length":'), size, F.lit("}]"))
    entry = T.ArrayType(T.StructType([*S.PLAYER_FEED_BODY, T.StructField("length", T.IntegerType())]))
    read = docs.withColumn("read", F.from_json(pair, entry))
    whole = (F.size("read") == 2) & (F.get("read", F.lit(1))["length"] == size)
    parsed = read.select("element", "league", "fetched_at", "status", F.when(whole, F.get("read", F.lit(0))).alias("doc"))
    return parsed.select(
        "element", "league", "fetched_at", "status", F.col("doc.history").alias("history"),
        ((F.col("status") == 200) & F.col("doc.history").isNotNull()).alias("usable"))


def fetch_summary(feeds: DataFrame) -> DataFrame:
    """One row per (league, element) from a single parse of its fetches: the
    newest usable fetch (``fetched_at``, ``history``; null when none was
    usable), the number of fetches and whether any was usable."""
    parsed = parse_feeds(feeds)
    newest = F.max_by(F.struct("fetched_at", "history"), F.when(F.col("usable"), F.col("fetched_at")))
    return (parsed.groupBy("league", "element")
            .agg(newest.alias("best"), F.count(F.lit(1)).alias("n_fetches"),
                 F.max(F.col("usable").cast("int")).alias("ok"))
            .select("league", "element", F.col("best.fetched_at").alias("fetched_at"),
                    F.col("best.history").alias("history"), "n_fetches", (F.col("ok") == 1).alias("usable")))


def latest_usable_fetches(feeds: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per (league, element) the usable fetch with the greatest ``fetched_at``."""
    summary = summary if summary is not None else fetch_summary(feeds)
    return summary.where("usable").select("league", "element", "fetched_at", "history")


def failed_elements(feeds: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Players none of whose fetches was usable, with their fetch count."""
    summary = summary if summary is not None else fetch_summary(feeds)
    return summary.where(~F.col("usable")).select("league", "element", "n_fetches")


def history_rows(fetches: DataFrame) -> DataFrame:
    """One row per history entry of each fetch, typed: kickoff time as a UTC
    instant, expected stats parsed from text (null if absent or bad)."""
    h = fetches.select("element", "league", "fetched_at", F.explode("history").alias("h"))
    return h.select(
        "element", "league", "fetched_at",
        F.col("h.fixture").alias("fixture"), F.col("h.round").alias("round"),
        C.iso_timestamp("h.kickoff_time").alias("kickoff_time"),
        F.col("h.opponent_team").alias("opponent_team"), F.col("h.was_home").alias("was_home"),
        F.col("h.total_points").alias("total_points"), F.col("h.minutes").alias("minutes"),
        F.col("h.team_h_score").alias("team_h_score"), F.col("h.team_a_score").alias("team_a_score"),
        *[C.number_from_text(f"h.{s}").alias(s) for s in C.EXPECTED_STATS],
        F.col("h.defensive_contribution").alias("defensive_contribution"),
        F.col("h.value").alias("value"))
