import os

import pytest
from pyspark.sql import functions as F

from matchform import reference_sql
from matchform.functions import columns as C
from matchform.operators import odds as O
from matchform.plans import odds
from tests.conftest import assert_same, duck

SCALES = ["sf0.001", "odd"]


def root_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_implied_total_goals(spark, scale):
    got = odds.implied_total_goals(spark, root_of(scale)).toPandas()
    want = duck(reference_sql("plans/implied_goal_rate.sql"), root_of(scale))
    assert_same(got, want, key=["division", "home_team", "away_team"], tol=1e-7)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_historical_odds(spark, scale):
    got = odds.ingest_historical_odds(spark, root_of(scale)).toPandas()
    want = duck(reference_sql("plans/typed_match_odds.sql"), root_of(scale))
    got["match_date"] = got["match_date"].astype("datetime64[us]")
    want["match_date"] = want["match_date"].astype("datetime64[us]")
    assert_same(got, want, key=["league", "season", "home_team", "away_team", "match_date"])


@pytest.mark.parametrize("scale", SCALES)
def test_probability_sum_summary(spark, scale):
    got = odds.probability_sum_summary(spark, root_of(scale)).toPandas()
    want = duck(reference_sql("plans/probability_sum.sql"), root_of(scale))
    assert_same(got, want, tol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_join_coverage(spark, scale):
    got = odds.join_coverage(spark, root_of(scale)).toPandas()
    want = duck(reference_sql("plans/join_coverage.sql"), root_of(scale))
    got["teams_without_odds"] = got["teams_without_odds"].map(lambda v: tuple(v))
    want["teams_without_odds"] = want["teams_without_odds"].map(lambda v: tuple(v))
    assert_same(got, want, key=["league", "season"])


@pytest.mark.parametrize("scale", SCALES)
def test_team_name_mismatches(spark, scale):
    got = odds.team_name_mismatches(spark, root_of(scale)).toPandas()
    want = duck(reference_sql("plans/team_name_mismatches.sql"), root_of(scale))
    assert_same(got, want, key=["league", "season", "team"])


def test_devig_and_rate_small_cases(spark):
    df = spark.createDataFrame([(1.9, 3.8, 3.8, 2.0, 2.0)], "h double, d double, a double, o double, u double")
    probs = O.with_match_probabilities(df, "h", "d", "a", "o", "u")
    sides = O.by_team(probs.withColumn("home_team", F.lit("H")).withColumn("away_team", F.lit("A")), [])
    rows = {r["was_home"]: r for r in sides.collect()}
    assert rows[True]["team_win_prob"] == pytest.approx(0.5)
    assert rows[True]["team_draw_prob"] == pytest.approx(0.25)
    assert rows[True]["market_expected_goals_for"] == pytest.approx(1.671288, abs=1e-6)
    assert rows[False]["market_expected_goals_for"] == pytest.approx(1.002773, abs=1e-6)
    assert rows[True]["market_cs_prob"] == pytest.approx(0.366861, abs=1e-6)
    assert rows[False]["market_cs_prob"] == pytest.approx(0.188005, abs=1e-6)
    rates = spark.createDataFrame([(0.5,), (0.4,), (0.6,), (0.99,), (0.0001,), (None,)], "p double") \
        .select(C.implied_goal_rate("p").alias("r")).toPandas()["r"].tolist()
    assert rates[0] == pytest.approx(2.674060, abs=1e-6)
    assert rates[1] == pytest.approx(2.285077, abs=1e-6)
    assert rates[2] == pytest.approx(3.105379, abs=1e-6)
    assert all(r != r or r is None for r in rates[3:])


def test_consensus_small_case(spark):
    from matchform.schemas import LIVE_ODDS
    book = lambda key, h, d, a, totals: (key, key, None, [
        ("h2h", None, [("Home", h, None), ("Away", a, None), ("Draw", d, None)]),
        ("totals", None, totals)])
    docs = [
        ("m1", None, "L", "s", "2026-01-01T15:00:00Z", "Home", "Away",
         [book("b1", 2.0, 3.0, 4.0, [("Over", 1.9, 2.5), ("Under", 1.9, 2.5)]),
          book("b2", 2.5, 3.5, 3.0, [("Over", 1.5, 3.5), ("Under", 2.5, 3.5)])]),
        ("m2", None, "L", "s", "2026-01-01T15:00:00Z", "X", "Y", []),
    ]
    import datetime
    docs = [(d[0], datetime.datetime(2026, 1, 1), *d[2:]) for d in docs]
    df = spark.createDataFrame(docs, LIVE_ODDS)
    got = {r["id"]: r for r in O.latest_consensus(df).collect()}
    assert (got["m1"]["avgh"], got["m1"]["avgd"], got["m1"]["avga"]) == (2.25, 3.25, 3.5)
    assert got["m1"]["avg_over_25"] == 1.9 and got["m1"]["avg_under_25"] == 1.9
    assert got["m2"]["avgh"] is None and got["m2"]["n_bookmakers"] == 0
    flat = O.flatten_live_odds(df)
    assert flat.where("id = 'm2'").count() == 1
    assert flat.where("id = 'm1'").count() == 10
