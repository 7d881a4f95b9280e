import pytest
from pyspark.sql import functions as F

from matchform import reference_sql
from matchform.operators import features as feat
from matchform.operators.windows import prior_means
from matchform.plans import form
from matchform.session import setting
from matchform.sources.tables import Tables
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_form_top_n_matches_reference_sql(spark, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = form.form_top_n_per_gameweek(spark, root).toPandas()
    want = duck(reference_sql("plans/form_top_n.sql"), root)
    assert_same(got, want, key=["league", "season", "round", "rank"])


def test_prior_mean_small_case(spark):
    # Values 2, null, 6, 1, null x5, 9, 3 give the documented prior means.
    vals = [2, None, 6, 1, None, None, None, None, None, 9, 3]
    rows = [("L", "p", "2021-22", i + 1, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "league string, name string, season string, round int, v int")
    want = [None, 2, 2, 4, 3, 3, 3.5, 3.5, 1, None, 9]
    for split in (None, ["season", "round"]):
        got = (prior_means(df, ["league", "name"], ["season", "round"], {"m": "v"}, 5, split_by=split)
               .orderBy("round").select("m").toPandas()["m"].tolist())
        got = [None if g != g or g is None else g for g in got]
        assert got == want, (split, got)


def test_split_prior_mean_equals_plain_window(spark, odd):
    rounds = spark.read.parquet(f"{odd}/player_rounds.parquet").where(F.col("position") != "AM").distinct()
    order = ["season", "round", "kickoff_time", "element"]
    vals = {"a": "total_points", "b": "expected_goals"}
    plain = prior_means(rounds, ["league", "name"], order, vals).select("element", "kickoff_time", "a", "b")
    split = prior_means(rounds, ["league", "name"], order, vals, split_by=["season", "round"]) \
        .select("element", "kickoff_time", F.col("a").alias("a2"), F.col("b").alias("b2"))
    j = plain.join(split, ["element", "kickoff_time"])
    bad = j.where(~(F.col("a").eqNullSafe(F.col("a2")) | (F.abs(F.col("a") - F.col("a2")) < 1e-9))
                  | ~(F.col("b").eqNullSafe(F.col("b2")) | (F.abs(F.col("b") - F.col("b2")) < 1e-9)))
    assert j.count() == plain.count()
    assert bad.count() == 0


def test_prior_mean_split_by_season_equals_plain_window(spark, odd):
    rounds = spark.read.parquet(f"{odd}/player_rounds.parquet").where(F.col("position") != "AM").distinct()
    order = ["season", "round", "kickoff_time", "element"]
    plain = prior_means(rounds, ["league", "name"], order, {"a": "minutes"}).select("element", "kickoff_time", "a")
    mixed = prior_means(rounds, ["league", "name"], order, {"a": "minutes"}, split_by=["season"]) \
        .select("element", "kickoff_time", F.col("a").alias("b"))
    j = plain.join(mixed, ["element", "kickoff_time"])
    assert j.count() == plain.count()
    assert j.where(~(F.col("a").eqNullSafe(F.col("b")) | (F.abs(F.col("a") - F.col("b")) < 1e-9))).count() == 0


def test_include_current_small_case(spark):
    # Points 2, 4, 12: the last row's lagged form is 3, with its own match 6.
    rows = [("L", "p", "2025-26", i + 1, v) for i, v in enumerate([2, 4, 12])]
    df = spark.createDataFrame(rows, "league string, name string, season string, round int, v int")
    for split in (None, ["season", "round"]):
        lagged = prior_means(df, ["league", "name"], ["season", "round"], {"m": "v"}, 5, split_by=split).orderBy("round").toPandas()["m"].tolist()
        current = prior_means(df, ["league", "name"], ["season", "round"], {"m": "v"}, 5, split_by=split, include_current=True).orderBy("round").toPandas()["m"].tolist()
        assert lagged[-1] == 3 and current == [2, 3, 6]


def test_include_current_split_equals_plain(spark, odd):
    rounds = spark.read.parquet(f"{odd}/player_rounds.parquet").where(F.col("position") != "AM").distinct()
    order = ["season", "round", "kickoff_time", "element"]
    plain = prior_means(rounds, ["league", "name"], order, {"a": "total_points"}, include_current=True) \
        .select("element", "kickoff_time", "a")
    split = prior_means(rounds, ["league", "name"], order, {"a": "total_points"}, split_by=["season", "round"], include_current=True) \
        .select("element", "kickoff_time", F.col("a").alias("b"))
    j = plain.join(split, ["element", "kickoff_time"])
    assert j.count() == plain.count()
    assert j.where(~(F.abs(F.col("a") - F.col("b")) < 1e-9)).count() == 0


def test_per_fixture_keeps_every_match_once(spark, odd):
    from matchform.operators import features as feat
    rounds = spark.read.parquet(f"{odd}/player_rounds.parquet")
    clubs = spark.read.parquet(f"{odd}/clubs.parquet")
    matches = feat.club_matches(rounds, per_fixture=True)
    keys = ["league", "season", "round", "team", "kickoff_time"]
    assert matches.count() == matches.select(*keys).distinct().count()
    panel = feat.clean_panel(rounds, columns=["team", "opponent_team"])
    joined = feat.opponent_strength_join(panel, clubs, feat.team_strength(rounds, per_fixture=True), per_fixture=True)
    assert joined.count() == panel.count()
    default = feat.opponent_strength_join(panel, clubs, feat.team_strength(rounds))
    assert default.count() >= panel.count()


def test_partitions_follow_the_number_of_rows(spark, sf001, monkeypatch):
    rounds = Tables(spark, sf001).player_rounds
    monkeypatch.setattr(feat, "ROWS_PER_TASK", rounds.count() // 40)
    panel = feat.clean_panel(rounds, chunked=True)
    assert panel.rdd.getNumPartitions() >= 40
    assert panel.count() == feat.clean_panel(rounds).count()


def test_means_over_seasons_shuffle_the_matches_once(spark, sf001, capsys):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        feat.player_features(feat.clean_panel(Tables(spark, sf001).player_rounds, chunked=True)).explain("formatted")
    assert "ReusedExchange" in capsys.readouterr().out
