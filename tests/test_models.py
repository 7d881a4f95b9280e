import os
import random
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from matchform.operators import metrics as M
from matchform.plans import models as MD
from matchform.session import materialize, setting
from matchform.sources.tables import Tables


def test_refit_reproduces_the_same_model(spark, sf001):
    small = MD.Setting(5, 0.1, 8, 20)
    m1 = MD.cached_matrix(spark, sf001, MD.feat.MODEL_FEATURES)
    m2 = MD.cached_matrix(spark, sf001, MD.feat.MODEL_FEATURES)
    a = MD.fit_threshold_classifiers(m1, MD.feat.MODEL_FEATURES, small, thresholds=(6,))[6]
    b = MD.fit_threshold_classifiers(m2, MD.feat.MODEL_FEATURES, small, thresholds=(6,))[6]
    pa = MD.positive_prob(a.transform(m1)).select(*MD.MATRIX_KEY, F.col("prob").alias("pa"))
    pb = MD.positive_prob(b.transform(m1)).select(*MD.MATRIX_KEY, F.col("prob").alias("pb"))
    diff = pa.join(pb, MD.MATRIX_KEY).agg(F.max(F.abs(F.col("pa") - F.col("pb")))).first()[0]
    assert diff == 0.0


def test_classifier_beats_constant_on_planted_signal(spark):
    # Made-up rows: the label follows the form feature, other features are noise.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        form = rng.uniform(0, 10)
        rows.append((i, "MID", rng.random() < 0.5, form, rng.uniform(0, 90), 1.0 if form + rng.gauss(0, 1.5) > 6 else 0.0))
    df = spark.createDataFrame(rows, "id long, position string, was_home boolean, rolling_5_avg double, "
                                     "rolling_5_minutes double, hit_6plus double")
    feats = ["rolling_5_avg", "rolling_5_minutes", "was_home", "position"]
    df = MD.prepare(df)
    model = Pipeline(stages=MD.assembler_stages(feats) + [MD.classifier(MD.Setting(20, 0.1, 8, 20), "hit_6plus")]).fit(df)
    scored = MD.positive_prob(model.transform(df))
    ll = M.log_loss(scored, [], "prob", F.col("hit_6plus") == 1).first()["log_loss"]
    rate = df.agg(F.avg("hit_6plus")).first()[0]
    import math
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert ll < base
    auc = M.ranking_metrics(scored, [], "prob", F.col("hit_6plus") == 1).first()["auc"]
    assert auc > 0.8


def test_importance_laws(spark, sf001):
    small = MD.Setting(4, 0.1, 8, 20)
    matrix = MD.cached_matrix(spark, sf001, MD.feat.MODEL_FEATURES)
    models = MD.fit_threshold_classifiers(matrix, MD.feat.MODEL_FEATURES, small)
    model_dir = tempfile.mkdtemp(prefix="models-")
    for t, m in models.items():
        m.write().overwrite().save(f"{model_dir}/threshold={t}")
    table = MD.importance_table(spark, models, model_dir).toPandas()
    for t, m in models.items():
        rows = table[table.threshold == t]
        assert len(rows) == 18 and sorted(rows["rank"]) == list(range(1, 19))
        internal = sum(tree.numNodes - (tree.numNodes + 1) // 2 for tree in m.stages[-1].trees)
        assert rows["split_count"].sum() == internal
        assert rows["gain"].sum() == pytest.approx(1.0)


def test_settings_with_the_same_learner_parameters_fit_once():
    calls = []

    def job(s):
        def run():
            calls.append(s.fitted_as)
            return s.fitted_as
        return run

    grid = [MD.Setting(500, 0.03, 15, 50), MD.Setting(500, 0.03, 20, 50), MD.Setting(500, 0.03, 10, 60)]
    out = MD.fit_distinct(grid, job, 2)
    assert out == [g.fitted_as for g in grid]
    assert sorted(calls) == sorted({g.fitted_as for g in grid}) and len(calls) == 2


def test_matrix_equals_lookups_for_every_player_row(spark, odd):
    t = Tables(spark, odd)
    # Made up for the test: some matches lack their club, round or venue.
    gap = lambda c, i: F.when(F.crc32(F.col("element").cast("string")) % 7 != i, F.col(c)).alias(c)
    rounds = materialize(t.player_rounds.select(
        *[gap(c, i) if c in ("team", "round", "was_home") else c for i, c in enumerate(t.player_rounds.columns)]))
    odds = MD.O.historical_team_odds(t.match_odds, t.team_aliases)
    players = MD.feat.player_features(MD.feat.clean_panel(rounds, columns=MD.feat.FEATURE_INPUTS))
    want = MD.O.market_features_for_panel(
        MD.feat.opponent_strength_join(players, t.clubs, MD.feat.team_strength(rounds)), odds)
    got = MD.feature_matrix(t, rounds)
    assert sorted(got.columns) == sorted(want.columns)
    columns = [*MD.MATRIX_KEY, "name", "team", "round", "was_home", "opponent_team_name", *MD.C.MARKET_FEATURES,
               "opponent_rolling_5_goals_for", "opponent_rolling_5_goals_against"]
    got, want = materialize(got.select(columns)), materialize(want.select(columns))
    assert got.where("team is null").count() and got.where("market_cs_prob is not null").count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_only_one_lookup_shuffles_the_players_rows(spark, sf001, capsys):
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        MD.feature_matrix(Tables(spark, sf001)).select(
            "rolling_5_avg", "market_cs_prob", "opponent_rolling_5_goals_for").explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert len([step for step in steps if ") Exchange" in step and "rolling_5_avg" in step]) == 1
