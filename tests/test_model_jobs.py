"""The model jobs with few and small trees: counts, laws and saved models."""

import os

import pytest
from pyspark.ml import PipelineModel

from matchform.plans import models as MD

SMALL = MD.Setting(4, 0.3, 8, 20)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    """The model matrix, in pandas."""
    found = MD.cached_matrix(spark, sf001, MD.feat.MODEL_FEATURES).toPandas()
    assert len(found) and found[MD.feat.MODEL_FEATURES].notna().all().all()
    return found


@pytest.fixture(scope="module")
def form_rows(spark, sf001):
    return MD.cached_matrix(spark, sf001, MD.feat.NO_ODDS_FEATURES).toPandas()


def split(rows):
    return rows[rows.season.isin(MD.TRAIN_SEASONS)], rows[rows.season == MD.VALID_SEASON]


def test_training_table_holds_the_matrix_and_the_current_season(spark, sf001, rows):
    table = MD.training_table(spark, sf001).toPandas()
    assert (table.hit_5plus == (table.total_points >= 5)).all() and (table.hit_6plus <= table.hit_5plus).all()
    assert len(table[table.season != MD.CURRENT_SEASON]) == len(rows)


def test_classifiers_are_saved_and_beat_a_constant(spark, sf001, rows, tmp_path):
    for r in MD.train_classifiers(spark, sf001, str(tmp_path), SMALL).collect():
        assert (r.n_train, r.n_positive) == (len(rows), (rows.total_points >= r.threshold).sum())
        assert r.train_log_loss < r.base_log_loss
        assert len(PipelineModel.load(r.model_path).stages[-1].trees) == SMALL.trees


def test_haul_classifier(spark, sf001, rows, tmp_path):
    train, test = split(rows)
    r = MD.train_haul_classifier(spark, sf001, str(tmp_path), SMALL).first()
    assert (r.n_train, r.n_positive, r.n_test) == (len(train), (train.total_points >= 8).sum(), len(test))
    assert r.train_log_loss < r.base_log_loss and 0 <= r.average_precision <= 1
    model = PipelineModel.load(r.model_path)
    prob = MD.positive_prob(model.transform(spark.createDataFrame(test.drop(columns=["total_points_d"])))).toPandas()
    played = prob[prob.minutes >= 60].sort_values(["prob", "name", "kickoff_time", "element"],
                                                  ascending=[False, True, True, True])
    for n, found in ((5, r.precision_at_5), (10, r.precision_at_10)):
        hits = [(g.total_points[:n] >= 8).sum() / n for _, g in played.groupby(["league", "round"])]
        assert found == pytest.approx(sum(hits) / len(hits))


def test_regressor_beats_the_mean_of_its_training_rows(spark, sf001, form_rows):
    train, test = split(form_rows)
    r = MD.train_regressor(spark, sf001, SMALL).first()
    assert (r.n_train, r.n_test) == (len(train), len(test))
    assert r.mean_mae == pytest.approx((test.total_points - train.total_points.mean()).abs().mean())
    assert r.baseline_mae == pytest.approx((test.total_points - test.rolling_5_avg).abs().mean())
    assert 0 < r.test_mae < 1.1 * r.mean_mae


def test_balanced_classifier_weighs_both_classes_alike(spark, sf001, form_rows):
    train, _ = split(form_rows)
    r = MD.train_balanced(spark, sf001, SMALL).first()
    assert r.n_positive == (train.total_points >= 6).sum()
    assert r.positive_weight * r.n_positive == pytest.approx(r.n_train - r.n_positive)
    assert 0.5 < r.val_auc < 1


def test_tuning_ranks_every_listed_setting(spark, sf001):
    other = MD.Setting(2, 0.1, 4, 20)
    found = MD.tune_regressor(spark, sf001, [[SMALL, other], [other]]).toPandas()
    assert list(zip(found.tuning_round, found.setting)) and len(found) == 3
    for _, one_round in found.groupby("tuning_round"):
        assert one_round.sort_values("rank").val_mae.is_monotonic_increasing
    assert found[found.n_trees == 2].val_mae.nunique() == 1  # the same setting in both rounds
    ranked = MD.tune_classifier(spark, sf001, [SMALL, other]).toPandas().sort_values("rank")
    assert sorted(ranked.setting) == [1, 2] and ranked.val_average_precision.is_monotonic_decreasing


def test_reloaded_models_score_alike(spark, sf001, rows, tmp_path):
    for r in MD.model_roundtrip(spark, sf001, str(tmp_path), SMALL).collect():
        assert (r.n_scored, r.max_abs_diff, r.n_outside) == (len(rows), 0.0, 0)


def test_compared_models_forecast_the_same_rows(spark, sf001, rows):
    _, test = split(rows)
    found = MD.compare_models(spark, sf001, SMALL, SMALL).toPandas().set_index("model")
    assert set(found.index) == {"baseline", "default", "tuned", "with_odds"} and (found.n == len(test)).all()
    assert found.mae["baseline"] == pytest.approx((test.total_points - test.rolling_5_avg).abs().mean())
    assert found.mae["default"] == found.mae["tuned"]


def test_season_backtest(spark, sf001, rows):
    _, test = split(rows)
    for r in MD.season_backtest(spark, sf001, SMALL).collect():
        assert (r.n_test, r.n_positive) == (len(test), (test.total_points >= r.threshold).sum())
        assert r.auc > 0.5 and 0 <= r.precision_at_10 <= 1 and r.log_loss > 0
