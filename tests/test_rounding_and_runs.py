"""Small cases where a value is null, close to another or half way between two."""

from pyspark.sql import functions as F

from matchform.operators import metrics
from matchform.plans.picks import percent_text
from matchform.session import path_exists, shared_dir


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(0.2875,), (0.0,), (1.0,), (0.0005,), (None,)], "p double")
    assert [r[0] for r in df.select(percent_text("p")).collect()] == ["28.8%", "0.0%", "100.0%", "0.1%", "-"]


def test_binned_auc_of_scores_that_lie_close_together(spark):
    df = spark.range(4000).selectExpr("'m' model", "if(id = 0, 1.0D, 0.5D + id * 1e-9) s", "int(id % 7 = 0 or id > 3000) y")
    got = metrics.binned_auc(df, ["model"], "s", F.col("y") == 1).first().auc_approx
    rows = sorted((r.s, r.y) for r in df.collect())
    below = wins = 0
    for _, y in rows:
        below, wins = below + (1 - y), wins + y * below
    assert abs(got - wins / (below * (len(rows) - below))) < 0.005


def test_paths_are_tested_not_guessed(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, f"{tmp_path}/none")
    assert shared_dir(spark)
