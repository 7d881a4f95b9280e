"""Plan checks: fact-table jobs stay JVM-side and never funnel rows into a
single partition."""

import pytest

from matchform.plans import backtest, form, odds, picks, quality

FACT_JOBS = [
    form.form_top_n_per_gameweek, form.team_strength, form.opponent_strength_join,
    odds.market_features_historical, odds.join_coverage, odds.live_team_odds,
    backtest.roc_auc, backtest.average_precision, backtest.precision_recall_curve,
    backtest.top_n_hit_rate, backtest.baseline_backtest, picks.team_of_week,
    picks.lineup_per_formation, picks.top_latest_predictions, quality.class_balance,
    quality.history_lookup,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_python_and_no_single_partition(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(form.form_top_n_per_gameweek(spark, sf001))
    assert "expected_goals_conceded" not in text and "team_h_score" not in text
