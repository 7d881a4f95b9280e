import os

import pandas as pd
import pytest

from matchform import reference_sql
from matchform.plans import picks
from tests.conftest import assert_same, duck

SQL_CASES = [
    (picks.top_gameweek_predictions, "plans/top_gameweek.sql", ["league", "rank"]),
    (picks.top_by_position, "plans/top_by_position.sql", ["league", "position", "rank"]),
    (picks.search_predictions, "plans/search_predictions.sql", ["league", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_k_matches_reference_sql(spark, scale, job, sql, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root).toPandas(), duck(reference_sql(sql), root), key=key)


def test_invalid_parameters_are_rejected(spark, sf001):
    with pytest.raises(ValueError):
        picks.top_latest_predictions(spark, sf001, limit=11)
    with pytest.raises(ValueError):
        picks.top_latest_predictions(spark, sf001, threshold="7plus")
    with pytest.raises(ValueError):
        picks.search_predictions(spark, sf001, term="  v ")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_value_picks_match_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(picks.value_picks(spark, root).toPandas(), duck(reference_sql("plans/value_picks.sql"), root),
                key=["league", "rank"])


@pytest.mark.parametrize("job,tail,key", [
    (picks.lineup_per_formation, "lineup_per_formation", ["league", "season", "gw", "formation", "slot"]),
    (picks.team_of_week, "team_of_week", ["league", "season", "gw", "slot"]),
], ids=["lineup_per_formation", "team_of_week"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lineups_match_reference_sql(spark, scale, job, tail, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = reference_sql("plans/greedy_lineups.sql") + "\n" + reference_sql(f"plans/{tail}.sql")
    assert_same(job(spark, root).toPandas(), duck(sql, root), key=key)
