import os

import duckdb
import pytest

from matchform import reference_sql
from matchform.plans import quality as Q
from tests.conftest import assert_same, duck

CASES = [
    (Q.null_profile, "plans/null_profile.sql", ["column_name"]),
    (Q.season_coverage, "plans/season_coverage.sql", ["season"]),
    (Q.distinct_values, "plans/distinct_values.sql", ["column_name", "value"]),
    (Q.class_balance, "plans/class_balance.sql", ["season", "threshold"]),
    (Q.history_lookup, "plans/history_lookup.sql", ["season", "round", "kickoff_time", "element", "league"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_matches_reference_sql(spark, scale, job, sql, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root).toPandas(), duck(reference_sql(sql), root), key=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = Q.approx_player_counts(spark, root).toPandas()
    exact = duck("SELECT league, season, count(DISTINCT element) AS e FROM player_rounds GROUP BY ALL", root)
    m = got.merge(exact, on=["league", "season"])
    assert len(m) == len(exact)
    assert ((m.approx_players - m.e).abs() <= 0.05 * m.e).all()
    q = Q.approx_points_quantiles(spark, root).toPandas()
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT season, CASE WHEN position = 'GKP' THEN 'GK' ELSE position END AS position, total_points
        FROM (SELECT DISTINCT * FROM read_parquet('{root}/player_rounds.parquet'))
        WHERE position IS NOT NULL AND position <> 'AM' AND minutes > 0""").fetchdf()
    for (season, pos), g in rows.groupby(["season", "position"]):
        pts = sorted(g.total_points)
        n = len(pts)
        r = q[(q.season == season) & (q.position == pos)].iloc[0]
        assert r.n == n
        for qq, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            import math
            target = math.ceil(qq * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert r[col] in pts[lo - 1:hi], (season, pos, col)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_correlation_counts_every_match_row_once(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    both = duck(reference_sql("plans/player_features.sql"), root).merge(
        duck(reference_sql("plans/market_panel.sql"), root), on=["element", "kickoff_time"], suffixes=("", "_2")
    ).dropna(subset=["estimated_cs_prob", "market_cs_prob"])
    expected = {season: (len(g), g.estimated_cs_prob.corr(g.market_cs_prob)) for season, g in both.groupby("season")}
    expected["all"] = (len(both), both.estimated_cs_prob.corr(both.market_cs_prob))
    found = {r.season: (r.n, r.correlation) for r in Q.feature_correlation(spark, root).collect()}
    assert found.keys() == expected.keys()
    for season, (n, correlation) in expected.items():
        assert found[season] == (n, pytest.approx(correlation, nan_ok=True))
