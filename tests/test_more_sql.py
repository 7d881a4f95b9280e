import os

import pandas as pd
import pytest

from matchform import reference_sql
from matchform.plans import odds
from matchform.streaming import jobs
from tests.conftest import assert_same, duck

CASES = [
    (odds.ingest_live_odds, "plans/live_outcomes.sql", None),
    (jobs.player_feed_stream_upsert, "plans/feed_history.sql", ["league", "element", "fixture", "kickoff_time"]),
    (jobs.prediction_stream_upsert, "plans/log_stream_upsert.sql", None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale, job, sql, key):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, root).toPandas()
    assert_same(got, duck(reference_sql(sql), root), key=key or list(got.columns))
