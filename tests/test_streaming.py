import datetime
import os
import tempfile

import pandas as pd

from matchform.operators import odds as O
from matchform.schemas import LIVE_ODDS
from matchform.sources import landed as L
from matchform.streaming import jobs
from tests.conftest import assert_same


def test_stream_consensus_equals_batch(spark, odd):
    got = jobs.live_odds_stream_consensus(spark, odd).toPandas()
    want = O.latest_consensus(spark.read.schema(LIVE_ODDS).parquet(f"{odd}/live_odds.parquet")) \
        .select(*jobs.CONSENSUS_COLUMNS).toPandas()
    assert_same(got, want, key=["id"])


def _doc(ts, price):
    # A made-up poll of one match with a single bookmaker.
    return ("m1", ts, "L", "s", "2026-01-01T15:00:00Z", "H", "A",
            [("b", "b", None, [("h2h", None, [("H", price, None), ("A", 3.0, None), ("Draw", 3.0, None)])])])


def test_late_older_poll_never_wins_and_restart_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/t"
    newer = spark.createDataFrame([_doc(datetime.datetime(2026, 1, 1, 12), 2.0)], LIVE_ODDS)
    older = spark.createDataFrame([_doc(datetime.datetime(2026, 1, 1, 9), 9.0)], LIVE_ODDS)
    newer.coalesce(1).write.parquet(root + "/p1")
    for f in os.listdir(root + "/p1"):
        if f.endswith(".parquet"):
            os.rename(f"{root}/p1/{f}", f"{root}/live_odds_1.parquet")
    first = jobs.live_odds_stream_consensus(spark, root, out_path=out).toPandas()
    assert first["avgh"].tolist() == [2.0]
    older.coalesce(1).write.parquet(root + "/p2")
    for f in os.listdir(root + "/p2"):
        if f.endswith(".parquet"):
            os.rename(f"{root}/p2/{f}", f"{root}/live_odds_2.parquet")
    second = jobs.live_odds_stream_consensus(spark, root, out_path=out).toPandas()
    assert second["avgh"].tolist() == [2.0]
    third = jobs.live_odds_stream_consensus(spark, root, out_path=out).toPandas()
    assert len(third) == 1


def test_feed_stream_equals_latest_usable_fetch(spark, odd):
    got = jobs.player_feed_stream_upsert(spark, odd).toPandas()
    feeds = spark.read.parquet(f"{odd}/player_feeds.parquet")
    want = L.history_rows(L.latest_usable_fetches(feeds)).select(*jobs.HISTORY_COLUMNS).toPandas()
    assert_same(got, want, key=["league", "element", "fixture", "kickoff_time"])


def test_stream_reads_a_table_folder_of_part_files(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-dir-")
    spark.read.parquet(f"{odd}/live_odds.parquet").repartition(3).write.parquet(f"{root}/live_odds.parquet")
    got = jobs.live_odds_stream_consensus(spark, root).toPandas()
    want = O.latest_consensus(spark.read.schema(LIVE_ODDS).parquet(f"{odd}/live_odds.parquet")) \
        .select(*jobs.CONSENSUS_COLUMNS).toPandas()
    assert_same(got, want, key=["id"])
