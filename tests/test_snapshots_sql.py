import datetime
import os

import pytest

from matchform import reference_sql
from matchform.schemas import PLAYER_FEEDS
from matchform.sources import landed

SNAP = reference_sql("plans/snapshot_elements.sql")
CLUB = reference_sql("plans/club_form.sql")


def snap(tail, extra=""):
    return SNAP + extra + "\n" + reference_sql(f"plans/{tail}.sql")


def with_sides(tail):
    return SNAP.rstrip() + ", f AS (" + CLUB + ")\n" + reference_sql("plans/next_fixture_sides.sql") + "\n" + \
        reference_sql(f"plans/{tail}.sql")


LIVE = reference_sql("plans/live_consensus.sql") + reference_sql("plans/live_team_odds.sql")


def test_only_a_whole_json_body_is_usable(spark):
    good = '{"history": [{"fixture": 1, "kickoff_time": "x"}], "fixtures": []}'
    bodies = {good: True, f" {good} \n": True, '{"history": []}': True, f"{good} trailing": False, f"{good} {good}": False,
              f"{good}, {good}": False, f"{good}] trailing": False, f"{good[:-1]}": False, f"[{good}]": False,
              "null": False, "": False, '{"history": null}': False, '{"detail": "Not found"}': False}
    rows = [(i, "L", datetime.datetime(2025, 9, 1), 200, body) for i, body in enumerate(bodies)]
    found = landed.parse_feeds(spark.createDataFrame(rows, PLAYER_FEEDS)).collect()
    assert {r.element: bool(r.usable) for r in found} == dict(enumerate(bodies.values()))
