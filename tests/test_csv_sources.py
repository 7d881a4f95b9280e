import os
import tempfile

from matchform.sources import csv_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_seasons_bind_by_header_not_position(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows; the second season reorders columns and adds one.
    _write(f"{base}/2021-22/gws/merged_gw.csv",
           "name,position,total_points,minutes\nAna Bell,MID,6,90\nBo Cruz,GKP,2,90\n")
    _write(f"{base}/2022-23/gws/merged_gw.csv",
           "minutes,total_points,name,position,expected_goals\n45,3,Ana Bell,MID,0.25\n90,x,Cy Dunn,FWD,\n")
    df = csv_files.scan_gameweeks(spark, base, ["2021-22", "2022-23"]).toPandas()
    rows = {(r.season, r["name"]): r for _, r in df.iterrows()}
    assert rows[("2021-22", "Ana Bell")]["total_points"] == 6
    assert rows[("2022-23", "Ana Bell")]["minutes"] == 45
    assert rows[("2022-23", "Ana Bell")]["expected_goals"] == 0.25
    assert rows[("2021-22", "Bo Cruz")]["expected_goals"] != rows[("2021-22", "Bo Cruz")]["expected_goals"]
    assert rows[("2022-23", "Cy Dunn")]["total_points"] != rows[("2022-23", "Cy Dunn")]["total_points"]


def test_odds_and_teams(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    # Made-up odds rows.
    _write(f"{base}/odds2122.csv", "Date,HomeTeam,AwayTeam,AvgH,AvgD,AvgA,Avg>2.5,Avg<2.5\n"
                                   "13/08/21,Alpha,Beta,1.9,3.8,3.8,2.0,2.0\n")
    _write(f"{base}/2021-22/teams.csv", "id,name,short_name\n1,Alpha,ALP\n2,Beta,BET\n")
    odds = csv_files.scan_odds(spark, base, {"2122": "2021-22"}, league="L1").first()
    assert odds["avg_over_25"] == 2.0 and odds["season"] == "2021-22" and odds["match_day"] == "13/08/21"
    teams = csv_files.scan_teams(spark, base, ["2021-22"]).orderBy("id").collect()
    assert [(t["id"], t["name"]) for t in teams] == [(1, "Alpha"), (2, "Beta")]
    out = tempfile.mkdtemp(prefix="csv-out-") + "/h"
    csv_files.write_csv(spark.createDataFrame([(1, "a")], "x int, y string"), out)
    assert spark.read.option("header", True).csv(out).count() == 1


def test_damaged_lines_are_set_aside(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    # Made-up files; the second has its columns turned round.
    _write(f"{base}/side=a/1.csv", 'id,name\n1,"one, ""1"""\n2\n3,three,more\n')
    _write(f"{base}/side=b/2.csv", 'name,id\r\n"two\nlines",4\r\n')
    rows = csv_files.scan_csv(spark, base, base=base).cache()
    good = rows.where("damaged_line is null").select("side", "id", "name").collect()
    assert sorted(map(tuple, good)) == [("a", "1", 'one, "1"'), ("b", "4", "two\nlines")]
    bad = rows.where("damaged_line is not null").select("file", "damaged_line").collect()
    assert sorted(r.damaged_line for r in bad) == ["2", "3,three,more"] and {r.file[-5:] for r in bad} == {"1.csv"}
