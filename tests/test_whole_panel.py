import csv
import io

import pandas as pd
from matchform.sources.csv_files import gameweek_rows, parse_gameweek_files


def test_fields_are_found_by_the_names_in_their_own_file(spark):
    files = spark.createDataFrame([
        ("L", "a", 'name,minutes,was_home,value\r\n"Fox, ""Al""",2.0,True,\r\n,nan,False,x\r\n'),
        ("L", "b", "value,name\n51,Bo\n51,Bo\n"), ("L", "c", "value,name\n"), ("L", "d", None)],
        "league string, season string, body string")
    got = parse_gameweek_files(files).select("season", "name", "minutes", "was_home", "value").orderBy("season", "value")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", 'Fox, "Al"', 2, True, None), ("a", None, None, False, None),
        ("b", "Bo", None, None, 51), ("b", "Bo", None, None, 51)], key=str)


def test_landed_files_agree_with_a_csv_reader(spark, odd):
    want = []
    for f in spark.read.parquet(f"{odd}/gameweek_files.parquet").collect():
        want += [(f.league, f.season, r["name"] or None, int(float(r["element"])) if r["element"] else None)
                 for r in csv.DictReader(io.StringIO(f.body))]
    got = gameweek_rows(spark, odd).select("league", "season", "name", "element").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
