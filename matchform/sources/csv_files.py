"""Season files that land as CSV: gameweek rows, club lists and odds.

Headers drift between seasons: columns appear, vanish or move. Files are grouped by
their first line, each group is read with its own header, and the groups are united
by column name; a column that a file lacks is null. Values are read as text and
typed afterwards, so that one bad value costs no line.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform import schemas as S
from matchform.functions import columns as C
from matchform.sources.tables import read_table

# Columns of the historical odds files and their names here (dots and
# comparison signs are not usable column names).
ODDS_COLUMNS = {
    "Date": "match_day", "Time": "match_time", "HomeTeam": "home_team", "AwayTeam": "away_team",
    "AvgH": "avg_home", "AvgD": "avg_draw", "AvgA": "avg_away",
    "Avg>2.5": "avg_over_25", "Avg<2.5": "avg_under_25",
}
# Quotes inside a field are doubled and white space is kept, both ways.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
DAMAGED, FILE = "damaged_line", "file"


def scan_csv(spark: SparkSession, paths: str | Sequence[str], base: str | None = None) -> DataFrame:
    """All CSV files at ``paths`` as text columns named by their headers.

    ``file`` says where a line is from. A line with too few or too many fields has
    itself in ``damaged_line``, which is null for all others. Below ``base``, folders
    named ``column=value`` give further columns. Files of thousands of leagues take
    one read per different header."""
    where = {"basePath": base} if base else {}
    lines = spark.read.options(**where).text([paths] if isinstance(paths, str) else list(paths))
    first = (lines.where("_metadata.file_block_start = 0")
             .select("value", F.col("_metadata.file_path").alias(FILE), F.monotonically_increasing_id().alias("at"))
             .groupBy(FILE).agg(F.min_by("value", "at").alias("header")))
    groups = first.groupBy("header").agg(F.collect_list(FILE).alias("files")).orderBy("header").collect()
    frames = []
    for group in groups:
        names = next(csv.reader([group["header"].lstrip("\ufeff")]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, DAMAGED]])
        frames.append(spark.read.schema(schema).options(
            header=True, multiLine=True, columnPruning=False, columnNameOfCorruptRecord=DAMAGED, **CSV_FORMAT, **where)
            .csv(group["files"]).withColumn(FILE, F.col("_metadata.file_path")))
    if not frames:
        return spark.createDataFrame([], f"{DAMAGED} string, {FILE} string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_csv(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write rows as CSV with a header, one folder for each value of ``by``, replacing
    what ``path`` held."""
    df.write.mode("overwrite").options(header=True, **CSV_FORMAT).partitionBy(*by).csv(path)


def _columns(rows: DataFrame, names: dict[str, str], schema: T.StructType) -> DataFrame:
    """The columns in ``names``, renamed and typed by ``schema``, then all others; a
    missing column, an empty field and an unparsable one are null."""
    types = {f.name: f.dataType for f in schema}
    text = lambda c: F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in names]
    return rows.select(*[text(c).try_cast(types[n]).alias(n) for c, n in names.items()], *kept)


def _season_in(pattern: str) -> Column:
    return F.regexp_extract(FILE, pattern, 1)


def scan_gameweeks(spark: SparkSession, base_path: str, seasons: list[str]) -> DataFrame:
    """``<base>/<season>/gws/merged_gw.csv`` for each season, tagged with the season."""
    rows = scan_csv(spark, [f"{base_path.rstrip('/')}/{season}/gws/merged_gw.csv" for season in seasons])
    names = {f.name: f.name for f in S.PLAYER_ROUNDS if f.name != "season"}
    return _columns(rows.drop("season"), names, S.PLAYER_ROUNDS).withColumn("season", _season_in("([^/]+)/gws/[^/]+$"))


def scan_teams(spark: SparkSession, base_path: str, seasons: list[str]) -> DataFrame:
    """``<base>/<season>/teams.csv`` for each season as (season, id, name)."""
    rows = scan_csv(spark, [f"{base_path.rstrip('/')}/{season}/teams.csv" for season in seasons])
    return club_columns(rows.withColumn("season", _season_in("([^/]+)/teams.csv$"))).select("season", "id", "name")


def scan_odds(spark: SparkSession, base_path: str, season_codes: dict[str, str],
              league: str | None = None) -> DataFrame:
    """``<base>/odds<code>.csv`` per season code ('2122' -> '2021-22') in the layout of match odds."""
    rows = scan_csv(spark, [f"{base_path.rstrip('/')}/odds{code}.csv" for code in season_codes])
    code = _season_in("odds([^/]+)[.]csv$")
    seasons = F.create_map(*[F.lit(x) for pair in season_codes.items() for x in pair])
    return (odds_columns(rows).withColumn("season", seasons[code]).withColumn("league", F.lit(league).cast("string"))
            .withColumn("division", F.concat(F.lit(f"{league or 'odds'}-"), code)))


def club_columns(rows: DataFrame) -> DataFrame:
    """Lines of club files, typed."""
    return _columns(rows, {"id": "id", "name": "name"}, S.CLUBS)


def odds_columns(rows: DataFrame) -> DataFrame:
    """Lines of odds files in the layout of match odds."""
    return _columns(rows, ODDS_COLUMNS, S.MATCH_ODDS)


GAMEWEEK_TYPES = {
    "name": "string", "position": "string", "team": "string", "element": "bigint", "round": "int",
    "kickoff_time": "timestamp", "opponent_team": "int", "was_home": "boolean", "team_h_score": "int",
    "team_a_score": "int", "total_points": "int", "minutes": "int", "starts": "int", "expected_goals": "double",
    "expected_assists": "double", "expected_goal_involvements": "double", "expected_goals_conceded": "double",
    "defensive_contribution": "int", "value": "int",
}


def _fields(line: Column) -> Column:
    """The fields of a CSV line, without their quoting."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*(?:""[^"]*)*"|[^,]*)'), F.lit(1))
    return F.transform(raw, lambda f: F.when(f.startswith('"'), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _typed_field(text: Column, kind: str) -> Column:
    """An empty or unparsable field is null; whole numbers may end in '.0'."""
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        number = text.try_cast("double")
        return F.when(number == F.floor(number), number.try_cast(kind))
    return C.number_from_text(text) if kind == "double" else text.try_cast(kind)


def parse_gameweek_files(files: DataFrame) -> DataFrame:
    """One typed row per data line of landed gameweek files (``league``,
    ``season`` and ``body``, the whole text). Columns are matched by the names
    in each file's first line; a column that a file lacks is null."""
    names = F.array(*[F.lit(c) for c in GAMEWEEK_TYPES])

    def records(lines: Column) -> Column:
        """Every data line's fields with the places of the wanted columns among them."""
        places = C.once(_fields(F.get(lines, F.lit(0))), lambda header: F.transform(
            names, lambda name: F.array_position(header, name).cast("int")))
        data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda line: line != "")
        return C.once(places, lambda at: F.transform(data, lambda line: F.struct(
            at.alias("at"), _fields(line).alias("fields"))))

    rows = files.select("league", "season", F.inline(C.once(F.split("body", "\r?\n"), records)))

    def field(i: int) -> Column:
        at = F.get("at", F.lit(i))
        return F.when(at > 0, F.nullif(F.get("fields", at - 1), F.lit("")))
    return rows.select("league", "season", *[
        _typed_field(field(i), kind).alias(c) for i, (c, kind) in enumerate(GAMEWEEK_TYPES.items())])


def gameweek_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed gameweek files of all seasons as one typed table."""
    return parse_gameweek_files(read_table(spark, root, "gameweek_files"))
