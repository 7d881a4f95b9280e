"""Structured Streaming jobs over landed files.

Each job reads new files of one landed table as they arrive and writes
through ``foreachBatch``, rewriting only the partitions a micro-batch
touches. The output table is the state: a micro-batch picks its newest
document per key and applies it only when it is not older than what the table
already holds for that key, so a late older document never wins and no
per-key state accumulates in the stream. A stopped query restarts from its
checkpoint: committed files are not read again, and a replayed micro-batch
applies the same rows again with the same result.

* live odds: per match, the consensus prices of the latest poll;
* player feeds: per player, the history of the newest usable fetch, which
  replaces all of that player's earlier rows;
* scored runs: each micro-batch's runs are upserted into the prediction log in
  run order, later runs winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform import schemas as S
from matchform.functions import columns as C
from matchform.operators import odds as O
from matchform.plans import log as LOG
from matchform.plans.ingest import write_partitions
from matchform.session import fresh_path
from matchform.sources import landed as L
from matchform.sources.tables import table_path


def landed_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """New files of one landed table as a stream: the files of the table's
    folder ``<root>/<table>.parquet`` when it is a folder of part files, else
    the ``<table>*.parquet`` files landing directly under ``root``."""
    reader = spark.readStream.schema(S.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = f"{root.rstrip('/')}/{table}.parquet"
    p, fs = LOG.fs_path(spark, folder)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(root)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------------ live odds

CONSENSUS_COLUMNS = ["id", "league", "snapshot_at", "commence_time", "home_team", "away_team",
                     "avgh", "avgd", "avga", "avg_over_25", "avg_under_25", "n_bookmakers"]


def newest_per_key(rows: DataFrame, key: list[str], ts: str) -> DataFrame:
    """The row with the greatest ``ts`` per key (an aggregate; copies count once)."""
    cols = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), ts).alias("__r")).select(*key, "__r.*")


def not_older_than_stored(spark: SparkSession, fresh: DataFrame, path: str, key: list[str], ts: str,
                          partitions: list[str]) -> DataFrame:
    """Keep fresh rows whose ``ts`` is at least the stored one for their key;
    only the partitions the fresh rows touch are read."""
    stored = _read_if_exists(spark, path)
    if stored is None:
        return fresh
    touched = fresh.select(*partitions).distinct()
    latest = (stored.join(touched, partitions, "left_semi").groupBy(*key)
              .agg(F.max(ts).alias("__stored")))
    return (fresh.join(latest, key, "left")
            .where(F.col("__stored").isNull() | (F.col(ts) >= F.col("__stored"))).drop("__stored"))


def live_odds_stream_consensus(spark: SparkSession, root: str, out_path: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Maintain each match's consensus prices from its latest poll; returns the
    table after all available polls are applied."""
    out_path = out_path or fresh_path(spark, "live_consensus")
    checkpoint = checkpoint or f"{out_path}/_checkpoint"

    def sink(batch: DataFrame, epoch: int) -> None:
        newest = newest_per_key(O.consensus_prices(batch), ["id"], "snapshot_at")
        rows = not_older_than_stored(spark, newest, out_path, ["id"], "snapshot_at", ["league"])
        rows = rows.withColumn("commence_time", C.iso_timestamp("commence_time")).select(*CONSENSUS_COLUMNS)
        _replace_entities(spark, rows, rows.select("id"), out_path, ["id"], ["league"])

    _run(landed_stream(spark, root, "live_odds").writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(out_path).select(*CONSENSUS_COLUMNS)


# ------------------------------------------------------------------ player feeds

HISTORY_COLUMNS = ["element", "fixture", "league", "fetched_at", "round", "kickoff_time", "opponent_team",
                   "was_home", "total_points", "minutes", "team_h_score", "team_a_score",
                   *C.EXPECTED_STATS, "defensive_contribution"]


def player_feed_stream_upsert(spark: SparkSession, root: str, out_path: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Keep a current-season history table up to date from per-player fetches;
    a newer usable fetch replaces all earlier rows of that player."""
    out_path = out_path or fresh_path(spark, "player_history")
    checkpoint = checkpoint or f"{out_path}/_checkpoint"

    def sink(batch: DataFrame, epoch: int) -> None:
        newest = L.latest_usable_fetches(batch)
        apply = not_older_than_stored(spark, newest, out_path, ["league", "element"], "fetched_at", ["league"])
        rows = L.history_rows(apply).select(*HISTORY_COLUMNS)
        _replace_entities(spark, rows, apply.select("league", "element"), out_path, ["league", "element"])

    _run(landed_stream(spark, root, "player_feeds").writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(out_path).select(*HISTORY_COLUMNS)


# ------------------------------------------------------------------ scored runs

def prediction_stream_upsert(spark: SparkSession, root: str, log_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Apply scored runs arriving as a stream to the prediction log (which
    starts from the stored predictions); later runs win."""
    lg = LOG.PredictionLog(spark, log_path or fresh_path(spark, "prediction_log"))
    lg.create(None if log_path else table_path(root, "prediction_log"))
    checkpoint = checkpoint or f"{lg.path}_checkpoint"

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_runs(lg, batch)

    _run(landed_stream(spark, root, "prediction_batch").writeStream.foreachBatch(sink), checkpoint)
    return lg.rows().drop("id")


def upsert_runs(lg: LOG.PredictionLog, runs: DataFrame) -> None:
    """Upsert several scored runs as if applied one by one in run order: each
    key takes its first fixture row from the latest run holding it, unless a later
    run that came before through the stream has set it."""
    cols = [c for c in runs.columns if c not in LOG.KEY]
    run = F.unix_micros("run_timestamp")
    order = F.struct((-run).alias("newest"), (~F.col("was_home")).alias("away"), "opponent_team_name", "kickoff_time")
    per_run = (runs.groupBy(*LOG.KEY).agg(F.min_by(F.struct(*cols), order).alias("__r"))
               .select(*LOG.KEY, "__r.*").drop("kickoff_time"))
    applied = [int(r) for r in lg.table.runs() if r.isdigit()]
    later = (lg.df().where(run.isin(applied)).select(*LOG.KEY, F.col("run_timestamp").alias("__later"))
             .groupBy(*LOG.KEY).agg(F.max("__later").alias("__later")))
    fresh = (per_run.join(later, LOG.KEY, "left")
             .where(F.col("__later").isNull() | (F.col("run_timestamp") >= F.col("__later"))).drop("__later"))
    lg.upsert_rows(fresh, runs=[str(r[0]) for r in runs.select(run).distinct().collect()])


# ------------------------------------------------------------------ storage helpers

def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    p, fs = LOG.fs_path(spark, path)
    if not fs.exists(p):
        return None
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _replace_entities(spark: SparkSession, rows: DataFrame, keys: DataFrame, path: str,
                      key: list[str], partitions: list[str] | None = None) -> None:
    """Replace all stored rows of the given keys by ``rows``, rewriting only
    the partitions involved (staged first, then overwritten)."""
    partitions = partitions or ["league"]
    touched = keys.join(rows.select(*key, *[p for p in partitions if p not in key]).distinct(), key, "left") \
        if any(p not in key for p in partitions) else keys
    touched_parts = touched.select(*partitions).distinct()
    existing = _read_if_exists(spark, path)
    if existing is None:
        merged = rows
    else:
        kept = (existing.join(touched_parts, partitions, "left_semi")
                .join(keys.distinct(), key, "left_anti"))
        merged = kept.unionByName(rows, allowMissingColumns=True)
    stage = fresh_path(spark, "stream-stage")
    merged.write.mode("overwrite").parquet(stage)
    try:
        write_partitions(spark.read.parquet(stage), path, partitions, key=key)
    finally:
        LOG.remove_own_folder(spark, stage)
