"""Model jobs: the feature matrix, boosted-tree classifiers and regressors,
tuning, importance, save/reload checks and model comparisons.

Boosted trees are MLlib models, described by ``GBTClassifier``/``GBTRegressor``
and fitted by ``BoostedTrees``: each level of a tree is a distributed pass over
the cached matrix. Settings are given as (trees,
learning rate, leaves, minimum rows per leaf); MLlib grows trees by depth, so
a leaf budget maps to the depth with about that many leaves,
``round(log2(leaves))``. Independent fits (two thresholds, a tuning grid) are
submitted from a small thread pool so their jobs share the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import features as feat
from matchform.operators import metrics as M
from matchform.operators import odds as O
from matchform.operators.boosting import BoostedTrees
from matchform.session import fresh_path, path_exists, setting
from matchform.sources.tables import Tables

SEED = 42
TRAIN_SEASONS = ["2021-22", "2022-23", "2023-24"]
VALID_SEASON = "2024-25"
CURRENT_SEASON = "2025-26"
THRESHOLDS = (5, 6)
# One matrix row per player match and opponent club row.
MATRIX_KEY = ["element", "kickoff_time", "opponent_kickoff_time"]


@dataclass(frozen=True)
class Setting:
    trees: int
    rate: float
    leaves: int
    min_rows: int = 20

    @property
    def depth(self) -> int:
        return max(1, round(math.log2(self.leaves)))

    @property
    def fitted_as(self) -> tuple:
        """The learner parameters this setting maps to; settings that map to
        the same parameters give the same model."""
        return (self.trees, self.rate, self.depth, self.min_rows)


def fit_distinct(settings: list[Setting], job, parallelism: int) -> list:
    """Run ``job(setting)`` once per distinct learner configuration and give
    every listed setting its configuration's result."""
    unique = list(dict.fromkeys(s.fitted_as for s in settings))
    first = {key: next(s for s in settings if s.fitted_as == key) for key in unique}
    results = dict(zip(unique, fit_all([job(first[k]) for k in unique], parallelism)))
    return [results[s.fitted_as] for s in settings]


# Classifier settings per points threshold.
CLASSIFIER = Setting(200, 0.05, 10, 20)
# The chosen regressor settings.
REGRESSOR = Setting(500, 0.03, 10, 60)
# Up-weighted 6+ classifier.
BALANCED = Setting(300, 0.03, 20, 20)
# Regressor tuning, first and second round (trees, rate, leaves, rows per leaf).
REGRESSOR_GRID = [
    [Setting(100, 0.1, 31, 20), Setting(300, 0.05, 31, 30), Setting(300, 0.05, 15, 50),
     Setting(500, 0.03, 15, 50), Setting(200, 0.05, 63, 20)],
    [Setting(500, 0.03, 15, 50), Setting(700, 0.02, 15, 50), Setting(500, 0.03, 10, 60),
     Setting(500, 0.03, 20, 50), Setting(500, 0.03, 15, 70), Setting(800, 0.02, 15, 60),
     Setting(400, 0.04, 15, 50)],
]
# 6+ classifier tuning.
CLASSIFIER_GRID = [Setting(200, 0.05, 15, 30), Setting(300, 0.05, 20, 40), Setting(300, 0.03, 31, 50),
                   Setting(500, 0.02, 15, 50), Setting(200, 0.05, 10, 20), Setting(400, 0.03, 20, 30)]
# Comparison regressors: library defaults and the tuned settings.
DEFAULT_REGRESSOR = Setting(100, 0.1, 31, 20)
# Hauls of 8 and more points are rare, so that leaves need more rows.
HAUL, HAUL_CLASSIFIER = 8, Setting(500, 0.03, 10, 60)


# ------------------------------------------------------------------ matrix

def feature_matrix(t: Tables, rounds: DataFrame | None = None) -> DataFrame:
    """Every distinct non-assistant panel row with its rolling features,
    opponent goals form (one row per opponent match in the round) and
    historical market features.

    Form and market features are the same for all players of a side, so they are
    looked up once per match side and the players' rows are shuffled for one join."""
    rounds = rounds if rounds is not None else t.player_rounds
    players = feat.player_features(feat.clean_panel(rounds, chunked=True, columns=feat.FEATURE_INPUTS))
    sides = feat.opponent_strength_join(rounds.select(*feat.MATCH_SIDE).distinct(), t.clubs, feat.team_strength(rounds))
    sides = O.market_features_for_panel(sides, O.historical_team_odds(t.match_odds, t.team_aliases))
    sides = sides.withColumnsRenamed({c: f"__{c}" for c in feat.MATCH_SIDE})
    same_side = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in feat.MATCH_SIDE]
    return players.join(sides, same_side, "left").drop(*[f"__{c}" for c in feat.MATCH_SIDE])


def complete(df: DataFrame, features: list[str], label: str | None = "total_points") -> DataFrame:
    cols = features + ([label] if label else [])
    return df.dropna(subset=cols)


def assembler_stages(features: list[str]) -> list:
    """Position as a nominal index (so trees split it as a category), the
    venue as 0/1, everything else as is, assembled in feature order."""
    indexer = StringIndexerModel.from_labels(C.POSITIONS, inputCol="position", outputCol="position_idx",
                                             handleInvalid="keep")
    inputs = ["position_idx" if f == "position" else ("was_home_num" if f == "was_home" else f)
              for f in features]
    return [indexer, VectorAssembler(inputCols=inputs, outputCol="features")]


def prepare(df: DataFrame) -> DataFrame:
    return df.withColumn("was_home_num", F.col("was_home").cast("double"))


def classifier(s: Setting, label: str, weight: str | None = None) -> BoostedTrees:
    g = GBTClassifier(featuresCol="features", labelCol=label, maxIter=s.trees, stepSize=s.rate,
                      maxDepth=s.depth, minInstancesPerNode=s.min_rows, seed=SEED, maxBins=32)
    if weight:
        g = g.setWeightCol(weight)
    return BoostedTrees(g)


def regressor(s: Setting, label: str = "total_points_d") -> BoostedTrees:
    return BoostedTrees(GBTRegressor(featuresCol="features", labelCol=label, maxIter=s.trees, stepSize=s.rate,
                                     maxDepth=s.depth, minInstancesPerNode=s.min_rows, seed=SEED, lossType="squared",
                                     maxBins=32))


def with_labels(df: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    for t in thresholds:
        df = df.withColumn(f"hit_{t}plus", (F.col("total_points") >= t).cast("double"))
    return df.withColumn("total_points_d", F.col("total_points").cast("double"))


def positive_prob(df: DataFrame, out: str = "prob") -> DataFrame:
    return df.withColumn(out, vector_to_array("probability")[1])


def fit_all(jobs: list, parallelism: int = 4) -> list:
    """Run independent fits concurrently; Spark schedules their jobs together."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(lambda j: j(), jobs))


def cached_matrix(spark: SparkSession, root: str, features: list[str]) -> DataFrame:
    """Complete rows of the past-season matrix with labels, materialised in
    the shared checkpoint folder so repeated fits read it once and a lost
    executor does not recompute the feature windows."""
    from matchform.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    m = prepare(with_labels(complete(feature_matrix(Tables(spark, root)), features)))
    # Hash partitioning and an order on the row key make the seeded sampling
    # inside the tree learner see the same rows in the same order on every
    # run, so a refit reproduces the same model. Adaptive execution sizes the
    # partitions by their bytes (the same data gives the same layout), so a
    # small matrix is not cut into many tiny tasks per tree and a large one
    # still spreads over the cluster.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"):
        return m.repartition(*MATRIX_KEY).sortWithinPartitions(*MATRIX_KEY).checkpoint(eager=True)


# ------------------------------------------------------------------ jobs

def default_model_dir(spark: SparkSession, root: str) -> str:
    """Where the threshold classifiers trained on the tables under ``root``
    are kept by default: a folder of the shared checkpoint location named
    after the tables' location, so later jobs find the latest models."""
    import hashlib
    from matchform.session import shared_dir
    return f"{shared_dir(spark)}/matchform/models/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:16]}"


def _model_dir(spark: SparkSession, model_dir: str | None, root: str | None = None) -> str:
    if model_dir:
        return model_dir.rstrip("/")
    return default_model_dir(spark, root) if root else fresh_path(spark, "models")


def fit_threshold_classifiers(matrix: DataFrame, features: list[str], setting: Setting = CLASSIFIER,
                              thresholds=THRESHOLDS) -> dict[int, PipelineModel]:
    stages = assembler_stages(features)
    jobs = [(lambda t=t: (t, Pipeline(stages=stages + [classifier(setting, f"hit_{t}plus")]).fit(matrix)))
            for t in thresholds]
    return dict(fit_all(jobs))


def constant_loss(n_positive: int, n: int) -> float | None:
    """Log loss of always predicting the share of positive rows; null if all are alike."""
    rate = n_positive / n if n else 0
    return -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate)) if 0 < rate < 1 else None


def top_precision(scored: DataFrame, hit: Column, sizes: Sequence[int]) -> DataFrame:
    """For each n in ``sizes`` the mean, over leagues and rounds, of the share of hits
    among the n most probable rows (``precision_at_<n>``; always divided by n)."""
    by_prob = Window.partitionBy("league", "round").orderBy(F.col("prob").desc(), *M.tie_break())
    ranked = scored.select("league", "round", F.row_number().over(by_prob).alias("place"), hit.alias("hit"))
    names = {f"precision_at_{n}": F.count_if((F.col("place") <= n) & F.col("hit")) / F.lit(float(n)) for n in sizes}
    per_round = ranked.groupBy("league", "round").agg(*[share.alias(name) for name, share in names.items()])
    return per_round.agg(*[F.avg(name).alias(name) for name in names])


def train_classifiers(spark: SparkSession, root: str, model_dir: str | None = None,
                      setting: Setting = CLASSIFIER) -> DataFrame:
    """Fit and save one boosted-tree classifier per points threshold on every
    past season of the eighteen-feature matrix, replacing the models saved
    before (by default in the tables' model folder)."""
    model_dir = _model_dir(spark, model_dir, root)
    matrix = cached_matrix(spark, root, feat.MODEL_FEATURES)
    train = matrix.where(F.col("season") != CURRENT_SEASON)
    models = fit_threshold_classifiers(train, feat.MODEL_FEATURES, setting)
    rows = []
    for t, model in sorted(models.items()):
        path = f"{model_dir}/threshold={t}"
        model.write().overwrite().save(path)
        scored = positive_prob(model.transform(train))
        label = F.col(f"hit_{t}plus") == 1
        stats = M.log_loss(scored, [], "prob", label).first()
        n_pos = train.where(label).count()
        rows.append((t, stats["n"], n_pos, stats["log_loss"], constant_loss(n_pos, stats["n"]), path))
    return spark.createDataFrame(rows, "threshold int, n_train bigint, n_positive bigint, "
                                       "train_log_loss double, base_log_loss double, model_path string")


def train_haul_classifier(spark: SparkSession, root: str, model_dir: str | None = None,
                          setting: Setting = HAUL_CLASSIFIER) -> DataFrame:
    """Fit a classifier of hauls (8+ points) on the seasons before the last past one
    and test it on that one. The saved model replaces the one before."""
    matrix = cached_matrix(spark, root, feat.MODEL_FEATURES).withColumn(
        f"hit_{HAUL}plus", (F.col("total_points") >= HAUL).cast("double"))
    train, test = _split(matrix)
    model = fit_threshold_classifiers(train, feat.MODEL_FEATURES, setting, [HAUL])[HAUL]
    path = f"{_model_dir(spark, model_dir, root)}/threshold={HAUL}"
    model.write().overwrite().save(path)

    hit = F.col(f"hit_{HAUL}plus") == 1
    fitted, tested = positive_prob(model.transform(train)), positive_prob(model.transform(test))
    n_train, n_positive = train.count(), train.where(hit).count()
    ranked = M.ranking_metrics(tested, [], "prob", hit).first()
    top = top_precision(tested.where("minutes >= 60"), hit, (5, 10)).first()
    row = (n_train, n_positive, test.count(), M.log_loss(fitted, [], "prob", hit).first()["log_loss"],
           constant_loss(n_positive, n_train), ranked and ranked["average_precision"], *top, path)
    return spark.createDataFrame([row], "n_train bigint, n_positive bigint, n_test bigint, train_log_loss double, "
                                        "base_log_loss double, average_precision double, precision_at_5 double, "
                                        "precision_at_10 double, model_path string")


def _split(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (matrix.where(F.col("season").isin(*TRAIN_SEASONS)),
            matrix.where(F.col("season") == VALID_SEASON))


def _mae(df: DataFrame, pred: str) -> float | None:
    return df.agg(F.avg(F.abs(F.col("total_points") - F.col(pred)))).first()[0]


def train_regressor(spark: SparkSession, root: str, setting: Setting = REGRESSOR) -> DataFrame:
    """Boosted regression of match points on the twelve form features, trained
    on the first three past seasons and tested on the last one, beside a
    constant (training mean) and the five-match form baseline."""
    train, test = _split(cached_matrix(spark, root, feat.NO_ODDS_FEATURES))
    model = Pipeline(stages=assembler_stages(feat.NO_ODDS_FEATURES) + [regressor(setting)]).fit(train)
    scored = model.transform(test)
    mean = train.agg(F.avg("total_points")).first()[0]
    row = (train.count(), test.count(), _mae(scored, "prediction"),
           _mae(test.withColumn("__m", F.lit(mean)), "__m"), _mae(test, "rolling_5_avg"))
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, test_mae double, "
                                        "mean_mae double, baseline_mae double")


def train_balanced(spark: SparkSession, root: str, setting: Setting = BALANCED) -> DataFrame:
    """A 6+ classifier whose positive rows weigh (negatives / positives), with
    its validation ROC AUC and average precision."""
    train, valid = _split(cached_matrix(spark, root, feat.NO_ODDS_FEATURES))
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("hit_6plus").alias("p")).first()
    n, p = counts["n"], int(counts["p"] or 0)
    w = (n - p) / p if p else None
    weighted = train.withColumn("__w", F.when(F.col("hit_6plus") == 1, F.lit(w)).otherwise(F.lit(1.0)))
    model = Pipeline(stages=assembler_stages(feat.NO_ODDS_FEATURES)
                     + [classifier(setting, "hit_6plus", "__w")]).fit(weighted)
    scored = positive_prob(model.transform(valid))
    r = M.ranking_metrics(scored, [], "prob", F.col("hit_6plus") == 1).first()
    return spark.createDataFrame([(n, p, w, r["auc"], r["average_precision"])],
                                 "n_train bigint, n_positive bigint, positive_weight double, "
                                 "val_auc double, val_average_precision double")


def tune_regressor(spark: SparkSession, root: str, grid=REGRESSOR_GRID, parallelism: int = 12) -> DataFrame:
    """Rank each round of listed regressor settings by validation MAE."""
    train, valid = _split(cached_matrix(spark, root, feat.NO_ODDS_FEATURES))
    stages = assembler_stages(feat.NO_ODDS_FEATURES)
    flat = [(r + 1, i + 1, s) for r, settings in enumerate(grid) for i, s in enumerate(settings)]

    def job(s):
        return lambda: _mae(Pipeline(stages=stages + [regressor(s)]).fit(train).transform(valid), "prediction")

    maes = fit_distinct([s for _, _, s in flat], job, parallelism)
    rows = [(r, i, s.trees, s.rate, s.leaves, s.min_rows, mae) for (r, i, s), mae in zip(flat, maes)]
    df = spark.createDataFrame(rows, "tuning_round int, setting int, n_trees int, learning_rate double, "
                                     "num_leaves int, min_rows_per_leaf int, val_mae double")
    w = Window.partitionBy("tuning_round").orderBy("val_mae", "setting")
    return df.withColumn("rank", F.row_number().over(w))


def tune_classifier(spark: SparkSession, root: str, grid=CLASSIFIER_GRID, parallelism: int = 12) -> DataFrame:
    """Rank the listed 6+ classifier settings by validation average precision,
    with log loss."""
    train, valid = _split(cached_matrix(spark, root, feat.NO_ODDS_FEATURES))
    stages = assembler_stages(feat.NO_ODDS_FEATURES)
    label = F.col("hit_6plus") == 1

    def job(s):
        def run():
            scored = positive_prob(Pipeline(stages=stages + [classifier(s, "hit_6plus")]).fit(train)
                                   .transform(valid))
            r = M.ranking_metrics(scored, [], "prob", label).first()
            ll = M.log_loss(scored, [], "prob", label).first()
            return r["average_precision"], ll["log_loss"]
        return run

    res = fit_distinct(list(grid), job, parallelism)
    rows = [(i + 1, s.trees, s.rate, s.leaves, s.min_rows, ap, ll) for i, (s, (ap, ll)) in enumerate(zip(grid, res))]
    df = spark.createDataFrame(rows, "setting int, n_trees int, learning_rate double, num_leaves int, "
                                     "min_rows_per_leaf int, val_average_precision double, val_log_loss double")
    w = Window.orderBy(F.col("val_average_precision").desc(), "setting")
    return df.withColumn("rank", F.row_number().over(w))


def load_or_fit_classifiers(spark: SparkSession, root: str, model_dir: str | None,
                            setting: Setting = CLASSIFIER):
    """The threshold classifiers saved under ``model_dir`` (by default the
    tables' model folder); any that are missing are fitted on the matrix and
    saved there first. The matrix is only built when something must be fitted."""
    model_dir = _model_dir(spark, model_dir, root)

    def load(t):
        def run():
            path = f"{model_dir}/threshold={t}"
            return t, PipelineModel.load(path) if path_exists(spark, path) else None
        return run

    loaded = dict(fit_all([load(t) for t in THRESHOLDS]))
    models = {t: m for t, m in loaded.items() if m is not None}
    missing = [t for t in THRESHOLDS if loaded[t] is None]
    if missing:
        matrix = cached_matrix(spark, root, feat.MODEL_FEATURES)
        train = matrix.where(F.col("season") != CURRENT_SEASON)
        fitted = fit_threshold_classifiers(train, feat.MODEL_FEATURES, setting, missing)
        for t, m in fitted.items():
            m.write().overwrite().save(f"{model_dir}/threshold={t}")
            models[t] = m
    return models, model_dir


def importance_table(spark: SparkSession, models: dict[int, PipelineModel], model_dir: str,
                     features: list[str] = feat.MODEL_FEATURES) -> DataFrame:
    """Per saved threshold classifier and feature: internal tree nodes that
    split on it (read from the saved model's node table), normalised gain, and
    rank by split count (ties by feature name)."""
    names = spark.createDataFrame(list(enumerate(features)), "idx int, feature string")
    out = []
    for t, model in sorted(models.items()):
        gbt = model.stages[-1]
        nodes = spark.read.parquet(f"{model_dir}/threshold={t}/stages/2_*/data")
        splits = (nodes.where(F.col("nodeData.split.featureIndex") >= 0)
                  .groupBy(F.col("nodeData.split.featureIndex").alias("idx"))
                  .agg(F.count(F.lit(1)).alias("split_count")))
        gains = spark.createDataFrame([(i, float(v)) for i, v in enumerate(gbt.featureImportances.toArray())],
                                      "idx int, gain double")
        out.append(names.join(splits, "idx", "left").join(gains, "idx", "left")
                   .select(F.lit(t).alias("threshold"), "feature",
                           F.coalesce("split_count", F.lit(0)).cast("bigint").alias("split_count"),
                           F.coalesce("gain", F.lit(0.0)).alias("gain")))
    df = out[0]
    for o in out[1:]:
        df = df.unionByName(o)
    w = Window.partitionBy("threshold").orderBy(F.col("split_count").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def feature_importance(spark: SparkSession, root: str, model_dir: str | None = None,
                       setting: Setting = CLASSIFIER) -> DataFrame:
    """Rank the features of each saved threshold classifier by how often its
    trees split on them, with normalised gain beside it."""
    models, model_dir = load_or_fit_classifiers(spark, root, model_dir, setting)
    return importance_table(spark, models, model_dir)


def model_roundtrip(spark: SparkSession, root: str, model_dir: str | None = None,
                    setting: Setting = CLASSIFIER) -> DataFrame:
    """Save each threshold classifier, reload it, and compare the in-memory
    and reloaded models' probabilities over every matrix row."""
    matrix = cached_matrix(spark, root, feat.MODEL_FEATURES)
    train = matrix.where(F.col("season") != CURRENT_SEASON)
    models = fit_threshold_classifiers(train, feat.MODEL_FEATURES, setting)
    model_dir = _model_dir(spark, model_dir)
    rows = []
    for t, model in sorted(models.items()):
        path = f"{model_dir}/threshold={t}"
        model.write().overwrite().save(path)
        reloaded = PipelineModel.load(path)
        a = positive_prob(model.transform(matrix), "pa").select("element", "kickoff_time",
                                                                "opponent_kickoff_time", "pa")
        b = positive_prob(reloaded.transform(matrix), "pb").select("element", "kickoff_time",
                                                                   "opponent_kickoff_time", "pb")
        j = a.join(b, ["element", "kickoff_time", "opponent_kickoff_time"], "full")
        r = j.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("pa") - F.col("pb"))).alias("d"),
                  F.count_if((F.col("pa") < 0) | (F.col("pa") > 1) | (F.col("pb") < 0)
                             | (F.col("pb") > 1)).alias("o")).first()
        rows.append((t, r["n"], float(r["d"]) if r["d"] is not None else None, r["o"]))
    return spark.createDataFrame(rows, "threshold int, n_scored bigint, max_abs_diff double, n_outside bigint")


def compare_models(spark: SparkSession, root: str, default: Setting = DEFAULT_REGRESSOR,
                   tuned: Setting = REGRESSOR) -> DataFrame:
    """Baseline form, default, tuned and with-odds regressors on the same
    held-out rows: error for all and 60+ minute players, top-ten hit rate."""
    matrix = cached_matrix(spark, root, feat.MODEL_FEATURES)
    train, test = _split(matrix)
    specs = {"default": (default, feat.NO_ODDS_FEATURES),
             "tuned": (tuned, feat.NO_ODDS_FEATURES),
             "with_odds": (tuned, feat.MODEL_FEATURES)}

    def job(name, s, features):
        return lambda: (name, Pipeline(stages=assembler_stages(features) + [regressor(s)]).fit(train))

    fitted = dict(fit_all([job(n, s, f) for n, (s, f) in specs.items()]))
    keys = ["element", "kickoff_time", "opponent_kickoff_time"]
    preds = test.select(*keys, "league", "season", "round", "name", "minutes", "total_points",
                        F.col("rolling_5_avg").alias("baseline"))
    for name, model in fitted.items():
        p = model.transform(test).select(*keys, F.col("prediction").alias(name))
        preds = preds.join(p, keys, "left")
    names = ["baseline"] + list(specs)
    long = preds.select("league", "season", "round", "name", "kickoff_time", "element", "minutes",
                        "total_points", F.inline(F.array(*[F.struct(F.lit(n).alias("model"),
                                                                   F.col(n).alias("pred_points"))
                                                          for n in names])))
    err = M.mae_by_cohort(long, ["model"], "pred_points")
    hits = (M.gameweek_lists(long, ["model", "league", "round"], "pred_points", 10)
            .groupBy("model").agg(F.avg(F.col("overlap") / F.lit(10.0)).alias("hit_rate_10")))
    return err.join(hits, "model", "left").select(
        "model", F.col("n_all").alias("n"), F.col("mae_all").alias("mae"), "n_60", "mae_60", "hit_rate_10")


def season_backtest(spark: SparkSession, root: str, setting: Setting = CLASSIFIER) -> DataFrame:
    """Threshold classifiers trained on earlier seasons, scored on the last
    past season: ranking quality, log loss and precision of the top ten."""
    train, test = _split(cached_matrix(spark, root, feat.MODEL_FEATURES))
    rows = []
    for t, model in sorted(fit_threshold_classifiers(train, feat.MODEL_FEATURES, setting).items()):
        scored, hit = positive_prob(model.transform(test)), F.col(f"hit_{t}plus") == 1
        quality = M.ranking_metrics(scored, [], "prob", hit).first()
        if quality is not None:
            loss = M.log_loss(scored, [], "prob", hit).first()["log_loss"]
            rows.append((t, *quality, loss, top_precision(scored, hit, [10]).first()[0]))
    return spark.createDataFrame(rows, "threshold int, n_test bigint, n_positive bigint, auc double, "
                                       "average_precision double, log_loss double, precision_at_10 double")


def training_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The model matrix over past seasons and the ingested current season:
    eighteen features and 5+/6+ targets, complete rows only, written
    partitioned by season for training."""
    from matchform.plans.ingest import current_season_rows
    t = Tables(spark, root)
    from matchform.session import materialize
    current = materialize(current_season_rows(t.player_feeds, t.bootstrap_docs))
    rounds = t.player_rounds.unionByName(current, allowMissingColumns=True)
    m = with_labels(complete(feature_matrix(t, rounds), feat.MODEL_FEATURES))
    cols = ["element", "kickoff_time", "opponent_kickoff_time", "league", "season", "round", "name",
            "position", "team", "opponent_team_name", "total_points", *[
                f for f in feat.MODEL_FEATURES if f != "position"], "hit_5plus", "hit_6plus"]
    out_path = out_path or fresh_path(spark, "training_table")
    from matchform.session import spread_for_write
    (spread_for_write(m.select(*cols), ["season"]).write.mode("overwrite")
     .partitionBy("season").parquet(out_path))
    return spark.read.parquet(out_path).select(*cols)
