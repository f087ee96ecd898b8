"""The five stages of the credit-default workload as resumable Spark jobs.

load -> preprocess -> features -> train -> evaluate. Each stage writes its
outputs under ``<work folder>/stages/<stage>/<fingerprint>/`` and a completion
marker last. The fingerprint hashes the stage's settings and the fingerprints
of its inputs, so a rerun with unchanged inputs and settings skips the stage,
and a run stopped part-way resumes at the first stage without a marker.
Outputs are written tables, which also cut lineage between stages.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import os
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_floating, nan_to_null, parse_datetime
from ..operators import cleaning, encoding, evaluation as ev, quality, scaling, selection, splitting, spread_boosting, training
from ..roles import ROLES, SETTINGS, Settings
from ..session import is_local, local_path, path_exists, work_dir
from ..sources import intake
from ..sources.tables import read_table, table_path, write_splits, write_table
from ..sources.tracker import Tracker
from . import tuning

DONE = "_STAGE_DONE"
MODEL_VERSIONS = "experiment string, version bigint, path string"


class StageStore:
    """Folders and completion markers of stage outputs under the shared work folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{work_dir(spark)}/stages"

    def path(self, stage: str, fp: str) -> str:
        return f"{self.root}/{stage}/{fp}"

    @property
    def tracker(self) -> Tracker:
        """Run tables shared by every stage that trains or evaluates."""
        return Tracker(self.spark, f"{self.root}/tracking")

    def is_done(self, stage: str, fp: str) -> bool:
        return path_exists(self.spark, f"{self.path(stage, fp)}/{DONE}")

    def finish(self, stage: str, fp: str, info: dict) -> None:
        doc = json.dumps({"stage": stage, "fingerprint": fp, "finished_at": time.time(), **info})
        (self.spark.createDataFrame([(doc,)], "info string").coalesce(1)
         .write.mode("overwrite").json(f"{self.path(stage, fp)}/{DONE}"))

    def run(self, stage: str, fp: str, body) -> tuple[str, bool]:
        """Run ``body(out_dir)`` unless the stage already finished; returns (out_dir, ran)."""
        out = self.path(stage, fp)
        if self.is_done(stage, fp):
            return out, False
        info = body(out) or {}
        self.finish(stage, fp, info)
        return out, True


def fingerprint(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a stored table: file names, sizes and times when local, file names otherwise."""
    if is_local(path):
        p = local_path(path)
        entries = []
        if os.path.isdir(p):
            for d, _, files in sorted(os.walk(p)):
                for f in sorted(files):
                    st = os.stat(os.path.join(d, f))
                    entries.append((os.path.join(d, f), st.st_size, int(st.st_mtime)))
        elif os.path.exists(p):
            st = os.stat(p)
            entries.append((p, st.st_size, int(st.st_mtime)))
        return fingerprint(entries)
    return fingerprint(sorted(spark.read.parquet(path).inputFiles()))


def _settings(s: Settings, *names: str) -> dict:
    d = dataclasses.asdict(s)
    return {k: d[k] for k in names}


# ---------------------------------------------------------------------------
# Load.


def load_stage(spark: SparkSession, tables_dir: str, store: StageStore, settings: Settings = SETTINGS) -> str:
    """Parse delivered files; write accepted rows, rejected files with reasons, per-file profiles."""
    src = table_path(tables_dir, "intake_files")
    fp = fingerprint("load", table_fingerprint(spark, src))

    def body(out: str) -> dict:
        files = spark.read.parquet(src)
        accepted, status = intake.load_files(files)
        accepted.write.mode("overwrite").parquet(f"{out}/raw")
        status.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/rejected")
        raw = spark.read.parquet(f"{out}/raw")
        profile = raw.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(ROLES.target) == 0).alias("n_target_0"),
            F.count_if(F.col(ROLES.target) == 1).alias("n_target_1"),
            (F.count(F.lit(1)) - F.count_distinct(ROLES.key)).alias("n_repeated_customers"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_null_{c}") for c in raw.columns
              if c not in ("file_id", "line_no")])
        profile.write.mode("overwrite").json(f"{out}/metadata")
        return {}

    out, _ = store.run("load", fp, body)
    return out


# ---------------------------------------------------------------------------
# Preprocess.


def clean_types(df: DataFrame, date_col: str = ROLES.date) -> DataFrame:
    """NaN becomes null in floating columns; the date text becomes a timestamp (bare date = midnight)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name == date_col:
            c = parse_datetime(c)
        elif is_floating(f.dataType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def preprocess(df: DataFrame, settings: Settings = SETTINGS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter, prune and split. Returns (rows with split, funnel report, dropped-column report).

    Column statistics come from all kept rows, before the split.
    """
    kept, funnel = cleaning.filter_funnel(
        df, max_date=settings.max_date, min_disbursement=settings.min_disbursement, min_age=settings.min_age)
    # The kept rows feed two column reports and the split; materialise them once
    # so the filters and date parsing run a single time.
    kept = clean_types(kept).checkpoint(eager=True)
    sparse = cleaning.sparse_column_report(kept, settings.max_missing_share)
    near = cleaning.near_constant_report(kept, settings.max_dominant_share)
    dropped = (sparse.where("dropped").select("column_name", F.lit("missing_share").alias("reason"))
               .unionByName(near.where("dropped").select("column_name", F.lit("dominant_value").alias("reason"))))
    gone = sorted({r.column_name for r in dropped.collect()})
    pruned = kept.drop(*gone)
    if len(pruned.columns) <= 1:
        raise ValueError("at most one column is left after pruning")
    if pruned.isEmpty():
        raise ValueError("no rows are left after filtering")
    out = splitting.split(pruned, ROLES.target, settings.test_share, settings.validation_share, settings.seed,
                          settings.stratify, materialize=False)
    return out, funnel, dropped


def require_valid(df: DataFrame) -> None:
    """Stop when an error check of the validation report fails; warnings pass."""
    report = quality.validate_dataset(df)
    if not quality.is_valid(report):
        failed = report.where((F.col("severity") == "error") & ~F.col("passed")).collect()
        raise ValueError("invalid table: " + ", ".join(f"{r.check} ({r.n_bad})" for r in failed))


def preprocess_stage(spark: SparkSession, tables_dir: str, store: StageStore, settings: Settings = SETTINGS) -> str:
    src = table_path(tables_dir, "applications")
    conf = _settings(settings, "max_date", "min_disbursement", "min_age", "max_missing_share",
                     "max_dominant_share", "test_share", "validation_share", "stratify", "seed")
    fp = fingerprint("preprocess", table_fingerprint(spark, src), conf)

    def body(out: str) -> dict:
        applications = spark.read.parquet(src)
        require_valid(applications)
        rows, funnel, dropped = preprocess(applications, settings)
        write_splits(rows, f"{out}/splits", key=ROLES.key)
        funnel.write.mode("overwrite").json(f"{out}/funnel")
        dropped.write.mode("overwrite").json(f"{out}/dropped")
        return {"columns": rows.columns}

    out, _ = store.run("preprocess", fp, body)
    return out


def read_preprocessed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/splits")


# ---------------------------------------------------------------------------
# Features.


@dataclasses.dataclass
class FeatureState:
    """Fitted feature build: encoder, scaler and the selected model inputs."""

    encoder: encoding.EncoderModel | encoding.OneHotModel | None
    scaler: scaling.ScalerModel
    features: list[str]
    categorical: list[str]
    numerical: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        out = clean_types(df) if dict(df.dtypes).get(ROLES.date) == "string" else df
        if self.encoder is not None:
            out = self.encoder.transform(out)
        return self.scaler.transform(out)

    def save(self, spark: SparkSession, path: str) -> None:
        if self.encoder is not None:
            self.encoder.save(f"{path}/encoder")
        self.scaler.save(spark, f"{path}/scaler")
        meta = json.dumps({"features": self.features, "categorical": self.categorical,
                           "numerical": self.numerical, "encoder": self.encoder is not None})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        enc = encoding.load_encoder(spark, f"{path}/encoder") if meta["encoder"] else None
        return cls(enc, scaling.ScalerModel.load(spark, f"{path}/scaler"), meta["features"],
                   meta["categorical"], meta["numerical"])


def candidate_features(columns: list[str], settings: Settings = SETTINGS, drop_id_like: bool = False) -> list[str]:
    """Model inputs: every column but the roles, the explicit non-features and the split.

    ``drop_id_like`` also leaves out any column whose lower-case name contains
    'id' or 'customer' (a broad rule that can catch real features, so it is off
    by default).
    """
    skip = set(ROLES.names()) | set(settings.non_features) | {"split"}
    out = [c for c in columns if c not in skip]
    if drop_id_like:
        out = [c for c in out if "id" not in c.lower() and "customer" not in c.lower()]
    return out


def build_features(spark: SparkSession, splits: DataFrame, settings: Settings = SETTINGS) -> tuple[DataFrame, FeatureState, DataFrame]:
    """Type features on train, encode categoricals, scale every feature, select the top k."""
    train = splits.where(F.col("split") == "train")
    cands = candidate_features(splits.columns, settings)
    kinds = cleaning.feature_kinds(train.select(*cands))
    cats = [c for c in cands if kinds.get(c) == "categorical"]
    nums = [c for c in cands if kinds.get(c) == "numerical"]
    encoder = None
    if cats and settings.encoding == "frequency":
        encoder = encoding.fit_frequency(train, cats, settings.frequency_cutoff)
    elif cats and settings.encoding == "target":
        encoder = encoding.fit_target(train, cats, ROLES.target)
    elif cats and settings.encoding == "one_hot":
        encoder = encoding.fit_one_hot(train, cats)
    encoded = encoder.transform(splits) if encoder else splits
    # Encoded rows feed the scaler fit, the optional selection and the write.
    encoded = encoded.checkpoint(eager=True)
    feats = nums + (encoder.output_columns() if encoder else [])
    scaler = scaling.fit_scaler(encoded.where(F.col("split") == "train"), feats, settings.scaling)
    scaled = scaler.transform(encoded)
    ranking = None
    if settings.selection and len(feats) > settings.top_k:
        ranking = rank_features(spark, scaled, feats, settings)
        chosen = [r.feature for r in ranking.where("selected").collect()]
        feats = [f for f in feats if f in chosen]
    all_feats = nums + (encoder.output_columns() if encoder else [])
    table = scaled.drop(*[c for c in all_feats if c not in feats])
    state = FeatureState(encoder, scaler, feats, cats, nums)
    if ranking is None:
        ranking = spark.createDataFrame([(f, None, None, True) for f in feats],
                                        "feature string, importance double, rank int, selected boolean")
    return table, state, ranking


def rank_features(spark: SparkSession, table: DataFrame, feats: list[str], settings: Settings) -> DataFrame:
    """Features ranked on the training rows by the method of the settings; ``importance`` holds its score."""
    train = table.where(F.col("split") == "train")
    if settings.selection_method == "importance":
        return importance_ranking(spark, table, feats, settings)
    if settings.selection_method == "anova":
        return selection.anova_f(train, feats, ROLES.target, settings.top_k).withColumnRenamed("f_stat", "importance")
    if settings.selection_method == "mutual_info":
        return selection.mutual_information(train, feats, ROLES.target, settings.top_k).withColumnRenamed("mi", "importance")
    raise ValueError(f"unknown selection method {settings.selection_method!r}")


def importance_ranking(spark: SparkSession, table: DataFrame, feats: list[str], settings: Settings,
                       rounds: int | None = None) -> DataFrame:
    """Rank features by the importances of a boosted model fitted on the training rows."""
    train = training.prepare(table.where(F.col("split") == "train"), feats, ROLES.target).cache()
    prep = training.feature_pipeline(train, feats)
    boost = training.BoostSettings(rounds or settings.max_rounds, settings.learning_rate, settings.max_depth,
                                   settings.seed)
    model = training.fit_boosted(prep.transform(train), boost)
    imp = training.importances(spark, model, training.assembled_names(prep))
    per_feature = imp.withColumn("feature", F.regexp_replace("feature", "_missing$", "")).groupBy("feature").agg(
        F.sum("importance").alias("importance"))
    train.unpersist()
    return selection.importance_ranking(per_feature, settings.top_k)


def feature_stage(spark: SparkSession, pre_out: str, store: StageStore, settings: Settings = SETTINGS) -> str:
    conf = _settings(settings, "encoding", "frequency_cutoff", "scaling", "selection", "selection_method", "top_k",
                     "max_rounds", "learning_rate", "max_depth", "seed")
    fp = fingerprint("features", pre_out, conf)

    def body(out: str) -> dict:
        table, state, ranking = build_features(spark, read_preprocessed(spark, pre_out), settings)
        write_splits(table, f"{out}/splits", key=ROLES.key)
        state.save(spark, f"{out}/state")
        ranking.write.mode("overwrite").parquet(f"{out}/selection")
        return {"features": state.features}

    out, _ = store.run("features", fp, body)
    return out


# ---------------------------------------------------------------------------
# Train.


def _boost(settings: Settings) -> training.BoostSettings:
    return training.BoostSettings(settings.max_rounds, settings.learning_rate, settings.max_depth, settings.seed)


def search_stage(spark: SparkSession, feat_out: str, store: StageStore, settings: Settings = SETTINGS) -> DataFrame:
    """All search trials; those of an earlier or stopped run with the same settings are kept."""
    fp = fingerprint("search", feat_out, _settings(settings, "max_rounds", "search_trials", "search_patience", "seed"))
    state = FeatureState.load(spark, f"{feat_out}/state")
    return tuning.search(spark, spark.read.parquet(f"{feat_out}/splits"), state.features, _boost(settings), settings,
                         f"{store.path('search', fp)}/trials", store.tracker)


def model_inputs(table: DataFrame, features: list[str]) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The preparation fitted on the training rows, and the prepared training and validation rows, both cached."""
    train, val = (training.prepare(table.where(F.col("split") == name), features, ROLES.target) for name in ("train", "validation"))
    prep = training.feature_pipeline(train, features)
    train_vec, val_vec = (prep.transform(rows).select(training.LABEL, training.FEATURES).cache() for rows in (train, val))
    return prep, train_vec, val_vec


def train_stage(spark: SparkSession, feat_out: str, store: StageStore, settings: Settings = SETTINGS) -> str:
    """Fit the model with early stopping; search parameters and cross-validate first where the settings say so."""
    conf = _settings(settings, "max_rounds", "learning_rate", "max_depth", "patience", "seed")
    switches = _settings(settings, "search_enabled", "search_trials", "search_patience", "cv_enabled", "cv_folds")
    fp = fingerprint("train", feat_out, conf, settings.default_threshold, switches)

    def body(out: str) -> dict:
        state = FeatureState.load(spark, f"{feat_out}/state")
        table = spark.read.parquet(f"{feat_out}/splits")
        prep, train_vec, val_vec = model_inputs(table, state.features)
        boost, report = _boost(settings), []
        if settings.search_enabled:
            best = tuning.best_trial(search_stage(spark, feat_out, store, settings))
            boost = boost.override(best)
            report.append(("search", "best_auc", -best["loss"]))
        if settings.cv_enabled:
            folds = tuning.cross_validation(table, state.features, boost, settings, store.tracker).first()
            report += [("cross_validation", "auc_mean", folds["mean_auc"]), ("cross_validation", "auc_std", folds["std_auc"])]
        res = spread_boosting.fit_stopping_early(train_vec, val_vec, boost, settings.patience)
        curve = [(i, res.train_losses[i], res.val_losses[i], i == res.best_round)
                 for i in range(len(res.val_losses))]
        spark.createDataFrame(curve, "round int, train_logloss double, val_logloss double, is_best boolean") \
            .coalesce(1).write.mode("overwrite").parquet(f"{out}/curve")
        scored = training.probability(res.model.transform(train_vec.withColumn("split", F.lit("train"))
                                                          .unionByName(val_vec.withColumn("split", F.lit("validation")))))
        metrics = ev.metrics_with_auc(scored.select("split", F.col(training.LABEL).cast("int").alias("y"), "score"),
                                      ["split"], settings.default_threshold, "y", "score")
        metrics.coalesce(1).write.mode("overwrite").json(f"{out}/train_metrics")
        report += [(row["split"], name, row[name]) for row in metrics.collect()
                   for name in ("accuracy", "precision", "recall", "f1", "auc")]
        spark.createDataFrame(report, "section string, metric string, value double").coalesce(1).write.mode(
            "overwrite").parquet(f"{out}/report")
        params = {**conf, **dataclasses.asdict(boost), "best_round": res.best_round, "n_trees": res.best_round + 1}
        save_model(store, settings.experiment, out, prep, res.model, params)
        _log_training(store.tracker, settings, boost, fp, state.features, metrics, f"{out}/curve", res.best_round)
        train_vec.unpersist()
        val_vec.unpersist()
        return {"best_round": res.best_round}

    out, _ = store.run("train", fp, body)
    return out


def _log_training(tracker: Tracker, settings: Settings, boost: training.BoostSettings, fp: str, features: list[str], metrics: DataFrame,
                  curve_path: str, best_round: int) -> None:
    """One tracked run: settings as dotted-key parameters, train and validation metrics, the loss curve."""
    run_id = tracker.start_run(settings.experiment, "train", tags={"stage": "train", "fingerprint": fp})
    try:
        tracker.log_params(run_id, {
            "model": {"type": "gbt", "hyperparameters": {"gbt": {
                "iterations": boost.max_rounds, "learning_rate": boost.learning_rate, "subsample": boost.subsample,
                "max_depth": boost.max_depth, "early_stopping_rounds": settings.patience}}},
            "features": {"categorical_encoding": {"method": settings.encoding},
                         "numerical_scaling": {"method": settings.scaling},
                         "feature_selection": {"top_k": settings.top_k, "method": settings.selection_method}},
            "training": {"enable_cross_validation": settings.cv_enabled, "seed": settings.seed},
            "n_features": len(features)})
        for row in metrics.collect():
            prefix = "train" if row["split"] == "train" else "val"
            tracker.log_metrics(run_id, {f"{prefix}_{k}": row[k] for k in
                                         ("accuracy", "precision", "recall", "f1", "auc")})
        tracker.log_metrics(run_id, {"best_round": best_round})
        curve = tracker.spark.read.parquet(curve_path).selectExpr(
            "round", "stack(2, 'train_logloss', train_logloss, 'val_logloss', val_logloss) as (name, value)")
        tracker.log_metric_table(run_id, curve, "name", "value", "round")
        tracker.end_run(run_id, "FINISHED")
    except Exception:
        tracker.end_run(run_id, "FAILED")
        raise


def _log_evaluation(tracker: Tracker, settings: Settings, fp: str, summary: DataFrame) -> None:
    """One tracked run with the test metrics at the default and the optimal threshold."""
    run_id = tracker.start_run(settings.experiment, "evaluate", tags={"stage": "evaluate", "fingerprint": fp})
    try:
        for row in summary.collect():
            prefix = "test" if row["threshold_kind"] == "default" else "test_optimal"
            values = {f"{prefix}_{k}": row[k] for k in ("accuracy", "precision", "recall", "f1", "specificity",
                                                          "balanced_accuracy")}
            if prefix == "test":
                values.update({"test_auc": row["auc"], "test_log_loss": row["log_loss"]})
            else:
                values["optimal_threshold"] = row["threshold"]
            tracker.log_metrics(run_id, values)
        tracker.end_run(run_id, "FINISHED")
    except Exception:
        tracker.end_run(run_id, "FAILED")
        raise


def save_model(store: StageStore, experiment: str, out: str, prep: PipelineModel, model: GBTClassificationModel,
               params: dict) -> None:
    """Save a model with its importances and best parameters, as the newest version of an experiment."""
    prep.write().overwrite().save(f"{out}/prep")
    model.write().overwrite().save(f"{out}/model")
    training.importances(store.spark, model, training.assembled_names(prep)).write.mode("overwrite").parquet(
        f"{out}/importances")
    store.spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").json(
        f"{out}/best_params")
    store.spark.createDataFrame([(experiment, time.time_ns(), out)], MODEL_VERSIONS).coalesce(1).write.mode("append").parquet(
        f"{store.root}/models")


def newest_model(store: StageStore, experiment: str) -> str:
    """The folder of the model that was saved last under an experiment name."""
    versions = store.spark.read.schema(MODEL_VERSIONS).parquet(f"{store.root}/models")
    newest = versions.where(F.col("experiment") == experiment).orderBy(F.desc("version")).first()
    if newest is None:
        raise ValueError(f"no model was saved for {experiment!r}")
    return newest["path"]


def load_model(spark: SparkSession, train_out: str) -> tuple[PipelineModel, GBTClassificationModel]:
    return PipelineModel.load(f"{train_out}/prep"), GBTClassificationModel.load(f"{train_out}/model")


def score_applications(spark: SparkSession, apps: DataFrame, feat_out: str, train_out: str,
                       keep: list[str] | None = None) -> DataFrame:
    """Score raw application rows with the saved feature state and model."""
    state = FeatureState.load(spark, f"{feat_out}/state")
    prep, model = load_model(spark, train_out)
    feats = state.transform(apps)
    keep = keep or ["app_id"]
    rows = feats.select(*keep, *[training.finite_or_null(F.col(f"`{f}`")).alias(f) for f in state.features])
    return training.score(prep, model, rows).select(*keep, "score")


# ---------------------------------------------------------------------------
# Evaluate.


def evaluate_stage(spark: SparkSession, feat_out: str, train_out: str, store: StageStore,
                   settings: Settings = SETTINGS) -> str:
    fp = fingerprint("evaluate", feat_out, train_out, settings.default_threshold)

    def body(out: str) -> dict:
        state = FeatureState.load(spark, f"{feat_out}/state")
        prep, model = load_model(spark, train_out)
        test = spark.read.parquet(f"{feat_out}/splits").where(F.col("split") == "test")
        rows = test.select(ROLES.key, F.col(ROLES.target).alias("y_true"),
                           *[training.finite_or_null(F.col(f"`{f}`")).alias(f) for f in state.features])
        scored = training.score(prep, model, rows, "y_pred_proba").select(ROLES.key, "y_true", "y_pred_proba")
        scored.write.mode("overwrite").parquet(f"{out}/scores")
        scored = spark.read.parquet(f"{out}/scores")
        ev.evaluation_summary(scored, default_threshold=settings.default_threshold).coalesce(1).write.mode("overwrite").json(f"{out}/test_metrics")
        _log_evaluation(store.tracker, settings, fp, spark.read.json(f"{out}/test_metrics"))
        table = ev.prediction_table(scored)
        write_table(table, f"{out}/predictions.csv", "csv")
        ev.confusion_matrix(scored, threshold=settings.default_threshold).write.mode("overwrite").parquet(
            f"{out}/confusion")
        ev.classification_report(scored).write.mode("overwrite").parquet(f"{out}/classification_report")
        ev.roc_curve(scored).write.mode("overwrite").parquet(f"{out}/roc")
        ev.pr_curve(scored).write.mode("overwrite").parquet(f"{out}/pr")
        ev.threshold_sweep(scored).write.mode("overwrite").parquet(f"{out}/threshold_analysis")
        return {}

    out, _ = store.run("evaluate", fp, body)
    return out


def test_report(spark: SparkSession, eval_out: str) -> DataFrame:
    """One row: test size, optimal threshold and the metrics at it."""
    m = spark.read.json(f"{eval_out}/test_metrics").where(F.col("threshold_kind") == "optimal")
    return m.select(F.col("n_samples").cast("long").alias("n_test"), F.col("threshold").alias("optimal_threshold"),
                    "accuracy", "precision", "recall", "f1", "auc", "log_loss")


def run_all(spark: SparkSession, tables_dir: str, settings: Settings = SETTINGS,
            store: StageStore | None = None) -> dict[str, str]:
    """Run the five stages in order, skipping finished ones; returns each stage's folder."""
    store = store or StageStore(spark)
    load_out = load_stage(spark, tables_dir, store, settings)
    pre_out = preprocess_stage(spark, tables_dir, store, settings)
    feat_out = feature_stage(spark, pre_out, store, settings)
    train_out = train_stage(spark, feat_out, store, settings)
    eval_out = evaluate_stage(spark, feat_out, train_out, store, settings)
    return {"load": load_out, "preprocess": pre_out, "features": feat_out, "train": train_out, "evaluate": eval_out}


def scratch(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def read_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")
