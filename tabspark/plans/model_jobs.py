"""Queries over the staged workload: splits, feature tables, the trained model and its scores.

Each job runs the stages it needs through the stage store (finished stages are
reused) and returns the table a user would inspect.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting, selection, spread_boosting, training
from ..roles import ROLES, SETTINGS
from ..sources import intake
from ..sources.tables import read_table
from . import stages as st
from . import tuning

APPLICATION_ORDER = ["app_id", "abs_customer", "the_date", "age", "disbursement", "income", "credit_score",
                     "employment_length", "home_ownership", "purpose", "education", "marital_status",
                     "branch_code", "mostly_null", "near_constant", "comment", "received_at", "target"]


def _store(spark: SparkSession) -> st.StageStore:
    return st.StageStore(spark)


def _pre(spark: SparkSession, tables_dir: str) -> str:
    return st.preprocess_stage(spark, tables_dir, _store(spark))


def _feat(spark: SparkSession, tables_dir: str) -> str:
    return st.feature_stage(spark, _pre(spark, tables_dir), _store(spark))


def _train(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    feat = _feat(spark, tables_dir)
    return feat, st.train_stage(spark, feat, _store(spark))


def load_raw_applications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of every delivered file that passes the load checks."""
    out = st.load_stage(spark, tables_dir, _store(spark))
    return spark.read.parquet(f"{out}/raw")


def csv_file_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.file_status(read_table(spark, tables_dir, "intake_files"))


def scan_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.scan_files(read_table(spark, tables_dir, "intake_files"))


def preprocess_applications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept application row once, with its surviving columns and split."""
    df = st.read_preprocessed(spark, _pre(spark, tables_dir))
    cols = [c for c in APPLICATION_ORDER if c in df.columns] + ["split"]
    return df.select(*cols)


def scan_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved train, validation and test tables read back as one table, key first."""
    return st.read_preprocessed(spark, _pre(spark, tables_dir))


def build_feature_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_feat(spark, tables_dir)}/splits")


def model_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table as (key, split, feature vector as an array, label); date and id-like columns left out."""
    feat = _feat(spark, tables_dir)
    state = st.FeatureState.load(spark, f"{feat}/state")
    table = spark.read.parquet(f"{feat}/splits")
    prepared = table.select(ROLES.key, "split", *[training.finite_or_null(F.col(f"`{f}`")).alias(f)
                                                  for f in state.features], ROLES.target)
    train = training.prepare(table.where(F.col("split") == "train"), state.features, ROLES.target)
    prep = training.feature_pipeline(train, state.features)
    vec = prep.transform(prepared)
    return vec.select(ROLES.key, "split", vector_to_array(training.FEATURES).alias("features"),
                      F.col(ROLES.target).alias("label"))


def train_default_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importances of the early-stopped model, one row per model input."""
    _, train = _train(spark, tables_dir)
    return spark.read.parquet(f"{train}/importances")


def train_gbt_early_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train = _train(spark, tables_dir)
    return spark.read.parquet(f"{train}/curve").orderBy("round")


def feature_importance_job(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    imp = train_default_model_job(spark, tables_dir)
    ranked = selection.rank_scores(imp, "importance", top).where(F.col("selected"))
    return ranked.select("rank", "feature", "importance")


def select_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.importance_ranking(train_default_model_job(spark, tables_dir), SETTINGS.top_k)


def predict_proba_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every application row with the saved feature state and model."""
    feat, train = _train(spark, tables_dir)
    return st.score_applications(spark, read_table(spark, tables_dir, "applications"), feat, train)


def model_io_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row with a model before it is saved, and as loaded again by its experiment's name.

    The model is fitted here, once, with early stopping as in the training stage.
    """
    feat = _feat(spark, tables_dir)
    store, state, boost = _store(spark), st.FeatureState.load(spark, f"{feat}/state"), st._boost(SETTINGS)
    prep, taught, held = st.model_inputs(spark.read.parquet(f"{feat}/splits"), state.features)
    fit = training.fit_early_stopping(taught, held, boost, SETTINGS.patience)
    model = fit.model
    params = {**dataclasses.asdict(boost), "patience": SETTINGS.patience, "best_round": fit.best_round, "n_trees": fit.best_round + 1}
    taught.unpersist()
    held.unpersist()

    rows = state.transform(read_table(spark, tables_dir, "applications")).select(
        "app_id", *[training.finite_or_null(F.col(f"`{f}`")).alias(f) for f in state.features])
    # Scoring fills missing values in, so the second model gets the inputs as they were.
    rows = rows.withColumn("inputs", F.struct(*[F.col(f"`{f}`") for f in state.features]))
    fitted = training.score(prep, model, rows, "score_saved").select("app_id", "score_saved", "inputs.*")
    st.save_model(store, SETTINGS.experiment, st.scratch(spark, "models"), prep, model, params)
    loaded = st.load_model(spark, st.newest_model(store, SETTINGS.experiment))
    return training.score(*loaded, fitted, "score_loaded").select("app_id", "score_saved", "score_loaded")


def train_gbt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit every round of the base settings (no early stopping) on the training split; the model is saved."""
    feat, store = _feat(spark, tables_dir), _store(spark)
    fp = st.fingerprint("train_full", feat, st._settings(SETTINGS, "max_rounds", "learning_rate", "max_depth", "seed"))

    def body(out: str) -> dict:
        features = st.FeatureState.load(spark, f"{feat}/state").features
        train = spark.read.parquet(f"{feat}/splits").where(F.col("split") == "train")
        fit = spread_boosting.fit_on_all_rows(train, features, ROLES.target, st._boost(SETTINGS))
        spark.createDataFrame([fit.model], boosting.MODEL).write.mode("overwrite").parquet(f"{out}/model")
        model = spark.read.parquet(f"{out}/model").first()
        scored = train.select(ROLES.target, boosting.score_with([model], features)(F.lit(0)).alias("score"))
        auc = training.auc_of(scored, ROLES.target)
        spark.createDataFrame([(model["n_trees"], len(features), auc)], "n_trees int, n_features int, train_auc double").write.mode(
            "overwrite").parquet(f"{out}/summary")
        return {}

    out, _ = store.run("train_full", fp, body)
    return spark.read.parquet(f"{out}/summary")


def cross_validate_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of five stratified folds of the training split, with mean and population deviation."""
    feat = _feat(spark, tables_dir)
    features = st.FeatureState.load(spark, f"{feat}/state").features
    return tuning.cross_validation(spark.read.parquet(f"{feat}/splits"), features, st._boost(SETTINGS), SETTINGS,
                                   _store(spark).tracker)


def hyperparam_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trial of the seeded search with its parameters and loss; the best one is marked."""
    feat = _feat(spark, tables_dir)
    trials = st.search_stage(spark, feat, _store(spark))
    best = tuning.best_trial(trials)
    return trials.select("trial", "learning_rate", "max_depth", "subsample", "loss",
                         (F.col("trial") == best["trial"]).alias("is_best"))


def train_tuned_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training stage with search and cross-validation on: every score that it reports."""
    settings = dataclasses.replace(SETTINGS, search_enabled=True, cv_enabled=True)
    train = st.train_stage(spark, _feat(spark, tables_dir), _store(spark), settings)
    return spark.read.parquet(f"{train}/report")


def reproduce_all_stages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run load, preprocess, features, training and evaluation; return the final test report."""
    outs = st.run_all(spark, tables_dir)
    return st.test_report(spark, outs["evaluate"])
