"""Evaluation of binary-classifier scores.

Every function takes a table of rows with a 0/1 label and a score, plus
optional group columns (a run, a run and a segment, ...), and returns the
metric, curve or report as a DataFrame with one row per group (or per group
and point).

Plan shape: rows are first reduced to counts per (group, distinct score) with
a partial/final hash aggregate, so the row-sized input is scanned once and
shuffled only in pre-aggregated form. Ranked quantities (AUC, ROC and PR
curves) need, for each distinct score, the counts strictly below it. They are
computed with two small windows: one per (group, score bucket), ordered by
score, and one over the per-bucket totals of each group. A group with a third
of all rows is thereby spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import EPS, clip, nan_to_null, null_safe_join, ratio_or_null, ratio_or_zero

DEFAULT_THRESHOLD = 0.5
# Threshold grid of the sweep: i / 100 for i = 10 .. 99.
GRID_LO, GRID_HI = 10, 99
SCORE_BUCKETS = 1024
METRIC_NAMES = ("f1", "precision", "recall", "balanced_accuracy", "accuracy")
_ONE = "__one"


def _group_cols(df: DataFrame, group_cols) -> tuple[DataFrame, list[str], bool]:
    """Group columns to use; an empty grouping gets one constant column."""
    g = list(group_cols or [])
    if g:
        return df, g, False
    return df.withColumn(_ONE, F.lit(1)), [_ONE], True


def _finish(df: DataFrame, added: bool) -> DataFrame:
    return df.drop(_ONE) if added else df


def scored_rows(df: DataFrame, label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """Rows with a usable score (not null, not NaN)."""
    return df.where(nan_to_null(F.col(score)).isNotNull())


def predicted(score: str | Column, threshold: float | Column) -> Column:
    """1 when score >= threshold, 0 below it, null for a null score."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(s.isNotNull(), (s >= t).cast("int"))


def apply_threshold(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, score: str = "y_pred_proba",
                    out: str = "y_pred") -> DataFrame:
    return df.withColumn(out, predicted(score, threshold))


def _confusion_aggs(label: str, pred: Column, suffix: str = "") -> list[Column]:
    y = F.col(label)
    return [
        F.count_if((pred == 0) & (y == 0)).alias(f"tn{suffix}"),
        F.count_if((pred == 1) & (y == 0)).alias(f"fp{suffix}"),
        F.count_if((pred == 0) & (y == 1)).alias(f"fn{suffix}"),
        F.count_if((pred == 1) & (y == 1)).alias(f"tp{suffix}"),
    ]


def confusion_matrix(df: DataFrame, group_cols=(), threshold: float = DEFAULT_THRESHOLD,
                     label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """TN, FP, FN and TP per group; all four cells always present."""
    rows = scored_rows(df, label, score)
    rows, g, added = _group_cols(rows, group_cols)
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    out = rows.groupBy(*g).agg(*_confusion_aggs(label, pred))
    return _finish(out, added)


def metrics_from_confusion(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy, precision, recall, F1, specificity and balanced accuracy; 0 on a zero denominator."""
    n = tn + fp + fn + tp
    recall = ratio_or_zero(tp, tp + fn)
    specificity = ratio_or_zero(tn, tn + fp)
    return {
        "accuracy": ratio_or_zero(tp + tn, n),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": recall,
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "specificity": specificity,
        "balanced_accuracy": (recall + specificity) / 2,
    }


def threshold_metrics(df: DataFrame, group_cols=(), threshold: float = DEFAULT_THRESHOLD,
                      label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    cm = confusion_matrix(df, group_cols, threshold, label, score)
    m = metrics_from_confusion(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(*list(group_cols), *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1")])


def balanced_metrics(df: DataFrame, group_cols=(), threshold: float = DEFAULT_THRESHOLD,
                     label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    cm = confusion_matrix(df, group_cols, threshold, label, score)
    m = metrics_from_confusion(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(*list(group_cols), m["specificity"].alias("specificity"),
                     m["balanced_accuracy"].alias("balanced_accuracy"))


def log_loss_expr(label: str, score: str) -> Column:
    p = clip(F.col(score).cast("double"), EPS, 1 - EPS)
    return F.avg(F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p)))


def log_loss(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """Mean negative log-likelihood with probabilities clipped at machine epsilon."""
    rows = scored_rows(df, label, score)
    rows, g, added = _group_cols(rows, group_cols)
    return _finish(rows.groupBy(*g).agg(log_loss_expr(label, score).alias("log_loss")), added)


# ---------------------------------------------------------------------------
# Counts per distinct score and the counts strictly below each score.


def score_label_counts(df: DataFrame, group_cols=(), label: str = "y_true",
                       score: str = "y_pred_proba") -> DataFrame:
    """(group, score, pos, neg): label counts per distinct score."""
    rows = scored_rows(df, label, score)
    return rows.groupBy(*list(group_cols), F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def score_bucket(score: Column, n_buckets: int = SCORE_BUCKETS) -> Column:
    """A monotone bucket of a score: equal-width buckets over [0, 1), one bucket below and one above.

    Probabilities spread over ``n_buckets`` buckets; scores outside [0, 1] stay
    correct but share the two edge buckets.
    """
    return (F.when(score < 0, F.lit(-1))
            .when(score >= 1, F.lit(n_buckets))
            .otherwise(F.floor(score * n_buckets).cast("int")))


def with_lower_counts(counts: DataFrame, group_cols=(), n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add pos_lt, neg_lt (counts with a strictly lower score) and the group totals n_pos, n_neg.

    ``counts`` holds one row per (group, distinct score) with ``pos`` and ``neg``.
    A running sum inside each (group, score bucket) plus the prefix sum of the
    bucket totals gives the exact count below every score, so no window ever
    spans a whole group. The bucket is a fixed function of the score, so the
    counts are read once for the local sums and once for the small bucket table.
    """
    counts, g, added = _group_cols(counts, group_cols)
    c = counts.withColumn("__bucket", score_bucket(F.col("score"), n_buckets))
    w_local = (Window.partitionBy(*g, "__bucket").orderBy("score")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = (c.withColumn("__pos_loc", F.coalesce(F.sum("pos").over(w_local), F.lit(0)))
              .withColumn("__neg_loc", F.coalesce(F.sum("neg").over(w_local), F.lit(0))))
    totals = c.groupBy(*g, "__bucket").agg(F.sum("pos").alias("__bpos"), F.sum("neg").alias("__bneg"))
    w_bucket = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_group = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "__bucket",
        F.coalesce(F.sum("__bpos").over(w_bucket), F.lit(0)).alias("__pos_off"),
        F.coalesce(F.sum("__bneg").over(w_bucket), F.lit(0)).alias("__neg_off"),
        F.sum("__bpos").over(w_group).alias("n_pos"),
        F.sum("__bneg").over(w_group).alias("n_neg"),
    )
    joined = null_safe_join(local, offsets, g + ["__bucket"])
    out = joined.select(
        *g, "score", "pos", "neg",
        (F.col("__pos_off") + F.col("__pos_loc")).cast("long").alias("pos_lt"),
        (F.col("__neg_off") + F.col("__neg_loc")).cast("long").alias("neg_lt"),
        F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
    )
    return _finish(out, added)


def auc_from_counts(ranked: DataFrame, group_cols=()) -> DataFrame:
    """(group, n_pos, n_neg, auc) from ``with_lower_counts`` output; ties count half."""
    ranked, g, added = _group_cols(ranked, group_cols)
    out = ranked.groupBy(*g).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_lt") + F.col("neg") / 2.0)).alias("__num"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return _finish(out.select(*g, "n_pos", "n_neg", auc.alias("auc")), added)


def roc_auc(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """Exact ROC AUC per group (Mann-Whitney with ties counting half); null for one class."""
    counts = score_label_counts(df, group_cols, label, score)
    return auc_from_counts(with_lower_counts(counts, group_cols), group_cols)


def roc_auc_binned(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba",
                   n_bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC from a fixed histogram of scores in [0, 1].

    The table that reaches the window is at most ``n_bins`` rows per group,
    whatever the row count. Pairs inside one bin count half, so the error is
    bounded by the share of pairs that share a bin.
    """
    rows = scored_rows(df, label, score)
    b = F.least(F.greatest(F.floor(clip(F.col(score).cast("double"), 0.0, 1.0) * n_bins), F.lit(0)),
                F.lit(n_bins - 1))
    binned = rows.withColumn("__bin", b.cast("double") / n_bins)
    counts = binned.groupBy(*list(group_cols), F.col("__bin").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    return auc_from_counts(with_lower_counts(counts, group_cols), group_cols)


def roc_curve(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """(group, threshold, fpr, tpr) at every distinct score, plus the origin at +Infinity."""
    g = list(group_cols)
    ranked = with_lower_counts(score_label_counts(df, g, label, score), g)
    points = ranked.select(
        *g, F.col("score").alias("threshold"),
        ratio_or_null(F.col("n_neg") - F.col("neg_lt"), F.col("n_neg")).alias("fpr"),
        ratio_or_null(F.col("n_pos") - F.col("pos_lt"), F.col("n_pos")).alias("tpr"),
    )
    origin = (ranked.groupBy(*g).agg(F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
              .select(*g, F.lit(float("inf")).alias("threshold"),
                      ratio_or_null(F.lit(0), F.col("n_neg")).alias("fpr"),
                      ratio_or_null(F.lit(0), F.col("n_pos")).alias("tpr")))
    return points.unionByName(origin)


def _pr_points(ranked: DataFrame) -> DataFrame:
    tp = F.col("n_pos") - F.col("pos_lt")
    fp = F.col("n_neg") - F.col("neg_lt")
    tp_prev = tp - F.col("pos")
    fp_prev = fp - F.col("neg")
    return (ranked
            .withColumn("precision", ratio_or_null(tp, tp + fp))
            .withColumn("recall", ratio_or_null(tp, F.col("n_pos")))
            .withColumn("__prec_prev", F.coalesce(ratio_or_null(tp_prev, tp_prev + fp_prev), F.lit(1.0)))
            .withColumn("__rec_prev", ratio_or_null(tp_prev, F.col("n_pos"))))


def pr_curve(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """(group, threshold, precision, recall) per distinct score, plus the anchor (null, 1, 0)."""
    g = list(group_cols)
    ranked = _pr_points(with_lower_counts(score_label_counts(df, g, label, score), g))
    points = ranked.select(*g, F.col("score").alias("threshold"), "precision", "recall")
    anchor = ranked.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(anchor)


def pr_auc(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """Trapezoid area under the PR curve (anchor first, thresholds falling) and the positive rate.

    Each point's predecessor is the next higher distinct score, whose counts
    are this point's counts less its own rows, so no ordered window is needed.
    """
    g = list(group_cols)
    ranked = _pr_points(with_lower_counts(score_label_counts(df, g, label, score), g))
    ranked, gg, added = _group_cols(ranked, g)
    area = (F.col("recall") - F.col("__rec_prev")) * (F.col("precision") + F.col("__prec_prev")) / 2.0
    out = ranked.groupBy(*gg).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"), F.sum(area).alias("__area"))
    out = out.select(
        *gg, F.when(F.col("n_pos") > 0, F.col("__area")).alias("pr_auc"),
        ratio_or_null(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")).alias("baseline"))
    return _finish(out, added)


# ---------------------------------------------------------------------------
# Fixed threshold grid.


def grid_cell(score: Column) -> Column:
    """The largest grid index i in [10, 99] with i / 100 <= score; 9 when below the grid.

    Compares with i / 100 exactly (the same double the sweep uses), so a score
    of 0.29 lands in cell 29 even though 0.29 * 100 is not exactly 29.
    """
    s = clip(score.cast("double"), 0.0, 1.0)
    c0 = F.floor(s * 100).cast("int")
    c = (F.when((c0 / F.lit(100)) > s, c0 - 1)
         .when(((c0 + 1) / F.lit(100)) <= s, c0 + 1)
         .otherwise(c0))
    return F.least(F.greatest(c, F.lit(GRID_LO - 1)), F.lit(GRID_HI))


def grid_confusion(df: DataFrame, group_cols=(), label: str = "y_true",
                   score: str = "y_pred_proba") -> DataFrame:
    """(group, threshold, tn, fp, fn, tp) at each of the 90 grid thresholds.

    Rows are reduced to a histogram of at most 91 cells per group; the grid is
    generated per group and filled by a running sum over that small table.
    """
    rows = scored_rows(df, label, score)
    rows, g, added = _group_cols(rows, group_cols)
    hist = rows.groupBy(*g, grid_cell(F.col(score)).alias("__cell")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) == 0).alias("__neg"))
    totals = hist.groupBy(*g).agg(F.sum("__pos").alias("__n_pos"), F.sum("__neg").alias("__n_neg"))
    grid = totals.select(*g, "__n_pos", "__n_neg",
                         F.explode(F.sequence(F.lit(GRID_LO), F.lit(GRID_HI))).alias("__cell"))
    filled = null_safe_join(grid, hist, g + ["__cell"], "left")
    w = Window.partitionBy(*g).orderBy(F.col("__cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tp = F.sum(F.coalesce(F.col("__pos"), F.lit(0))).over(w)
    fp = F.sum(F.coalesce(F.col("__neg"), F.lit(0))).over(w)
    out = filled.select(*g, (F.col("__cell") / F.lit(100)).alias("threshold"),
                        "__n_pos", "__n_neg", tp.alias("tp"), fp.alias("fp"))
    out = out.select(
        *g, "threshold",
        (F.col("__n_neg") - F.col("fp")).cast("long").alias("tn"), F.col("fp").cast("long").alias("fp"),
        (F.col("__n_pos") - F.col("tp")).cast("long").alias("fn"), F.col("tp").cast("long").alias("tp"))
    return _finish(out, added)


def threshold_sweep(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba",
                    with_balanced: bool = False) -> DataFrame:
    """Precision, recall, F1 and accuracy at each grid threshold, 0 on a zero denominator."""
    g = list(group_cols)
    cm = grid_confusion(df, g, label, score)
    m = metrics_from_confusion(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    names = ["precision", "recall", "f1", "accuracy"] + (["balanced_accuracy"] if with_balanced else [])
    return cm.select(*g, "threshold", *[m[k].alias(k) for k in names])


def optimal_thresholds(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba",
                       metrics=METRIC_NAMES) -> DataFrame:
    """(group, metric, threshold, value): the lowest grid threshold with the highest value.

    When no threshold scores above 0, the row is (0.5, 0).
    """
    g = list(group_cols)
    sweep = threshold_sweep(df, g, label, score, with_balanced=True)
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    long = sweep.selectExpr(*[f"`{c}`" for c in g], "threshold",
                            f"stack({len(metrics)}, {stack}) as (metric, value)")
    best = long.groupBy(*g, "metric").agg(
        F.min(F.struct((-F.col("value")).alias("neg_value"), F.col("threshold").alias("t"))).alias("__b"))
    value = -F.col("__b.neg_value")
    return best.select(
        *g, "metric",
        F.when(value > 0, F.col("__b.t")).otherwise(F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.when(value > 0, value).otherwise(F.lit(0.0)).alias("value"))


def f1_thresholds(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """(group, threshold) of the F1-optimal grid threshold per group."""
    best = optimal_thresholds(df, group_cols, label, score, metrics=("f1",))
    return best.select(*list(group_cols), "threshold")


def confusion_at(df: DataFrame, thresholds: DataFrame, group_cols, label: str = "y_true",
                 score: str = "y_pred_proba", threshold_col: str = "threshold") -> DataFrame:
    """Confusion counts per group at a per-group threshold given as a table."""
    g = list(group_cols)
    rows = scored_rows(df, label, score)
    joined = null_safe_join(rows, thresholds.select(*g, threshold_col), g)
    pred = (F.col(score) >= F.col(threshold_col)).cast("int")
    return joined.groupBy(*g, threshold_col).agg(*_confusion_aggs(label, pred))


def classification_report(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba",
                          thresholds: DataFrame | None = None) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means.

    Predictions use each group's F1-optimal grid threshold unless ``thresholds``
    (group, threshold) is given.
    """
    g = list(group_cols)
    rows = scored_rows(df, label, score)
    if thresholds is None:
        thresholds = f1_thresholds(rows, g, label, score)
    rows, gg, added = _group_cols(rows, g)
    if added:
        thresholds = thresholds.withColumn(_ONE, F.lit(1))
    cm = confusion_at(rows, thresholds, gg, label, score)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1, f1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp), ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = ratio_or_zero(tp + tn, n)

    def wavg(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    entries = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    ]
    structs = [F.struct(F.lit(lbl).alias("row_label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support")) for lbl, p, r, f, s in entries]
    out = cm.select(*gg, F.explode(F.array(*structs)).alias("__r")).select(*gg, "__r.*")
    return _finish(out, added)


def prediction_table(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba",
                     thresholds: DataFrame | None = None, keep=()) -> DataFrame:
    """Every row with its predicted labels at 0.5 and at its group's F1-optimal threshold."""
    g = list(group_cols)
    if thresholds is None:
        thresholds = f1_thresholds(scored_rows(df, label, score), g, label, score)
    thresholds = thresholds.withColumnRenamed("threshold", "__t")
    if not g:
        df, thresholds, g = df.withColumn(_ONE, F.lit(1)), thresholds.withColumn(_ONE, F.lit(1)), [_ONE]
    joined = null_safe_join(df, thresholds, g, "left")
    return joined.select(
        *keep, *[c for c in df.columns if c not in keep],
        predicted(score, DEFAULT_THRESHOLD).alias("y_pred_default"),
        F.when(F.col(score).isNotNull() & F.col("__t").isNotNull(),
               (F.col(score) >= F.col("__t")).cast("int")).alias("y_pred_optimal"),
    ).drop(_ONE)


def evaluation_summary(df: DataFrame, group_cols=(), label: str = "y_true", score: str = "y_pred_proba",
                       default_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group and threshold kind ('default', 'optimal'): counts and eight metrics.

    The optimal threshold is the F1-best grid value of the same rows. AUC and
    log loss do not depend on the threshold.
    """
    g = list(group_cols)
    rows = scored_rows(df, label, score)
    rows, gg, added = _group_cols(rows, g)
    best = f1_thresholds(rows, gg, label, score).withColumnRenamed("threshold", "__t_opt")
    joined = null_safe_join(rows, best, gg)
    s, y = F.col(score), F.col(label)
    d_pred = (s >= F.lit(float(default_threshold))).cast("int")
    o_pred = (s >= F.col("__t_opt")).cast("int")
    counts = joined.groupBy(*gg, "__t_opt").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(y == 1).alias("n_positive"),
        *_confusion_aggs(label, d_pred, "_d"), *_confusion_aggs(label, o_pred, "_o"),
        log_loss_expr(label, score).alias("log_loss"))
    auc = roc_auc(rows, gg, label, score).select(*gg, "auc")
    counts = null_safe_join(counts, auc, gg)

    def kind_struct(kind: str, sfx: str, thr: Column) -> Column:
        m = metrics_from_confusion(*(F.col(f"{c}_{sfx}") for c in ("tn", "fp", "fn", "tp")))
        return F.struct(
            F.lit(kind).alias("threshold_kind"), thr.cast("double").alias("threshold"),
            *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1", "specificity",
                                      "balanced_accuracy")])

    out = counts.select(
        *gg, "n_samples", "n_positive", "auc", "log_loss",
        F.explode(F.array(kind_struct("default", "d", F.lit(default_threshold)),
                          kind_struct("optimal", "o", F.col("__t_opt")))).alias("__k"))
    out = out.select(*gg, "__k.threshold_kind", "__k.threshold", "n_samples", "n_positive",
                     "__k.accuracy", "__k.precision", "__k.recall", "__k.f1", "__k.specificity",
                     "__k.balanced_accuracy", "auc", "log_loss")
    return _finish(out, added)


def metrics_with_auc(df: DataFrame, group_cols=(), threshold: float = DEFAULT_THRESHOLD,
                     label: str = "y_true", score: str = "y_pred_proba") -> DataFrame:
    """n_rows, accuracy, precision, recall, F1 = 2PR/(P+R), and AUC per group."""
    g = list(group_cols)
    cm = confusion_matrix(df, g, threshold, label, score)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p, r = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    base = cm.select(*g, (tn + fp + fn + tp).alias("n_rows"), ratio_or_zero(tp + tn, tn + fp + fn + tp)
                     .alias("accuracy"), p.alias("precision"), r.alias("recall"),
                     ratio_or_zero(2 * p * r, p + r).alias("f1"))
    if not g:
        base = base.withColumn(_ONE, F.lit(1))
        auc = roc_auc(df, [], label, score).select("auc").withColumn(_ONE, F.lit(1))
        return null_safe_join(base, auc, [_ONE]).drop(_ONE)
    auc = roc_auc(df, g, label, score).select(*g, "auc")
    return null_safe_join(base, auc, g)
