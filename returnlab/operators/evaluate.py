"""Scoring quality: ROC and lift curves, AUC, confusion measures, agreement, errors.

All functions take a table of (score, label) rows plus optional group
columns (split, model, segment) and compute every group in the same job.
Curves are built from counts per distinct score with bucketed running sums,
so they are exact on tied scores and no group is ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.correlation import pearson_r
from ..functions.distributions import (binom_upper_udf, chi2_1df_udf, cp_high_udf, cp_low_udf,
                                       nan_to_null)
from .joins import join_keys_null_safe
from .ranking import running_totals


def score_counts(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    nn = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    return nn.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"),
        F.count("*").alias("cnt"))


def roc_points(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """(by, threshold, fpr, tpr, rpp): shares of each class scoring >= threshold, plus the origin."""
    sc = score_counts(df, score, label, by)
    rt = running_totals(sc, by, "threshold", ["pos", "neg", "cnt"], descending=True)
    both = (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    pts = rt.filter(both).select(
        *by, "threshold", (F.col("cum_neg") / F.col("total_neg")).alias("fpr"),
        (F.col("cum_pos") / F.col("total_pos")).alias("tpr"),
        (F.col("cum_cnt") / F.col("total_cnt")).alias("rpp"))
    origin = pts.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"), F.lit(0.0).alias("rpp"))
    return pts.unionByName(origin)


def auc(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """(by, n, n_pos, auc): P(score of a positive > score of a negative), ties counting one half."""
    sc = score_counts(df, score, label, by)
    rt = running_totals(sc, by, "threshold", ["pos"], descending=True, inclusive=False)
    agg = rt.groupBy(*by).agg(
        F.sum("cnt").alias("n"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("_n_neg"),
        F.sum(F.col("neg") * (F.col("cum_pos") + F.col("pos") / 2.0)).alias("_num"))
    val = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("_n_neg")))
    return agg.select(*by, F.col("n").cast("long").alias("n"), F.col("n_pos").cast("long").alias("n_pos"),
                      val.alias("auc"))


def approx_auc(df: DataFrame, score: str, label: str, by: list[str], bins: int = 20000) -> DataFrame:
    """AUC from a fixed number of equal-width score bins per group (ties within a bin count one half).

    One aggregation to (group, bin) counts; the error is at most half the
    share of positive-negative pairs that fall in the same bin with
    different scores.
    """
    nn = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    rng = nn.groupBy(*by).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    j = join_keys_null_safe(nn, rng, by)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col(score) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins), F.lit(bins - 1)))
    per = j.groupBy(*by, b.alias("bin")).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                           F.count_if(F.col(label) != 1).alias("neg"),
                                           F.count("*").alias("cnt"))
    rt = running_totals(per, by, "bin", ["pos"], descending=True, inclusive=False)
    agg = rt.groupBy(*by).agg(
        F.sum("cnt").alias("n"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("_n_neg"),
        F.sum(F.col("neg") * (F.col("cum_pos") + F.col("pos") / 2.0)).alias("_num"))
    val = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("_n_neg")))
    return agg.select(*by, F.col("n").cast("long").alias("n"), F.col("n_pos").cast("long").alias("n_pos"),
                      val.alias("auc"))


def predicted_class(score: str, cutoff: float) -> F.Column:
    """'Return' when the score is strictly above the cutoff, else 'Keep'."""
    return F.when(F.col(score) > F.lit(cutoff), F.lit("Return")).otherwise(F.lit("Keep"))


def confusion(df: DataFrame, score: str, label: str, by: list[str], cutoff: float = 0.5) -> DataFrame:
    """2 x 2 counts with 'Keep' as the positive class, and the usual measures."""
    nn = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    pred_keep = ~(F.col(score) > F.lit(cutoff))
    act_keep = F.col(label) != 1
    agg = nn.groupBy(*by).agg(
        F.count_if(pred_keep & act_keep).alias("tp"), F.count_if(pred_keep & ~act_keep).alias("fp"),
        F.count_if(~pred_keep & act_keep).alias("fn"), F.count_if(~pred_keep & ~act_keep).alias("tn"))
    return with_confusion_measures(agg)


def _div(a, b):
    return F.when(b != 0, a / b)


def with_confusion_measures(agg: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    correct = tp + tn
    acc = _div(correct, n)
    p_obs_keep, p_pred_keep = (tp + fn) / n, (tp + fp) / n
    pe = p_obs_keep * p_pred_keep + (1 - p_obs_keep) * (1 - p_pred_keep)
    kappa = F.when((n > 0) & (pe != 1), (acc - pe) / (1 - pe))
    nir = F.when(n > 0, F.greatest(tp + fn, fp + tn) / n)
    mc = F.when(fp + fn > 0, F.pow(F.abs(fp - fn) - 1, 2) / (fp + fn))
    sens, spec = _div(tp, tp + fn), _div(tn, tn + fp)
    out = agg.select(
        "*", acc.alias("accuracy"),
        nan_to_null(cp_low_udf(correct, n)).alias("acc_low"),
        nan_to_null(cp_high_udf(correct, n)).alias("acc_high"),
        nir.alias("nir"),
        nan_to_null(binom_upper_udf(correct, n, nir)).alias("acc_p"),
        kappa.alias("kappa"),
        F.when(mc.isNotNull(), nan_to_null(chi2_1df_udf(mc))).alias("mcnemar_p"),
        sens.alias("sensitivity"), spec.alias("specificity"),
        _div(tp, tp + fp).alias("ppv"), _div(tn, tn + fn).alias("npv"),
        _div(tp + fn, n).alias("prevalence"), _div(tp, n).alias("detection_rate"),
        _div(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"))
    return out.withColumns({c: F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")})


def class_agreement(df: DataFrame, a: str, b: str, by: list[str]) -> DataFrame:
    """Cross-table of two Keep/Return classifications with agreement, kappa, Rand and adjusted Rand."""
    nn = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    ka, kb = F.col(a) == "Keep", F.col(b) == "Keep"
    agg = nn.groupBy(*by).agg(
        F.count_if(ka & kb).alias("n_kk"), F.count_if(ka & ~kb).alias("n_kr"),
        F.count_if(~ka & kb).alias("n_rk"), F.count_if(~ka & ~kb).alias("n_rr"))
    kk, kr, rk, rr = (F.col(c).cast("double") for c in ("n_kk", "n_kr", "n_rk", "n_rr"))
    n = kk + kr + rk + rr
    agree = _div(kk + rr, n)
    pa_k, pb_k = (kk + kr) / n, (kk + rk) / n
    pe = pa_k * pb_k + (1 - pa_k) * (1 - pb_k)
    kappa = F.when((n > 0) & (pe != 1), (agree - pe) / (1 - pe))

    def c2(x):
        return x * (x - 1) / 2

    pairs = c2(n)
    s_cells = c2(kk) + c2(kr) + c2(rk) + c2(rr)
    s_rows = c2(kk + kr) + c2(rk + rr)
    s_cols = c2(kk + rk) + c2(kr + rr)
    rand = _div(pairs + 2 * s_cells - s_rows - s_cols, pairs)
    expected = _div(s_rows * s_cols, pairs)
    max_index = (s_rows + s_cols) / 2
    ari = F.when((pairs > 0) & (max_index - expected != 0), (s_cells - expected) / (max_index - expected))
    return agg.select(*by, *[F.col(c).cast("long").alias(c) for c in ("n_kk", "n_kr", "n_rk", "n_rr")],
                      agree.alias("agreement"), kappa.alias("kappa"), rand.alias("rand"),
                      ari.alias("adjusted_rand"))


def best_cutoff(df: DataFrame, score: str, label: str, by: list[str], lo: int = 400, hi: int = 600,
                scale: int = 1000) -> DataFrame:
    """The lowest of the cutoffs lo/scale .. hi/scale with the highest accuracy, and its counts.

    Each line is counted once in the bucket m = number of grid cutoffs its
    score exceeds; accuracies at all cutoffs then follow from running sums
    over at most (hi - lo + 2) buckets per group.
    """
    k = hi - lo + 1

    def cut(j):
        return (F.lit(lo) + j).cast("double") / F.lit(float(scale))

    nn = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    s = F.col(score).cast("double")
    m0 = F.least(F.greatest(F.ceil(s * scale - lo), F.lit(0)), F.lit(k)).cast("int")
    m1 = F.when((m0 < k) & (s > cut(m0)), m0 + 1).otherwise(m0)
    m = F.when((m1 > 0) & (s <= cut(m1 - 1)), m1 - 1).otherwise(m1)
    per = nn.groupBy(*by, m.alias("m")).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                          F.count_if(F.col(label) != 1).alias("neg"))
    # Every bucket 0..k of every group (k + 1 rows per group), then cumulative
    # counts in bucket order: at cutoff j the lines in buckets <= j are 'Keep'.
    full = per.groupBy(*by).agg(F.sum("pos").alias("_tp"), F.sum("neg").alias("_tn")).select(
        *by, "_tp", "_tn", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("j"))
    j = join_keys_null_safe(full, per.withColumnRenamed("m", "j"), [*by, "j"], "left").fillna(
        0, subset=["pos", "neg"])
    w = Window.partitionBy(*by).orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg = j.select(*by, "j", F.sum("neg").over(w).alias("tp"), F.sum("pos").over(w).alias("fp"),
                   (F.col("_tn") - F.sum("neg").over(w)).alias("fn"),
                   (F.col("_tp") - F.sum("pos").over(w)).alias("tn")).filter(F.col("j") < k)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    scored = agg.withColumn("accuracy", (F.col("tp") + F.col("tn")) / n)
    best = scored.groupBy(*by).agg(F.min_by(F.struct("j", "accuracy", "tp", "fp", "fn", "tn"),
                                            F.struct(-F.col("accuracy"), F.col("j"))).alias("b"))
    return best.select(*by, cut(F.col("b.j")).alias("cutoff"), F.col("b.accuracy").alias("accuracy"),
                       *[F.col(f"b.{c}").cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")])


def rmse_r2(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    nn = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    y, p = F.col(label).cast("double"), F.col(score).cast("double")
    agg = nn.groupBy(*by).agg(F.count("*").alias("n"), F.avg(F.pow(y - p, 2)).alias("_mse"),
                              F.sum(F.pow(y - p, 2)).alias("_sse"), F.var_pop(y).alias("_vy"),
                              F.var_pop(p).alias("_vp"), pearson_r(y, p).alias("_r"))
    sst = F.col("_vy") * F.col("n")
    return agg.select(*by, F.col("n").cast("long").alias("n"), F.sqrt("_mse").alias("rmse"),
                      F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2_sse"),
                      F.when((F.col("_vy") > 0) & (F.col("_vp") > 0), F.pow(F.col("_r"), 2)).alias("r2_cor"))
