"""Model jobs: design matrix, logistic fits and selection, the return model and its batch
scoring, trees, forests, bagging, kernel SVM, neural net, rules, and their comparison.

Every fit uses the chronological split of whole orders: the earlier 70 % of
orders train, the rest test. Fitted models are kept per session and data
folder, so a comparison job reuses the fits of the jobs it compares.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.correlation import pearson_r
from ..operators import backtest as B
from ..operators import evaluate as E
from ..operators import learners as L
from ..operators import retraining as R
from ..operators.clean import delivered
from ..operators.design import Design, NominalDesign, learn_design, with_level_numbers
from ..operators.drift import feature_drift
from ..operators.features import color_levels, with_salutation_and_color_indicators
from ..operators.logistic import LogisticFit, Sums, add_up, fit_logistic, fit_sets, log_loss_deviance
from ..operators.margin import Trial, fit_margins
from ..operators.model_table import CATEGORICAL, FINAL, FOREST8, FULL, NUMERIC17, SCREEN, SVM9, TRIAL
from ..operators.network import fit_neural_net as fit_network
from ..operators.outcomes import OutcomeTable, latest_outcomes
from ..operators.profiles import cold_start_defaults, risk_profiles
from ..operators.return_model import ReturnModel, fit_return_model as fit_model, prepare
from ..operators.rules import learn_rules, rule_table
from ..session import lasting_dir, new_job_dir
from ..sources.ingest import color_lookup, typed_batch
from ..sources.sinks import write_predictions, write_report
from ..sources.tables import OUTCOME_SCHEMA, exists, table_files
from .common import batch_lines, delivered_history, history_features, shared, split_features

LABEL = "return_shipment"
WIDE = ["color", "salutation", "state", "price", "time_to_deliver", "account_age", "customer_age",
        "size_high_risk", "size_low_risk", "size_class", "letter_size", "pants", "child_size", "shoe_dress",
        "holiday_flag", "birthday_flag", "num_items_in_order", "num_item_id", "dif_from_mean_price",
        "num_cust_orders", "num_cust_returns", "cust_risk_flag", "num_item_orders", "num_item_returns",
        "item_risk_flag", "num_manuf_orders", "num_manuf_returns", "manuf_risk_flag"]
CATEGORIES = CATEGORICAL | {"size_class"}

def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared(spark, data_dir, "split_lines", lambda: split_features(spark, data_dir))


# ---------------------------------------------------------------- design matrix and logistic fits

def _design_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Design]:
    """Lines with all final predictors: the colour as a level number, the other entries as an array."""
    def build():
        kept = _split(spark, data_dir).filter(Design(FINAL).complete())
        design = learn_design(kept, FINAL, CATEGORICAL)
        path = new_job_dir(spark, "design_rows")
        with_level_numbers(kept, design, ["order_item_id", "split", F.col(LABEL).cast("int").alias("label")]).write.parquet(path)
        return path, design
    path, design = shared(spark, data_dir, "design_rows", build)
    return spark.read.parquet(path), design


def _wide_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Design]:
    """The design rows with one entry per colour behind the baseline."""
    rows, design = _design_rows(spark, data_dir)
    n = len(design.parted()[0])
    if n > 1:
        colors = F.transform(F.sequence(F.lit(1), F.lit(n - 1)), lambda k: (k == F.col("level")).cast("double"))
        rows = rows.withColumn("features", F.concat(colors, "features"))
    return rows.drop("level"), design


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, design = _wide_rows(spark, data_dir)
    terms = spark.createDataFrame([(design.terms,)], "terms array<string>")
    return rows.select("order_item_id", "label", "features").crossJoin(F.broadcast(terms))


def _logistic(spark: SparkSession, data_dir: str):
    def build():
        rows, design = _design_rows(spark, data_dir)
        others = design.parted()[1].terms
        levels = design.terms[:len(design.terms) - len(others)]
        return fit_logistic(rows.filter(F.col("split") == "train"), others, level="level", levels=levels), design
    return shared(spark, data_dir, "logistic", build)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, design = _logistic(spark, data_dir)
    path = new_job_dir(spark, "logistic_coefficients")
    table = fit.coefficients_frame(spark)
    table.write.mode("overwrite").parquet(f"{path}/model")
    return spark.read.parquet(f"{path}/model")


def information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, _ = _logistic(spark, data_dir)
    rows, _ = _design_rows(spark, data_dir)
    scored = fit.predict(rows, "features", "p")
    out = []
    for split in ("train", "test"):
        r = log_loss_deviance(scored.filter(F.col("split") == split), "p", "label").first()
        n, dev = int(r["n"]), r["deviance"]
        if n == 0:
            continue
        out.append((split, n, fit.k, float(dev), float(dev) + 2 * fit.k, float(dev) + fit.k * math.log(n)))
    return spark.createDataFrame(out, "split string, n long, k int, deviance double, aic double, bic double")


def univariate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test AUC of each of 26 features used alone.

    A category scores a line by its value's training return rate; a number by
    its value times the sign of its training covariance with the label (the
    ranking a one-variable logistic fit would give).
    """
    f = _split(spark, data_dir)
    cats = [c for c in SCREEN if c in CATEGORICAL]
    nums = [c for c in SCREEN if c not in CATEGORICAL]
    cat_long = f.select("split", LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cats])).alias("x")
    ).select("split", LABEL, "x.*").filter(F.col("level").isNotNull())
    rates = (cat_long.filter(F.col("split") == "train").groupBy("feature", "level")
             .agg(F.avg(LABEL).alias("score")))
    cat_scored = cat_long.join(rates, ["feature", "level"]).select("feature", "split", LABEL, "score")
    num_long = f.select("split", LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in nums])).alias("x")
    ).select("split", LABEL, "x.*").filter(F.col("value").isNotNull())
    signs = (num_long.filter(F.col("split") == "train").groupBy("feature")
             .agg(F.signum(F.coalesce(F.covar_samp("value", F.col(LABEL).cast("double")), F.lit(0.0)))
                  .alias("sign")))
    num_scored = num_long.join(F.broadcast(signs), "feature").select(
        "feature", "split", LABEL, (F.col("value") * F.col("sign")).alias("score"))
    return E.auc(cat_scored.unionByName(num_scored), "score", LABEL, ["feature", "split"]).select(
        "feature", "split", "n", "auc")


def customer_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Should customer age replace the high-risk-size flag in the final logistic model? Both fits use the same lines."""
    sets = {"final": FINAL, "final_age": ["customer_age" if p == "size_high_risk" else p for p in FINAL]}
    lines = _split(spark, data_dir).filter(Design([*FINAL, "customer_age"]).complete())
    design, path = learn_design(lines, [*FINAL, "customer_age"], CATEGORICAL), new_job_dir(spark, "customer_age_model")
    with_level_numbers(lines, design, ["split", F.col(LABEL).cast("double").alias("label")]).write.parquet(path)
    rows, others = spark.read.parquet(path), design.parted()[1]
    groups = others.term_groups()
    fits = fit_sets(rows.filter(F.col("split") == "train"), design.terms[:len(design.terms) - len(others.terms)], others.terms,
                    [(True, [i for p in predictors[1:] for i in groups[p]]) for predictors in sets.values()], "level")
    out = []
    for name, fit in zip(sets, fits):
        found = {r["split"]: r for r in E.auc(fit.predict(rows), "p", "label", ["split"]).collect()}
        n, auc = ({s: found[s][c] if s in found else None for s in ("train", "test")} for c in ("n", "auc"))
        out.append((name, n["train"] or 0, n["test"] or 0, fit.k, fit.aic, auc["train"], auc["test"]))
    return spark.createDataFrame(out, "predictor_set string, n_train long, n_test long, n_terms int, aic double, train_auc double, test_auc double")


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, step by step, the term whose removal lowers AIC most; stop when none does.

    The row set is fixed (training lines complete in all 25 features) and
    saved; its cross-products are computed once and every candidate's
    aliasing is read from them. Each candidate starts from the fit before it,
    and all candidates of a step are fitted in the same passes over the lines.
    """
    lines = _split(spark, data_dir).filter(F.col("split") == "train").filter(Design(FULL).complete())
    design, path = learn_design(lines, FULL, CATEGORICAL), new_job_dir(spark, "backward_elimination")
    with_level_numbers(lines, design, [F.col(LABEL).cast("double").alias("label")]).write.parquet(path)
    rows, others = spark.read.parquet(path), design.parted()[1]
    levels, groups = design.terms[:len(design.terms) - len(others.terms)], others.term_groups()
    products = add_up(rows, len(others.terms), len(levels) + 1, "level")[0]

    def fit(sets: list[list[str]], near: Sums | None = None) -> list[LogisticFit]:
        terms = [(FULL[0] in active, [i for t in active if t != FULL[0] for i in groups[t]]) for active in sets]
        return fit_sets(rows, levels, others.terms, terms, "level", max_iter=30, products=products, near=near)

    active = list(FULL)
    current = fit([active])[0]
    trace = [(0, None, current.aic, len(active))]
    while len(active) > 1:
        smaller = [[t for t in active if t != drop] for drop in active]
        fits = fit(smaller, current.sums)
        best = min(range(len(active)), key=lambda i: fits[i].aic)
        if not fits[best].aic < current.aic:
            break
        current, dropped, active = fits[best], active[best], smaller[best]
        trace.append((len(trace), dropped, current.aic, len(active)))
    return spark.createDataFrame(trace, "step int, dropped string, aic double, n_terms int")


def _z_scores(lines: DataFrame) -> dict[str, Column]:
    stats = lines.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in NUMERIC17],
                      *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in NUMERIC17]).first()
    z = {}
    for c in NUMERIC17:
        m, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        z[f"z_{c}"] = (F.col(c).cast("double") - F.lit(m)) / F.lit(sd) if sd else F.lit(None).cast("double")
    return z


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _split(spark, data_dir)
    return f.select("order_item_id", *[e.alias(k) for k, e in _z_scores(f).items()])


def standardized_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictors are worked out once and saved, as every pass of the fit reads them."""
    f, path = _split(spark, data_dir), new_job_dir(spark, "standardized_logistic")
    z = _z_scores(f)
    lines, ind_cols = with_salutation_and_color_indicators(f.where("order_item_id is not null").withColumns(z), color_lookup(spark, data_dir))
    terms = [*z, *(c for c in ind_cols if c.startswith("color_")), *(c for c in ind_cols if c.startswith("sal_"))]
    (lines.dropna(subset=list(z)).select(F.col(LABEL).cast("double").alias("label"), F.array(*[F.col(c).cast("double") for c in terms]).alias("features"))
     .write.parquet(path))
    return fit_logistic(spark.read.parquet(path), terms).coefficients_frame(spark)


# ---------------------------------------------------------------- the return model

def _families(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """The colour levels of models whose width must not grow with misspelt and new colours."""
    return {"color": color_levels(color_lookup(spark, data_dir))}


def _return_model(spark: SparkSession, data_dir: str) -> tuple[ReturnModel, DataFrame, DataFrame]:
    def build():
        lines = delivered_history(spark, data_dir)
        # Orders are numbered by day, then customer, so the last training order parts the lines without a join.
        day, customer = F.col("order_date"), F.col("customer_id")
        last = _split(spark, data_dir).where("split = 'train'").agg(F.max(F.struct(day, customer)).alias("last")).first()["last"]
        early = (day < last[0]) | ((day == last[0]) & (customer <= last[1])) if last else F.lit(False)
        train, test = lines.where(early), lines.where(~early)
        return fit_model(train, levels=_families(spark, data_dir)), train, test
    return shared(spark, data_dir, "return_model", build)


def fit_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on earlier orders, save, reload, and score the later orders with the reloaded model."""
    model, _, test = _return_model(spark, data_dir)
    path = new_job_dir(spark, "fit_return_model")
    model.save(path)
    reloaded = ReturnModel.load(spark, path)
    a = model.score(test).agg(F.sum("probability")).first()[0]
    b = reloaded.score(test).agg(F.sum("probability")).first()[0]
    if a is not None and b is not None and abs(a - b) > 1e-6 * max(1.0, abs(a)):
        raise AssertionError("reloaded return model scores differ")
    return reloaded.score(test)


def _full_model_path(spark: SparkSession, data_dir: str) -> str:
    """Fit the return model on every delivered history line and save it; returns the folder."""
    def build():
        model = fit_model(delivered_history(spark, data_dir), levels=_families(spark, data_dir))
        path = new_job_dir(spark, "return_model")
        model.save(path)
        return path
    return shared(spark, data_dir, "full_model_path", build)


def score_order_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load a saved model, score every batch line (0 when undelivered), write the prediction file.
    Without ``model_path``, such as ``chosen_model``'s, the model is the one fitted on the whole history."""
    model = ReturnModel.load(spark, model_path or _full_model_path(spark, data_dir))
    lines = batch_lines(spark, data_dir)
    scored = model.score(lines, own_item_means=True)
    out = new_job_dir(spark, "score_order_batch")
    write_predictions(scored, f"{out}/predictions")
    written = spark.read.option("header", True).option("sep", ";").csv(f"{out}/predictions")
    n_written = written.count()
    n_ids = typed_batch(spark, data_dir).select("order_item_id").distinct().count()
    if n_written != n_ids:
        raise AssertionError(f"prediction file has {n_written} rows for {n_ids} batch lines")
    return written.select(F.col("order_item_id").cast("long"), F.col("probability").cast("double"))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the return model have held up? Each month is scored by a model learned from the months before it."""
    lines = delivered_history(spark, data_dir)
    path = new_job_dir(spark, "rolling_backtest")
    lines.write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    per_month = {r["month"]: r["n"] for r in lines.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.count("*").alias("n")).collect()}
    months = sorted(per_month)
    schema = "month date, n_train long, n_test long, return_rate double, mean_probability double, auc double, rmse double"
    if len(months) < 2:
        return spark.createDataFrame([], schema)
    design = learn_design(lines, FINAL, CATEGORICAL, _families(spark, data_dir))
    rows = B.monthly_rows(lines, months, design)
    scored = B.score_months(rows, B.fit_months(rows, months[1:], len(design.terms))).cache()
    measures = scored.groupBy("month").agg(F.avg("label").alias("return_rate"), F.avg("probability").alias("mean_probability"),
                                           F.sqrt(F.avg(F.pow(F.col("probability") - F.col("label"), 2))).alias("rmse"))
    trained = spark.createDataFrame([(m, sum(per_month[e] for e in months if e < m)) for m in months[1:]], "month date, n_train long")
    return (E.auc(scored, "probability", "label", ["month"]).withColumnRenamed("n", "n_test")
            .join(measures, "month").join(F.broadcast(trained), "month").select(*(c.split()[0] for c in schema.split(", "))))


# ---------------------------------------------------------------- outcomes of scored lines

def _outcomes(spark: SparkSession, data_dir: str) -> OutcomeTable:
    """The data folder's outcome table with all of its reports. Files loaded by earlier runs are not
    read again; if one of them was changed or removed, the table is built anew."""
    folder = lasting_dir(spark, f"outcomes/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")
    files = table_files(spark, data_dir, "batch_outcomes")
    build, loaded = 0, set()
    while exists(spark, f"{folder}/{build}/loaded/1"):
        seen = {tuple(r) for r in spark.read.parquet(f"{folder}/{build}/loaded/*").collect()}
        if seen <= set(files):
            loaded = seen
            break
        build += 1
    table, new = OutcomeTable(spark, f"{folder}/{build}"), [f for f in files if f not in loaded]
    if new or not table.loads:
        reports = spark.read.schema(OUTCOME_SCHEMA).parquet(*(f[0] for f in new)) if new else spark.createDataFrame([], OUTCOME_SCHEMA)
        table.merge(reports, typed_batch(spark, data_dir))
        # Noted last: a run that ends before this loads the same reports again, which changes nothing.
        spark.createDataFrame(new, "file string, size long, time long").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{build}/loaded/{table.loads}")
    return table


def merge_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge outcome reports that are new since the last run into a lasting table, and return each line's
    outcome. Reports for unknown lines are kept aside; their number is written as a report."""
    table = _outcomes(spark, data_dir)
    write_report({"unknown_lines": table.unknown().agg(F.count("*").alias("n_reports"))}, new_job_dir(spark, "merge_batch_outcomes"))
    return latest_outcomes(table.reports())


def evaluate_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = score_order_batch(spark, data_dir)
    outcomes = merge_batch_outcomes(spark, data_dir)
    lines = typed_batch(spark, data_dir).select("order_item_id", "delivery_date")
    j = scores.join(outcomes, "order_item_id").join(lines, "order_item_id")
    both = j.withColumn("segment", F.lit("all")).unionByName(
        j.filter(F.col("delivery_date").isNotNull()).withColumn("segment", F.lit("delivered")))
    a = E.auc(both, "probability", LABEL, ["segment"])
    m = both.groupBy("segment").agg(
        F.sum(LABEL).cast("long").alias("n_returned"),
        F.sqrt(F.avg(F.pow(F.col("probability") - F.col(LABEL), 2))).alias("rmse"),
        F.avg(((F.col("probability") > 0.5) == (F.col(LABEL) == 1)).cast("double")).alias("accuracy"))
    return a.join(m, "segment").select(F.col("segment"), F.col("n").alias("n_lines"), "n_returned", "auc",
                                       "rmse", "accuracy")


def _chosen_models(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """(folder of the models that retraining chose, their number)"""
    folder, n = lasting_dir(spark, f"chosen_models/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"), 0
    while exists(spark, f"{folder}/{n + 1}/complete/_SUCCESS"):
        n += 1
    return folder, n


def chosen_model(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the model that the latest retraining chose, to score the next batch with."""
    folder, n = _chosen_models(spark, data_dir)
    return f"{folder}/{n}" if n else None


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is it worth learning from the scored lines whose outcome is known by now?

    The earlier orders among them extend the training history, the newest ones judge a model that is
    fitted on it against the current one. The extended history is written, and the better model is
    saved with its profiles for the next scoring.
    """
    path, history = new_job_dir(spark, "retrain_with_outcomes"), delivered_history(spark, data_dir)
    batch = batch_lines(spark, data_dir)
    R.known_lines(delivered(batch), merge_batch_outcomes(spark, data_dir)).write.parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known")
    R.extended_history(history, known.where("split = 'train'")).write.parquet(f"{path}/history")
    extended = spark.read.parquet(f"{path}/history")
    models = {"current": ReturnModel.load(spark, _full_model_path(spark, data_dir)),
              "retrained": fit_model(extended, levels=_families(spark, data_dir))}
    found = R.judge({name: m.score(batch, own_item_means=True) for name, m in models.items()}, known.where("split = 'test'"))
    better = (found["retrained"]["auc"] or 0.0) > (found["current"]["auc"] or 0.0)
    chosen = "retrained" if better else "current"
    folder, n = _chosen_models(spark, data_dir)
    models[chosen].save(f"{folder}/{n + 1}")
    # Noted last, so that a model whose saving was cut short is never used.
    spark.createDataFrame([(chosen,)], "model string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{n + 1}/complete")
    lines = {r["source"]: r["n"] for r in extended.groupBy("source").agg(F.count("*").alias("n")).collect()}
    n_train = {"current": lines.get("history", 0), "retrained": sum(lines.values())}
    rows = [(name, n_train[name], f["n"], f["auc"], f["rmse"], int(name == chosen)) for name, f in found.items()]
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, auc double, rmse double, chosen int")


def batch_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the lines to score look like the history that the model learned from? One distance per
    numeric predictor and one per colour and salutation, to be read before the scores are trusted."""
    history, batch = delivered_history(spark, data_dir), delivered(batch_lines(spark, data_dir))
    profiles, path = risk_profiles(history).persist(), new_job_dir(spark, "batch_feature_drift")
    prepare(batch, profiles, cold_start_defaults(history, profiles), None).select(*FINAL).write.parquet(path)
    profiles.unpersist()
    return feature_drift(history_features(spark, data_dir), spark.read.parquet(path), NUMERIC17, [p for p in FINAL if p in CATEGORICAL])


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Do probabilities mean what they say? Predicted against observed return shares, bin by bin, for the
    return model's training and test lines and for delivered batch lines whose outcome is known."""
    model, train, test = _return_model(spark, data_dir)
    parts = [model.score(lines).join(lines.select("order_item_id", LABEL), "order_item_id").withColumn("split", F.lit(name))
             for name, lines in (("train", train), ("test", test))]
    delivered_ids = typed_batch(spark, data_dir).where("delivery_date is not null").select("order_item_id")
    parts.append(score_order_batch(spark, data_dir).join(delivered_ids, "order_item_id")
                 .join(merge_batch_outcomes(spark, data_dir).select("order_item_id", LABEL), "order_item_id").withColumn("split", F.lit("batch")))
    # A bin's lower limit belongs to it: p * bins may be rounded up to it, so p is compared with the limit itself.
    at = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1))
    at = F.when(F.col("probability") < at / bins, at - 1).when((at + 1 < bins) & (F.col("probability") >= (at + 1) / bins), at + 1).otherwise(at)
    found = reduce(DataFrame.unionByName, (p.select("split", "probability", LABEL) for p in parts)).groupBy("split", (at + 1).cast("int").alias("bin")).agg(
        F.count("*").alias("n_lines"), F.sum(LABEL).alias("n_returned"), F.avg("probability").alias("mean_probability"), F.avg(LABEL).alias("return_share"))
    every = spark.createDataFrame([(s, b) for s in ("train", "test", "batch") for b in range(1, bins + 1)], "split string, bin int")
    return every.join(found, ["split", "bin"], "left").fillna(0, ["n_lines", "n_returned"])


# ---------------------------------------------------------------- trees, forests, bagging

def _fit_set(spark: SparkSession, data_dir: str, predictors: list[str], name: str):
    """(design, fill, labelled train rows, labelled test rows) for a predictor set."""
    def build():
        f = _split(spark, data_dir)
        train = f.filter(F.col("split") == "train")
        found = learn_design(train, predictors, CATEGORIES, _families(spark, data_dir))
        design = NominalDesign(found.predictors, found.levels)
        fill = L.numeric_fill(train, design)
        keep = ["order_item_id", "split", "customer_id", "order_date"]
        tr = L.labelled(train, design, fill, LABEL, keep).cache()
        te = L.labelled(f.filter(F.col("split") == "test"), design, fill, LABEL, keep).cache()
        return design, fill, tr, te
    return shared(spark, data_dir, f"set_{name}", build)


def _tree(spark, data_dir, name, predictors):
    def build():
        design, _, tr, te = _fit_set(spark, data_dir, predictors, name)
        return L.fit_tree(tr), design
    return shared(spark, data_dir, f"tree_{name}", build)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_job_dir(spark, "fit_decision_tree")
    parts = []
    for name, preds in (("final", FINAL), ("trial", TRIAL)):
        model, design = _tree(spark, data_dir, name, preds)
        model.write().overwrite().save(f"{out}/{name}/model")
        spark.createDataFrame([(L.readable_tree(model, design),)], "rules string").coalesce(1) \
            .write.mode("overwrite").text(f"{out}/{name}/rules")
        te = _fit_set(spark, data_dir, preds, name)[3]
        p = model.transform(te).select(F.lit(name).alias("predictor_set"), "order_item_id",
                                        L.prob_of_return().alias("probability"))
        parts.append(p.withColumn("predicted", E.predicted_class("probability", 0.5)))
    return parts[0].unionByName(parts[1])


def cross_validate_tree(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    design, fill, tr, te = _fit_set(spark, data_dir, FINAL, "final")
    alln = tr.unionByName(te).withColumn("fold", L.order_folds(tr, folds, seed)).cache()
    trees = L.side_by_side([lambda k=k: L.fit_tree(alln.filter(F.col("fold") != k)) for k in range(folds)])
    held = [model.transform(alln.filter(F.col("fold") == k)).select("label", L.prob_of_return().alias("p_return"))
            for k, model in enumerate(trees)]
    pooled = reduce(DataFrame.unionByName, held).cache()
    rows = []
    for cls, is_ret in (("Keep", False), ("Return", True)):
        pred_pos = (F.col("p_return") > 0.5) if is_ret else ~(F.col("p_return") > 0.5)
        act_pos = (F.col("label") == 1) if is_ret else (F.col("label") == 0)
        c = pooled.agg(F.count_if(pred_pos & act_pos).alias("tp"), F.count_if(pred_pos & ~act_pos).alias("fp"),
                       F.count_if(~pred_pos & act_pos).alias("fn")).first()
        score = F.col("p_return") if is_ret else 1 - F.col("p_return")
        lab = act_pos.cast("int")
        a = E.auc(pooled.select(score.alias("s"), lab.alias("y")), "s", "y", []).first()["auc"]
        tp, fp, fn = c["tp"], c["fp"], c["fn"]
        prec = tp / (tp + fp) if tp + fp else None
        rec = tp / (tp + fn) if tp + fn else None
        fm = 2 * prec * rec / (prec + rec) if prec and rec else None
        rows.append((cls, tp, fp, fn, prec, rec, fm, a))
    alln.unpersist()
    pooled.unpersist()
    return spark.createDataFrame(rows, "class_name string, tp long, fp long, fn long, precision double, "
                                       "recall double, f_measure double, auc double")


def _rules(spark, data_dir):
    def build():
        f = _split(spark, data_dir)
        train = f.filter(F.col("split") == "train")
        design = learn_design(train, FINAL, CATEGORICAL)
        return learn_rules(train, design), train
    return shared(spark, data_dir, "rules", build)


def fit_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, train = _rules(spark, data_dir)
    return rule_table(rules, train)


def _forest(spark, data_dir, name):
    preds, mtry = {"final": (FINAL, 5), "forest8": (FOREST8, 3)}[name]

    def build():
        _, _, tr, _ = _fit_set(spark, data_dir, preds, name)
        return L.fit_forest(tr, trees=1000, mtry=mtry)
    return shared(spark, data_dir, f"forest_{name}", build)


def fit_regression_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.regression import RandomForestRegressionModel
    out = new_job_dir(spark, "fit_regression_forest")
    parts = []
    for name, preds in (("final", FINAL), ("forest8", FOREST8)):
        model = _forest(spark, data_dir, name)
        model.write().overwrite().save(f"{out}/{name}")
        reloaded = RandomForestRegressionModel.load(f"{out}/{name}")
        te = _fit_set(spark, data_dir, preds, name)[3]
        parts.append(reloaded.transform(te).select(
            F.lit(name).alias("predictor_set"), "order_item_id",
            F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("prediction")))
    return parts[0].unionByName(parts[1])


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = 21) -> DataFrame:
    """Rise in held-out mean squared error when one predictor's values are shuffled among test lines."""
    model = _forest(spark, data_dir, "final")
    design, fill, _, _ = _fit_set(spark, data_dir, FINAL, "final")
    f = _split(spark, data_dir).filter(F.col("split") == "test").select("order_item_id", LABEL, *FINAL).cache()

    def mse(df: DataFrame) -> float:
        scored = model.transform(df.select(LABEL, design.vector(fill).alias("features")))
        return scored.agg(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).first()[0]

    base = mse(f)
    rows = []
    for i, p in enumerate(FINAL):
        rows.append((p, mse(L.shuffled(f, p, seed + 7 * i)) - base))
    f.unpersist()
    imps = [r[1] for r in rows]
    order = sorted(range(len(rows)), key=lambda i: -imps[i])
    rank = {i: r + 1 for r, i in enumerate(order)}
    thr = abs(min(imps))
    mean = sum(imps) / len(imps)
    srt = sorted(imps)
    k = len(srt)
    median = srt[k // 2] if k % 2 else (srt[k // 2 - 1] + srt[k // 2]) / 2
    out = [(p, v, rank[i], int(v > thr), mean, median) for i, (p, v) in enumerate(rows)]
    return spark.createDataFrame(out, "predictor string, importance double, rank int, significant int, "
                                      "mean_importance double, median_importance double")


def _bagging(spark, data_dir, name):
    preds = {"wide": WIDE, "final": FINAL}[name]

    def build():
        _, _, tr, _ = _fit_set(spark, data_dir, preds, f"bag_{name}")
        return L.fit_bagging(tr)
    return shared(spark, data_dir, f"bagging_{name}", build)


def fit_bagged_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name, preds in (("wide", WIDE), ("final", FINAL)):
        model = _bagging(spark, data_dir, name)
        _, _, tr, te = _fit_set(spark, data_dir, preds, f"bag_{name}")
        parts.append(model.predict(tr, out_of_bag=True).select(
            F.lit(name).alias("predictor_set"), F.lit("train").alias("split"), "order_item_id", "prediction"))
        parts.append(model.predict(te, out_of_bag=False).select(
            F.lit(name).alias("predictor_set"), F.lit("test").alias("split"), "order_item_id", "prediction"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- kernel SVM and neural net

def _svm_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Design]:
    """Lines with all predictors of the kernel classifier: the colour as a level number, the others in x."""
    def build():
        f = _split(spark, data_dir).filter(Design(SVM9).complete())
        design = learn_design(f.filter(F.col("split") == "train"), SVM9, CATEGORICAL)
        keep = ["order_item_id", "split", "customer_id", "order_date", F.col(LABEL).cast("double").alias("label")]
        return with_level_numbers(f, design, keep).withColumnRenamed("features", "x").cache(), design
    return shared(spark, data_dir, "svm_rows", build)


def _svm(spark, data_dir):
    def build():
        rows, design = _svm_rows(spark, data_dir)
        levels, others = design.parted()
        return L.fit_kernel_svm(rows.filter(F.col("split") == "train"), len(others.terms), gamma=0.001, cost=10.0, n_levels=max(len(levels), 1))
    return shared(spark, data_dir, "svm", build)


def fit_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _svm_rows(spark, data_dir)
    model = _svm(spark, data_dir)
    return model.predict(rows.filter(F.col("split") == "test")).select(
        "order_item_id", "predicted", F.col("probability_return").alias("probability"))


def tune_svm(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated error over gamma x cost; folds keep orders whole. All fits share every pass over the lines."""
    rows, design = _svm_rows(spark, data_dir)
    train, (levels, others) = rows.filter(F.col("split") == "train"), design.parted()
    d = len(others.terms)
    scale = L.level_scale(train, "x", d, max(len(levels), 1))
    data = train.select("x", "level", "label", L.order_folds(train, folds, seed).alias("fold")).cache()
    grid = [(gamma, cost) for gamma in (1e-6, 1e-5, 1e-4, 1e-3) for cost in (10.0, 100.0)]
    _, wrong = fit_margins(data, [Trial(gamma, cost, k) for gamma, cost in grid for k in range(folds)], d, scale=scale)
    n = data.count()
    data.unpersist()
    errors = [int(w.sum()) / n if n else None for w in wrong.reshape(len(grid), folds)]
    best = min(range(len(grid)), key=lambda i: (errors[i] or 0, grid[i][1], grid[i][0]))
    return spark.createDataFrame([(*grid[i], e, int(i == best)) for i, e in enumerate(errors)],
                                 "gamma double, cost double, error double, best int")


def _nn(spark, data_dir):
    def build():
        rows, design = _design_rows(spark, data_dir)
        levels, others = design.parted()
        return fit_network(rows.filter(F.col("split") == "train"), len(others.terms), max(len(levels), 1))
    return shared(spark, data_dir, "neural_net", build)


def fit_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _design_rows(spark, data_dir)
    return _nn(spark, data_dir).predict(rows.filter(F.col("split") == "test")).select(
        "order_item_id", F.col("p").alias("probability"))


# ---------------------------------------------------------------- comparison

def _all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, split, order_item_id, score) of the six models on every line each can score."""
    def build():
        parts = []
        model, train, test = _return_model(spark, data_dir)
        for split, lines in (("train", train), ("test", test)):
            parts.append(model.score(lines).select(F.lit("logistic").alias("model"), F.lit(split).alias("split"),
                                                   "order_item_id", F.col("probability").alias("score")))
        tree, _ = _tree(spark, data_dir, "final", FINAL)
        forest = _forest(spark, data_dir, "final")
        bag = _bagging(spark, data_dir, "final")
        _, _, tr, te = _fit_set(spark, data_dir, FINAL, "final")
        _, _, btr, bte = _fit_set(spark, data_dir, FINAL, "bag_final")
        for split, df, bdf in (("train", tr, btr), ("test", te, bte)):
            parts.append(tree.transform(df).select(F.lit("tree").alias("model"), F.lit(split).alias("split"),
                                                   "order_item_id", L.prob_of_return().alias("score")))
            parts.append(forest.transform(df).select(F.lit("forest").alias("model"), F.lit(split).alias("split"),
                                                     "order_item_id", F.col("prediction").alias("score")))
            parts.append(bag.predict(bdf, out_of_bag=False).select(
                F.lit("bagging").alias("model"), F.lit(split).alias("split"), "order_item_id",
                F.col("prediction").alias("score")))
        svm_rows, _ = _svm_rows(spark, data_dir)
        parts.append(_svm(spark, data_dir).predict(svm_rows).select(
            F.lit("svm").alias("model"), "split", "order_item_id", F.col("probability_return").alias("score")))
        rows, _ = _design_rows(spark, data_dir)
        parts.append(_nn(spark, data_dir).predict(rows)
                     .select(F.lit("neural_net").alias("model"), "split", "order_item_id",
                             F.col("p").alias("score")))
        scores = reduce(DataFrame.unionByName, parts)
        path = new_job_dir(spark, "model_scores")
        scores.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return shared(spark, data_dir, "all_scores", build)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _all_scores(spark, data_dir).filter(F.col("split") == "test")
    labels = _split(spark, data_dir).select("order_item_id", LABEL)
    j = scores.join(labels, "order_item_id")
    out = new_job_dir(spark, "model_comparison")
    E.roc_points(j, "score", LABEL, ["model"]).write.mode("overwrite").parquet(f"{out}/roc_points")
    a = E.auc(j, "score", LABEL, ["model"])
    r = j.groupBy("model").agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col(LABEL), 2))).alias("rmse"))
    return a.join(r, "model").select("model", "n", "auc", "rmse")


def prediction_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _all_scores(spark, data_dir)
    labels = _split(spark, data_dir).select("order_item_id", "split", F.col(LABEL).cast("double").alias("label"))
    names = ["logistic", "tree", "forest", "bagging", "svm", "neural_net"]
    wide = scores.groupBy("order_item_id").pivot("model", names).agg(F.first("score"))
    j = labels.join(wide, "order_item_id", "left")
    vars_ = ["label"] + names
    aggs = []
    for a in vars_:
        for b in vars_:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [F.count_if(both).alias(f"{a}__{b}__n"),
                     pearson_r(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"{a}__{b}__r")]
    agg = j.groupBy("split").agg(*aggs)
    return agg.select("split", F.explode(F.array(*[
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"{a}__{b}__n").cast("long").alias("n"),
                 F.col(f"{a}__{b}__r").alias("r")) for a in vars_ for b in vars_])).alias("x")).select("split", "x.*")
