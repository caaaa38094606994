"""Walking forward through a history: a model for every month, learned from the months before it.

What a month's model knows of customers, items and manufacturers are sums over earlier months.
The lines are reduced to monthly sums once, and each month's totals follow from those. The
classifiers of all months are then fitted in the same passes over the lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_job_dir
from .design import Design
from .features import with_basket_counts, with_calendar_flags, with_size_features
from .joins import broadcast_if_small
from .partials import CELLS, added_up, as_cells
from .profiles import CUTOFF_QUANTILE, ENTITIES, MIN_SUPPORT, PROFILE_FEATURES

LABEL = "return_shipment"


def _behind_first(months: list[dt.date]) -> Column:
    return F.array(*map(F.lit, months[1:])).cast("array<date>")


def _from(month: Column, months: list[dt.date], own: bool) -> Column:
    """The months behind ``month``, with itself if ``own``."""
    return F.explode(F.filter(_behind_first(months), lambda m: (m >= month) if own else (m > month)))


def _before(monthly: DataFrame, months: list[dt.date], *keys: str) -> DataFrame:
    """Sums of ``monthly`` over all months before each ``fit`` month."""
    sums = [c for c in monthly.columns if c not in (*keys, "month")]
    return (monthly.withColumn("fit", _from(F.col("month"), months, False))
            .groupBy("fit", *keys).agg(*(F.sum(c).alias(c) for c in sums)))


def _profiles(lines: DataFrame, months: list[dt.date], entity: str) -> tuple[DataFrame, DataFrame]:
    """(profile of every entity known before each month, the defaults for unknown ones)."""
    key, (n, rate, flag) = ENTITIES[entity], PROFILE_FEATURES[entity]
    monthly = lines.groupBy(key, "month").agg(F.count("*").cast("double").alias(n), F.sum(LABEL).alias("_returned"), F.sum("price").alias("_price"))
    known = _before(monthly, months, key).withColumn(rate, F.col("_returned") / F.col(n)).withColumn("item_mean_price", F.col("_price") / F.col(n))
    cutoffs = known.where(F.col(n) >= MIN_SUPPORT).groupBy("fit").agg(F.percentile(rate, CUTOFF_QUANTILE).alias("_cutoff"))
    flagged = known.join(F.broadcast(cutoffs), "fit", "left").withColumn(
        flag, F.coalesce((F.col(n) >= MIN_SUPPORT) & (F.col(rate) >= F.col("_cutoff")), F.lit(False)).cast("int"))
    # Means over lines: an entity counts once for each line it has.
    defaults = known.groupBy("fit").agg((F.sum(F.col(n) * F.col(n)) / F.sum(n)).alias(f"_{n}"), (F.sum(F.col(n) * F.col(rate)) / F.sum(n)).alias(f"_{rate}"))
    return flagged.select("fit", key, n, rate, flag, *(["item_mean_price"] if entity == "item" else [])), defaults


def _by_entity(profiles: DataFrame, months: list[dt.date], key: str) -> DataFrame:
    """One row per entity with its profile before each month, in the order of the months behind the first."""
    values = [c for c in profiles.columns if c not in ("fit", key)]
    packed = profiles.groupBy(key).agg(F.collect_list(F.struct("fit", *values)).alias("_found"))
    of = lambda month: F.get(F.filter("_found", lambda p: p["fit"] == month), F.lit(0))
    return packed.select(key, F.transform(_behind_first(months), lambda m: F.struct(*(of(m)[c].alias(c) for c in values))).alias(f"_{key}"))


def monthly_rows(lines: DataFrame, months: list[dt.date], design: Design) -> DataFrame:
    """fit, test, label and features: each delivered line once for its own month, to be scored, and
    once for every later month, to be learned from, as that month's model sees it.

    A line is shuffled and saved once, with the profiles of its entities before each of these months. Its rows for
    the single months are made of that wherever they are read, so they are neither moved nor stored."""
    spark, path = lines.sparkSession, new_job_dir(lines.sparkSession, "monthly_rows")
    lines = with_calendar_flags(with_size_features(with_basket_counts(lines))).withColumn("month", F.trunc("order_date", "month"))
    gaps = ["time_to_deliver", "account_age"]
    constants = _before(lines.groupBy("month").agg(*(f(c).alias(f"_{k}_{c}") for c in gaps for k, f in (("sum", F.sum), ("n", F.count)))), months)
    out = lines.select("month", LABEL, *ENTITIES.values(), *dict.fromkeys(["price", *gaps, *(p for p in design.predictors if p in lines.columns)]))
    # Customers, of whom there are most, come first, while the lines are still short.
    for entity in ("customer", "item", "manufacturer"):
        key = ENTITIES[entity]
        known, defaults = _profiles(lines, months, entity)
        _by_entity(known, months, key).write.parquet(f"{path}/{entity}")
        out = out.join(broadcast_if_small(spark.read.parquet(f"{path}/{entity}")), key, "left")
        constants = constants.join(F.broadcast(defaults), "fit", "left")
    # Position of the first month that the line has a row for.
    out = out.withColumn("_first", F.greatest(F.array_position(_behind_first(months), F.col("month")).cast("int"), F.lit(1)))
    out = out.withColumns({f"_{key}": F.slice(f"_{key}", F.col("_first"), F.lit(len(months))) for key in ENTITIES.values()})
    out.drop(*ENTITIES.values()).write.parquet(f"{path}/lines")
    constants.write.parquet(f"{path}/constants")

    rows = (spark.read.parquet(f"{path}/lines").withColumn("fit", _from(F.col("month"), months, True))
            .join(F.broadcast(spark.read.parquet(f"{path}/constants")), "fit")
            .withColumn("_at", F.array_position(_behind_first(months), F.col("fit")).cast("int") - F.col("_first")))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.try_divide(f"_sum_{c}", f"_n_{c}"), F.lit(0.0)) for c in gaps}
    known = {entity: F.get(f"_{key}", F.col("_at")) for entity, key in ENTITIES.items()}
    for entity, profile in known.items():
        n, rate, flag = PROFILE_FEATURES[entity]
        filled |= {n: F.coalesce(profile[n], f"_{n}"), rate: F.coalesce(profile[rate], f"_{rate}"), flag: F.coalesce(profile[flag], F.lit(0))}
    filled["dif_from_mean_price"] = F.coalesce(F.col("price") - known["item"]["item_mean_price"], F.lit(0.0))
    return rows.withColumns(filled).select("fit", (F.col("month") == F.col("fit")).alias("test"), F.col(LABEL).cast("double").alias("label"),
                                           design.array().alias("features"))


def fit_months(rows: DataFrame, months: list[dt.date], d: int, steps: int = 25, tolerance: float = 1e-8) -> dict[dt.date, np.ndarray]:
    """Logistic weights, the constant first, of every month's model. Each step is one pass for all of them."""
    weights, losses, open_fits = {m: np.zeros(d + 1) for m in months}, {m: np.inf for m in months}, sorted(months)
    for _ in range(steps):
        days, known = np.array(open_fits, "datetime64[D]").astype(int), np.array([weights[m] for m in open_fits])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(known), d + 1, d + 3))
            for batch in batches:
                fit = np.searchsorted(days, batch.column(0).cast(pa.int32()).to_numpy())
                x = np.c_[np.ones(batch.num_rows), batch.column(2).flatten().to_numpy().reshape(-1, d)]
                y = batch.column(1).to_numpy()
                for k in np.unique(fit):
                    own, z = x[fit == k], y[fit == k]
                    eta = np.clip(own @ known[k], -30, 30)
                    p = 1 / (1 + np.exp(-eta))
                    w = np.maximum(p * (1 - p), 1e-10)
                    sums[k, :, :d + 1] += (own * w[:, None]).T @ own
                    sums[k, :, d + 1] += own.T @ (w * eta + z - p)
                    sums[k, 0, d + 2] -= (z * np.log(p) + (1 - z) * np.log(1 - p)).sum()
            yield as_cells(sums)

        train = rows.where(~F.col("test") & F.col("fit").isin(open_fits)).select("fit", "label", "features")
        found = added_up(train.mapInArrow(run, CELLS), len(open_fits), d + 1, d + 3)
        for m, sums in zip(list(open_fits), found):
            loss, scale = sums[0, d + 2], np.sqrt(np.maximum(np.diag(sums[:, :d + 1]), 1e-12))
            if losses[m] - loss <= tolerance * abs(loss):
                open_fits.remove(m)
                continue
            # Columns without values in these months, such as an unseen level, get no weight.
            equations = sums[:, :d + 1] / np.outer(scale, scale) + 1e-8 * np.eye(d + 1)
            weights[m], losses[m] = np.linalg.solve(equations, sums[:, d + 1] / scale) / scale, loss
        if not open_fits:
            break
    return weights


def score_months(rows: DataFrame, weights: dict[dt.date, np.ndarray]) -> DataFrame:
    """month, label and probability of every line in its own month."""
    spark = rows.sparkSession
    models = spark.createDataFrame([(m, float(w[0]), w[1:].tolist()) for m, w in weights.items()], "fit date, constant double, weights array<double>")
    eta = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.col("constant"), lambda s, x: s + x)
    return rows.where("test").join(F.broadcast(models), "fit").select(F.col("fit").alias("month"), "label", (1 / (1 + F.exp(-eta))).alias("probability"))
