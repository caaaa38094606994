"""Entity profiles: return risk per manufacturer, item and customer; prices; size modes.

A profile is a ``groupBy`` over delivered lines (partial aggregation folds the
reseller's and hot items' lines map-side), joined back where lines need it.
Profiles learned on training lines are applied to any later batch; keys the
training lines never saw take learned defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizes import SIZE_CLASSES
from ..session import new_job_dir
from .joins import ENTITY_ROWS, broadcast_if_small, scalars

# An entity needs this many lines before it can be flagged high-risk.
MIN_SUPPORT = 50
# The high-risk cutoff is this quantile of supported entities' return rates.
CUTOFF_QUANTILE = 0.75

ENTITIES = {"manufacturer": "manufacturer_id", "item": "item_id", "customer": "customer_id"}
# Feature names given to the profile of each entity on a line.
PROFILE_FEATURES = {
    "customer": ("num_cust_orders", "num_cust_returns", "cust_risk_flag"),
    "item": ("num_item_orders", "num_item_returns", "item_risk_flag"),
    "manufacturer": ("num_manuf_orders", "num_manuf_returns", "manuf_risk_flag"),
}


def entity_rates(lines: DataFrame) -> DataFrame:
    """(entity, entity_id, n_lines, return_rate) for all three entity kinds."""
    parts = [
        lines.groupBy(F.col(key).alias("entity_id"))
        .agg(F.count("*").alias("n_lines"), F.avg("return_shipment").alias("return_rate"))
        .select(F.lit(ent).alias("entity"), "entity_id", "n_lines", "return_rate")
        for ent, key in ENTITIES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def risk_cutoffs(rates: DataFrame, min_support: int = MIN_SUPPORT, q: float = CUTOFF_QUANTILE) -> DataFrame:
    """Per entity kind: supported entities and the upper-quartile return rate.

    ``percentile`` interpolates at position (m - 1) q; it keeps one count per
    distinct rate, and supported rates are fractions k / n with n >= 50, so
    the state stays small however many entities there are.
    """
    kinds = rates.sparkSession.createDataFrame([(e,) for e in ENTITIES], "entity string")
    sup = (rates.filter(F.col("n_lines") >= min_support).groupBy("entity")
           .agg(F.count("*").alias("n_supported"), F.percentile("return_rate", q).alias("cutoff")))
    return (kinds.join(sup, "entity", "left")
            .select("entity", F.coalesce("n_supported", F.lit(0)).cast("long").alias("n_supported"),
                    "cutoff"))


def risk_profiles(lines: DataFrame, min_support: int = MIN_SUPPORT, q: float = CUTOFF_QUANTILE) -> DataFrame:
    """Line count, return rate and high-risk flag per manufacturer, item and customer.

    The rates are saved, as the cutoffs and every later join read them.
    """
    path = new_job_dir(lines.sparkSession, "entity_rates")
    entity_rates(lines).write.parquet(path)
    rates = lines.sparkSession.read.parquet(path)
    cut = risk_cutoffs(rates, min_support, q)
    # Three rows, one per entity kind.
    return (rates.join(F.broadcast(cut.select("entity", "cutoff")), "entity", "left")
            .withColumn("risk_flag", F.coalesce(
                (F.col("n_lines") >= min_support) & (F.col("return_rate") >= F.col("cutoff")),
                F.lit(False)).cast("int"))
            .select("entity", "entity_id", "n_lines", "return_rate", "risk_flag"))


def entity_profile(profiles: DataFrame, entity: str) -> DataFrame:
    """The rows of one entity kind, named as line features and keyed by the line's column."""
    n, r, f = PROFILE_FEATURES[entity]
    return (profiles.filter(F.col("entity") == entity)
            .select(F.col("entity_id").alias(ENTITIES[entity]),
                    F.col("n_lines").cast("double").alias(n),
                    F.col("return_rate").alias(r), F.col("risk_flag").alias(f)))


def with_profiles(lines: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    """Attach customer, item and manufacturer profiles to each line.

    Manufacturer and item tables are broadcast unless they are large.
    Customers are attached to orders first, of which even the reseller has
    one a day, and with these to the lines, which basket counts have already
    brought together by order.
    """
    out = lines
    for ent in ("manufacturer", "item"):
        out = out.join(broadcast_if_small(entity_profile(profiles, ent), ENTITY_ROWS), ENTITIES[ent], how)
    orders = lines.select("customer_id", "order_date").distinct().join(entity_profile(profiles, "customer"), "customer_id")
    return out.join(orders, ["customer_id", "order_date"], how)


def cold_start_defaults(training: DataFrame, profiles: DataFrame) -> DataFrame:
    """Line-weighted means of the profile features and delivery time over training lines.

    Weighting by lines means each entity's value counts once per line it
    has: one aggregate per entity over its profile rows (n * value), no join
    back to the lines needed.
    """
    agg = [F.avg("time_to_deliver").cast("double").alias("time_to_deliver")]
    one = training.agg(*agg)
    parts = []
    for ent in ("customer", "item", "manufacturer"):
        n, r, _ = PROFILE_FEATURES[ent]
        parts.append(
            profiles.filter(F.col("entity") == ent).agg(
                (F.sum(F.col("n_lines") * F.col("n_lines")) / F.sum("n_lines")).cast("double").alias(n),
                (F.sum(F.col("n_lines") * F.col("return_rate")) / F.sum("n_lines")).cast("double").alias(r)))
    vals = scalars(one)
    for p in parts:
        vals.update(scalars(p))
    cols = ["time_to_deliver", "num_cust_orders", "num_cust_returns", "num_item_orders",
            "num_item_returns", "num_manuf_orders", "num_manuf_returns"]
    return training.sparkSession.createDataFrame(
        [tuple(None if vals[c] is None else float(vals[c]) for c in cols)],
        ", ".join(f"{c} double" for c in cols))


def attach_training_profiles(lines: DataFrame, profiles: DataFrame, defaults: DataFrame) -> DataFrame:
    """Profiles of the training history on new lines; unseen keys take the defaults, flag 0."""
    d = scalars(defaults)
    out = with_profiles(lines, profiles, "left")
    fills = {}
    for ent in ("customer", "item", "manufacturer"):
        n, r, f = PROFILE_FEATURES[ent]
        fills[n] = F.coalesce(F.col(n), F.lit(d[n]).cast("double"))
        fills[r] = F.coalesce(F.col(r), F.lit(d[r]).cast("double"))
        fills[f] = F.coalesce(F.col(f), F.lit(0))
    return out.withColumns(fills)


def item_price_profile(lines: DataFrame) -> DataFrame:
    """Per item: price quantiles at 0, 25, 50, 75, 100 % (interpolated) and the mean.

    The exact percentile keeps one count per distinct price of an item, a
    small state even for the hot items.
    """
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    agg = lines.groupBy("item_id").agg(F.percentile("price", qs).alias("_q"), F.avg("price").alias("price_mean"))
    return agg.select("item_id", *[F.col("_q")[i].alias(f"price_q{int(q * 100)}") for i, q in enumerate(qs)],
                      "price_mean")


def returns_by_item_price(lines: DataFrame) -> DataFrame:
    return lines.groupBy("item_id", "price").agg(
        F.count("*").alias("n_lines"), F.avg("return_shipment").alias("return_rate"))


def duplicate_item_returns(lines: DataFrame) -> DataFrame:
    """Groups of (customer, day, item) by their line count k: how many, and returns per group."""
    groups = lines.groupBy("customer_id", "order_date", "item_id").agg(
        F.count("*").alias("k"), F.sum("return_shipment").alias("returned"))
    return groups.groupBy(F.col("k").alias("num_item_id")).agg(
        F.count("*").alias("n_groups"),
        F.percentile("returned", 0.5).alias("median_returned"),
        F.avg("returned").cast("double").alias("mean_returned"))


MODE_COLUMNS = {"size_mode": None, "sz_letter_mode": "letter", "sz_pant_mode": "pant",
                "sz_child_mode": "child", "sz_shoe_dress_mode": "shoe_dress", "sz_other_mode": "other"}


def customer_size_modes(lines: DataFrame) -> DataFrame:
    """Each customer's most frequent upper-cased size, overall and per size class.

    Ties go to the value first in byte order. Counts per (customer, class,
    size) come first, so the reseller's lines collapse map-side; choosing
    the mode is then a max over a handful of rows per customer and class.
    """
    assert set(SIZE_CLASSES) >= {c for c in MODE_COLUMNS.values() if c}
    sized = lines.select("customer_id", F.upper("size").alias("_s"), "size_class")
    per = sized.groupBy("customer_id", "size_class", "_s").agg(F.count("*").alias("_n"))
    overall = per.groupBy("customer_id", "_s").agg(F.sum("_n").alias("_n")).withColumn("size_class", F.lit("__all__"))
    both = per.unionByName(overall)
    # Highest count first, then the smallest text (binary order); a null size only
    # when the customer has no sized line, which keeps such customers in the table.
    rank = F.struct(F.col("_s").isNull().alias("missing"), (-F.col("_n")).alias("neg"), F.col("_s").alias("s"))
    best = both.groupBy("customer_id", "size_class").agg(F.min_by("_s", rank).alias("mode"))
    wide = best.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("size_class") == (cls or "__all__"), F.col("mode"))).alias(name)
        for name, cls in MODE_COLUMNS.items()
    ])
    return wide


def customer_return_profile(profiles: DataFrame) -> DataFrame:
    return (profiles.filter(F.col("entity") == "customer")
            .select(F.col("entity_id").alias("customer_id"), "n_lines", "return_rate", "risk_flag"))
