"""Join helpers.

Joins of order lines to per-entity tables follow one rule: a side is
broadcast only when its size is bounded by construction (a fixed lookup, one
row per split or per measure) or was counted first. Everything else is a plain equi-join, and
adaptive execution decides at run time from the measured size whether to
broadcast it, and splits a skewed partition (the reseller's or the hot items'
lines) into several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a side whose size is fixed and small (a lookup, a one-row constant)."""
    return big.join(F.broadcast(small), on, how)


def attach(big: DataFrame, profile: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Attach an aggregate (one row per key) back onto its lines."""
    return big.join(profile, keys, how)


def scalars(one_row: DataFrame) -> dict:
    """Fetch a one-row aggregate (overall statistics) as a dict of Python values."""
    r = one_row.first()
    return r.asDict() if r is not None else {c: None for c in one_row.columns}


def attach_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the values of a one-row aggregate to every row as literals."""
    vals = scalars(one_row)
    types = dict(one_row.dtypes)
    return df.withColumns({k: F.lit(v).cast(types[k]) for k, v in vals.items()})


def combine_profiles(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer merge of per-entity tables: every key found in any of them."""
    return reduce(lambda a, b: a.join(b, keys, "full"), frames)


def patch_nulls(df: DataFrame, patch: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Fill only the null cells of ``cols`` from ``patch`` (matched on ``key``)."""
    p = patch.select(key, *[F.col(c).alias(f"_patch_{c}") for c in cols])
    j = df.join(p, key, "left")
    return j.withColumns({c: F.coalesce(F.col(c), F.col(f"_patch_{c}")) for c in cols}).drop(
        *[f"_patch_{c}" for c in cols])


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys such as "all levels")."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def or_all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


#: Rows that ``broadcast_if_small`` broadcasts at most (a few MB for a key and a value).
BROADCAST_ROWS = 200_000

#: The same for joins that would otherwise shuffle every order line with all its columns (up to about 200 MB).
ENTITY_ROWS = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a side for broadcast when it is counted to have few rows; a larger one is left to a shuffled join."""
    return F.broadcast(side) if side.count() <= max_rows else side
