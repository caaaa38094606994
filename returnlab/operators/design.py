"""Design matrices: numeric predictors as they are, categories as 0/1 dummies, or as level
numbers for trees, which split a category by sets of levels.

The dummy levels are the distinct values present in the fitting lines,
sorted, with the first one as the baseline; a value unseen at fit time gets
zeros in every dummy of its column, so scoring never fails or drops a line.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .model_table import CATEGORICAL


@dataclass
class Design:
    """How to turn a line into a feature array: predictors in order, dummy levels per category."""
    predictors: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        out = []
        for p in self.predictors:
            if p in self.levels:
                out += [f"{p}={lv}" for lv in self.levels[p][1:]]
            else:
                out.append(p)
        return out

    def term_groups(self) -> dict[str, list[int]]:
        """Predictor -> indices of its entries in the feature array."""
        groups, i = {}, 0
        for p in self.predictors:
            k = len(self.levels[p]) - 1 if p in self.levels else 1
            groups[p] = list(range(i, i + k))
            i += k
        return groups

    def entries(self, fill: dict[str, float] | None = None) -> list[Column]:
        fill = fill or {}
        cols = []
        for p in self.predictors:
            if p in self.levels:
                cols += [F.coalesce(F.col(p) == F.lit(lv), F.lit(False)).cast("double")
                         for lv in self.levels[p][1:]]
            else:
                c = F.col(p).cast("double")
                cols.append(F.coalesce(c, F.lit(float(fill[p]))) if p in fill else c)
        return cols

    def array(self, fill: dict[str, float] | None = None) -> Column:
        return F.array(*self.entries(fill))

    def vector(self, fill: dict[str, float] | None = None) -> Column:
        return array_to_vector(self.array(fill))

    def complete(self) -> Column:
        """True when no numeric predictor is null (null categories become zeros only when filled)."""
        cond = F.lit(True)
        for p in self.predictors:
            cond = cond & F.col(p).isNotNull()
        return cond

    def parted(self) -> tuple[list[str], "Design"]:
        """The levels of the first predictor, if that is a category, and the design of the others."""
        first, *others = self.predictors
        if first not in self.levels:
            return [], self
        return self.levels[first], Design(others, {p: v for p, v in self.levels.items() if p != first})

    def as_dict(self) -> dict:
        return {"predictors": self.predictors, "levels": self.levels}

    @staticmethod
    def from_dict(d: dict) -> "Design":
        return Design(list(d["predictors"]), {k: list(v) for k, v in d["levels"].items()})


@dataclass
class NominalDesign(Design):
    """One entry per predictor. A category enters as the number of its level; missing and unknown
    values share a level of their own. The vector column says which entries are categories."""

    @property
    def terms(self) -> list[str]:
        return list(self.predictors)

    def entries(self, fill: dict[str, float] | None = None) -> list[Column]:
        fill, cols = fill or {}, []
        for p in self.predictors:
            if p in self.levels:
                at = F.array_position(F.array(*map(F.lit, self.levels[p])).cast("array<string>"), F.col(p).cast("string"))
                cols.append(F.when(at > 0, at - 1).otherwise(len(self.levels[p])).cast("double"))
            else:
                cols.append(F.coalesce(F.col(p).cast("double"), F.lit(float(fill[p]))) if p in fill else F.col(p).cast("double"))
        return cols

    def vector(self, fill: dict[str, float] | None = None) -> Column:
        kinds: dict[str, list[dict]] = {"numeric": [], "nominal": []}
        for i, p in enumerate(self.predictors):
            if p in self.levels:
                # Numbered names, as a level may be called anything, "other" too.
                kinds["nominal"].append({"idx": i, "name": p, "vals": [str(k) for k in range(len(self.levels[p]) + 1)]})
            else:
                kinds["numeric"].append({"idx": i, "name": p})
        attributes = {"ml_attr": {"attrs": {k: v for k, v in kinds.items() if v}, "num_attrs": len(self.predictors)}}
        return array_to_vector(self.array(fill)).alias("features", metadata=attributes)


def learn_design(lines: DataFrame, predictors: list[str], categorical: set[str] = CATEGORICAL,
                 known: dict[str, list[str]] | None = None) -> Design:
    """The levels of each categorical predictor: those in ``known``, else its sorted distinct values in ``lines``."""
    levels = {p: list(v) for p, v in (known or {}).items() if p in predictors}
    cats = [p for p in predictors if p in categorical and p not in levels]
    if cats:
        long = lines.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cats])).alias("x"))
        rows = long.select("x.*").filter(F.col("v").isNotNull()).distinct().collect()
        for c in cats:
            levels[c] = sorted(r["v"] for r in rows if r["k"] == c)
    return Design(list(predictors), levels)


def with_design(lines: DataFrame, design: Design, fill: dict[str, float] | None = None,
                col: str = "features") -> DataFrame:
    return lines.withColumn(col, design.vector(fill))


def with_level_numbers(lines: DataFrame, design: Design, keep: list[str | Column]) -> DataFrame:
    """``keep``, level and features of each line: the number of its level of the first predictor, and the
    entries of the other predictors. Such rows are as short with thousands of levels as with two."""
    levels, others = design.parted()
    if levels:
        numbers = lines.sparkSession.createDataFrame(list(enumerate(levels)), "_number int, _level string")
        lines = lines.join(F.broadcast(numbers), F.col(design.predictors[0]).cast("string") == F.col("_level"), "left")
    # Unknown values have zeros for every level, as the baseline has.
    level = F.coalesce("_number", F.lit(0)) if levels else F.lit(0)
    return lines.select(*keep, level.alias("level"), others.array().alias("features"))
