"""Trees that split categories by sets of levels, and shuffles over all rows."""

from pyspark.ml.regression import DecisionTreeRegressor
from returnlab.operators.model_table import FINAL
from returnlab.plans import models


def test_tree_models_have_one_column_per_predictor(spark, small_dir):
    for folder in (small_dir, small_dir.replace("sf0.001", "sf0.01")):
        design, _, train, _ = models._fit_set(spark, folder, FINAL, "final")
        assert DecisionTreeRegressor(maxDepth=1).fit(train).numFeatures == len(FINAL) == 19
        assert len(design.levels["color"]) == spark.read.parquet(f"{folder}/color_map.parquet").where("family <> 'NA'").select("family").distinct().count()
