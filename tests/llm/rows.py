"""Small document tables for the tests of text operators."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, schema: str = SCHEMA) -> DataFrame:
    """Documents 0, 1, ... with these texts; other columns are null. Columns with names that
    operators use themselves are added, as a user's table may have them."""
    return (spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], schema)
            .selectExpr("*", "'own' as kept", "1 as score", "'x' as ids", "0 as n"))
