"""Out-of-fold predictions, with folds grouped by publisher.

A publisher's feeds are largely duplicates, so a row-level split would leak test data into training.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from routebook.operators.skew import lookup
from routebook.schemas import FEED_KEY
from routebook.workspace import materialize, scratch, run_concurrently

NUM_FOLDS = 5


def with_folds(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add a ``fold`` column based on the publisher, dropping rows whose feed is not in ``feeds``."""
    return lookup(
        df,
        feeds.selectExpr("feed_id", f"int(pmod(publisher_id, {NUM_FOLDS})) fold"),
        FEED_KEY,
    )


def cross_predict(
    df: DataFrame,
    fit_fn: Callable[[DataFrame], Transformer],
    output_col: str = "prediction",
) -> DataFrame:
    """Add ``output_col`` to every row, using a model that ``fit_fn`` trains on the other folds.

    Rows with a null ``label`` are scored but excluded from training. A fold gets null predictions
    if the other folds have no labelled rows. The models are fitted concurrently.
    """
    spark = df.sparkSession
    with scratch(spark) as scratch_dir:
        df = scratch_dir.save(df)
        label_counts = dict(df.groupBy("fold").agg(count("label")).collect())

        def predict_fold(fold: int) -> DataFrame:
            held_out = df.filter(f"fold = {fold}")
            if fold not in label_counts or label_counts[fold] == sum(
                label_counts.values()
            ):
                return held_out.withColumn(output_col, lit(None))
            model = fit_fn(df.filter(f"fold != {fold} AND label IS NOT NULL"))
            return model.transform(held_out).select(*df.columns, output_col)

        return materialize(
            reduce(
                DataFrame.union, run_concurrently(spark, predict_fold, range(NUM_FOLDS))
            )
        )
