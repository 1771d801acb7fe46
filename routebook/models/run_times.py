"""Regression model for trip run times."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.models.cross_fitting import cross_predict, with_folds
from routebook.operators.routes import NORMALISED_MODE, attach_mode
from routebook.operators.trips import attach_trip_measures
from routebook.schemas import ROUTE_KEY

PLAUSIBLE_KMH = (5, 120)


def run_time_model(
    feeds: DataFrame, trips: DataFrame, routes: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return an out-of-fold ``predicted_run_time`` for every trip with a plausible speed.

    Log run time is regressed on log length and log stop count, with transport mode and departure
    hour as categorical features.
    """
    min_kmh, max_kmh = PLAUSIBLE_KMH
    distinct_trips = trips.select(*ROUTE_KEY, "trip_id").dropna().distinct()
    plausible_trips = attach_trip_measures(distinct_trips, stop_times).filter(
        f"run_time > 0 AND 60 * km BETWEEN {min_kmh} * run_time AND {max_kmh} * run_time"
    )
    examples = with_folds(attach_mode(plausible_trips, routes), feeds).select(
        *ROUTE_KEY,
        "trip_id",
        "fold",
        "run_time",
        *aliased_columns(
            label="ln(run_time)",
            log_km="ln(km)",
            log_stops="ln(stop_rows)",
            mode=NORMALISED_MODE,
            hour="string(dep_time DIV 60 % 24)",
        ),
    )
    return cross_predict(examples, _fit_run_time_pipeline).selectExpr(
        *ROUTE_KEY,
        "trip_id",
        "fold",
        "run_time",
        "exp(prediction) AS predicted_run_time",
    )


def _fit_run_time_pipeline(training: DataFrame) -> PipelineModel:
    stages = [
        FeatureHasher(inputCols=["mode", "hour"], outputCol="factors", numFeatures=256),
        VectorAssembler(
            inputCols=["log_km", "log_stops", "factors"], outputCol="features"
        ),
        GeneralizedLinearRegression(regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(training)
