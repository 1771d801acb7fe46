"""Classify routes using only timetable features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from routebook.functions.expressions import aliased_columns
from routebook.models.cross_fitting import cross_predict, with_folds
from routebook.operators.routes import NORMALISED_MODE, dedupe_routes, name_starts_with
from routebook.operators.trips import attach_trip_measures
from routebook.schemas import ROUTE_KEY

# Geometric means prevent a single bad trip from dominating its route's features.
FEATURES = {
    "trip_count": "count(*)",
    "length": "exp(avg(ln(km)))",
    "speed": "exp(avg(ln(km) - ln(run_time)))",
    "stop_spacing": "exp(avg(ln(km) - ln(stop_rows - 1)))",
    "minutes_per_stop": "exp(avg(ln(run_time) - ln(stop_rows - 1)))",
    "stops": "avg(stop_rows)",
    "two_stop_share": "avg(int(stop_rows <= 2))",
    "instant_share": "avg(int(run_time <= 2))",
    "start_spread": "stddev_pop(dep_time)",
}
_RANDOM_FOREST_PARAMS = {
    "numTrees": 15,
    "maxDepth": 6,
    "featureSubsetStrategy": "0.6",
    "seed": 1,
}


def timetable_features(
    feeds: DataFrame, trips: DataFrame, routes: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Add ``fold`` and ``FEATURES`` to the ``routes`` that have trips, filling null features with -1."""
    features = (
        attach_trip_measures(trips, stop_times)
        .groupBy(*ROUTE_KEY)
        .agg(
            *aliased_columns(
                **{
                    name: f"coalesce(double({sql}), -1)"
                    for name, sql in FEATURES.items()
                }
            )
        )
    )
    return with_folds(dedupe_routes(routes).join(features, ROUTE_KEY), feeds)


def transport_type_model(features: DataFrame) -> DataFrame:
    """Return an out-of-fold ``predicted_type`` per ``timetable_features`` route, labelled or not."""
    examples = features.select("*", *aliased_columns(label=NORMALISED_MODE))
    return cross_predict(examples, _fit_mode_classifier, "predicted_type").selectExpr(
        *ROUTE_KEY, "fold", "label", "string(predicted_type) AS predicted_type"
    )


def junk_route_scores(features: DataFrame) -> DataFrame:
    """Return an out-of-fold ``junk_score`` from 0 to 1 measuring similarity to minibus timetables."""
    examples = features.withColumn("label", name_starts_with().cast("double"))
    return cross_predict(examples, _fit_junk_regressor).selectExpr(
        *ROUTE_KEY,
        "fold",
        "label = 1 AS is_minibus",
        "double(prediction) AS junk_score",
    )


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def _fit_mode_classifier(training: DataFrame) -> PipelineModel:
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(training)
    stages = [
        _build_assembler(),
        RandomForestClassifier(labelCol="class", **_RANDOM_FOREST_PARAMS),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))


def _fit_junk_regressor(training: DataFrame) -> PipelineModel:
    return Pipeline(
        stages=[_build_assembler(), RandomForestRegressor(**_RANDOM_FOREST_PARAMS)]
    ).fit(training)
