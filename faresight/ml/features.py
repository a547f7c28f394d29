"""Model inputs of the tip model: time features, category indexes, feature rows.

The tip model reads seven numbers per trip: pickup hour, pickup weekday,
fare, passengers, distance, and the indexes of the rate and payment
labels. The stages that compute them are ordinary Spark ML stages, so the
same fitted pipeline scores a batch table, a stream or a what-if form.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Feature order of the model's input vector.
FEATURES = (
    "PickupHour", "PickupDayOfWeek", "FareAmount", "PassengerCount", "TripDistance",
    "RateCodeIndex", "PaymentTypeIndex",
)
# Categorical inputs and the index column each one gets.
CATEGORIES = {"RateCode": "RateCodeIndex", "PaymentType": "PaymentTypeIndex"}
LABEL = "TipAmount"
# Canonical columns that must be present (non-NULL, not NaN) for a model row.
REQUIRED_INPUTS = ("PickupDateTime", "FareAmount", "PassengerCount", "TripDistance")
# Every canonical column the model reads.
MODEL_INPUTS = (*REQUIRED_INPUTS, *CATEGORIES, LABEL)

TIME_FEATURES_SQL = (
    "SELECT *, hour(PickupDateTime) AS PickupHour, dayofweek(PickupDateTime) AS PickupDayOfWeek "
    "FROM __THIS__"
)


def with_time_features(trips: DataFrame) -> DataFrame:
    """Adds PickupHour (0-23) and PickupDayOfWeek (Sunday 1) of the wall-clock pickup time."""
    return trips.select(
        "*",
        F.hour("PickupDateTime").alias("PickupHour"),
        F.dayofweek("PickupDateTime").alias("PickupDayOfWeek"),
    )


def time_features_stage() -> SQLTransformer:
    """The time features as a pipeline stage (same expressions as :func:`with_time_features`)."""
    return SQLTransformer(statement=TIME_FEATURES_SQL)


def indexer_stages() -> list[StringIndexer]:
    """The label indexer of both categories, fitted in one pass over the trips.

    Each category gets its own labels: most frequent label 0, ties by label;
    a row with a label unseen in fitting is skipped.
    """
    return [StringIndexer(inputCols=list(CATEGORIES), outputCols=list(CATEGORIES.values()),
                          handleInvalid="skip", stringOrderType="frequencyDesc")]


def assembler_stage() -> VectorAssembler:
    """Assembles the seven features; a row with a NULL or NaN feature is skipped."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip")


def feature_pipeline() -> Pipeline:
    """Time features, both indexers and the assembler, without a model."""
    return Pipeline(stages=[time_features_stage(), *indexer_stages(), assembler_stage()])


def category_index(trips: DataFrame) -> DataFrame:
    """Index of every label of each category, as the label indexers fit it.

    Counting is one aggregate over (feature, value) pairs; ranking then runs
    over that result, whose size is the number of distinct labels.
    """
    pairs = trips.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORIES
    ])).alias("p")).select("p.feature", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("trips"))
    rank = Window.partitionBy("feature").orderBy(F.col("trips").desc(), F.col("value").asc())
    return counts.select("feature", "value", "trips", (F.row_number().over(rank) - 1).cast("double").alias("idx"))


def _present(c: str, data_type_is_double: bool) -> Column:
    present = F.col(c).isNotNull()
    return present & ~F.isnan(c) if data_type_is_double else present


def model_rows(trips: DataFrame, with_label: bool = True) -> DataFrame:
    """Trips whose model inputs (and label, when asked) are all present."""
    types = dict(trips.dtypes)
    needed = list(REQUIRED_INPUTS) + ([LABEL] if with_label else [])
    cond = F.lit(True)
    for c in needed:
        cond = cond & _present(c, types.get(c) in ("double", "float"))
    return trips.where(cond)


def fit_feature_stages(trips: DataFrame) -> PipelineModel:
    """Fits the feature stages; the indexers see every given trip."""
    return feature_pipeline().fit(trips)


def feature_columns() -> list[Column]:
    """The feature columns, with the vector as an array of doubles."""
    return [
        *[F.col(c) for c in FEATURES],
        vector_to_array("features").alias("features"),
    ]


def feature_rows(trips: DataFrame) -> DataFrame:
    """Model rows of the trips: the seven features, their array and the tip label.

    Indexes are fitted on all given trips; rows missing an input or the
    label are then dropped.
    """
    stages = fit_feature_stages(trips)
    return stages.transform(model_rows(trips)).select(*feature_columns(), F.col(LABEL))
