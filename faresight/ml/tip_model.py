"""The tip model: a reproducible split, a regression forest, scoring and checks.

Training follows the feature rules of :mod:`faresight.ml.features`:
indexes are fitted on every training trip, then trips missing an input or
the label are dropped and the forest is fitted on what remains. The fitted
stages are saved together as one ``PipelineModel``, so scoring a table, a
stream or a what-if form runs exactly the same transformations.

At scale the forest reads only its assembled vector and the label; that
narrow projection is what gets persisted for the training passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from faresight.ml.features import (
    FEATURES, LABEL, MODEL_INPUTS, feature_columns, fit_feature_stages, model_rows,
)

SPLIT_WEIGHTS = (0.7, 0.3)
SPLIT_SEED = 0
FOREST_SEED = 0
# Resolution of the split's uniform draw (53 bits, as in a double's mantissa).
_UNIT_BITS = 53
# Most copies of one row that a single step writes out.
COPIES_AT_ONCE = 4096


def split_draw(columns: list[str], seed: int = SPLIT_SEED) -> Column:
    """A uniform number in [0, 1) hashed from the values of ``columns`` and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)).cast("double") / float(1 << _UNIT_BITS)


def numbered_copies(rows: DataFrame) -> DataFrame:
    """Every row with ``_copy``, which numbers equal rows from 0 in the same way under any partitioning.

    Equal rows are counted, which combines them before the shuffle, and then
    written out again. A row with very many copies is first divided into
    blocks that go to different tasks.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    few = counted.where(F.col("_copies") <= COPIES_AT_ONCE).select(
        *rows.columns, F.explode(F.expr("sequence(0L, _copies - 1)")).alias("_copy"))
    blocks = counted.where(F.col("_copies") > COPIES_AT_ONCE).select(
        *rows.columns, "_copies", F.explode(F.expr(f"sequence(0L, _copies - 1, {COPIES_AT_ONCE}L)")).alias("_first"))
    many = blocks.repartition("_first", *rows.columns).select(
        *rows.columns,
        F.explode(F.expr(f"sequence(_first, least(_first + {COPIES_AT_ONCE}L, _copies) - 1)")).alias("_copy"))
    return few.union(many)


def with_split(trips: DataFrame, weights: tuple[float, float] = SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    """Every trip with ``split`` 'train' or 'test', by the share ``weights[0]`` of the total.

    The draw is hashed from the trip and its copy number, so the same trips
    and seed give the same split under any partitioning or file layout, and
    repeated trips are spread over both sides like all others.
    """
    share = weights[0] / (weights[0] + weights[1])
    draw = split_draw([*trips.columns, "_copy"], seed)
    return numbered_copies(trips).select(
        *trips.columns, F.when(draw < share, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def split_sizes(trips: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    return with_split(trips, weights, seed).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def train_and_test(trips: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    split = with_split(trips, weights, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def forest(seed: int = FOREST_SEED) -> RandomForestRegressor:
    """The tip forest: 20 trees of depth at most 5, 32 bins, variance impurity."""
    return RandomForestRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        numTrees=20, maxDepth=5, maxBins=32, impurity="variance",
        subsamplingRate=1.0, bootstrap=True, featureSubsetStrategy="auto", seed=seed,
    )


def fit_tip_model(train: DataFrame, seed: int = FOREST_SEED) -> PipelineModel:
    """Fits the feature stages on ``train`` and the forest on its complete rows."""
    stages = fit_feature_stages(train)
    rows = stages.transform(model_rows(train)).select("features", LABEL)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = forest(seed).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*stages.stages, fitted])


def save_model(model: PipelineModel, path: str) -> str:
    """Saves the fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved at ``path``."""
    try:
        return not spark.read.text(f"{path.rstrip('/')}/metadata").isEmpty()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def score(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Model rows of ``trips`` with the prediction; unseen labels and incomplete rows drop out."""
    return model.transform(model_rows(trips)).select(*feature_columns(), F.col(LABEL), F.col("prediction"))


def _error_sums(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    err = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.avg(label).alias("_mean"),
        F.var_pop(label).alias("_variance"),
    )


def _metric_columns() -> list[Column]:
    """rmse, mae and r2 from the error sums; NULL, never an error, when there are no rows."""
    n = F.col("rows")
    sst = F.col("_variance") * n
    return [
        F.sqrt(F.try_divide(F.col("_sse"), n)).alias("rmse"),
        F.try_divide(F.col("_sae"), n).alias("mae"),
        F.when(sst > 0, 1 - F.try_divide(F.col("_sse"), sst)).alias("r2"),
    ]


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """rows, rmse, mae and r2 of predictions in one pass (r2 NULL when the label is constant).

    The squared deviations come from the label's variance, which is exactly 0
    for a constant label, so no second pass over the rows is needed.
    """
    return _error_sums(scored, label, prediction).select("rows", *_metric_columns())


EVALUATION_SCHEMA = "train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, baseline_rmse double"


def evaluation(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: training and test model rows, test rmse, mae and r2, and the mean-tip baseline rmse.

    The training count and mean tip are one aggregate; the test metrics and
    the baseline (always predicting that mean) come from one pass over the
    scored test rows.
    """
    stats = model_rows(train).agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
    mean = float(stats["mean"]) if stats["mean"] is not None else None
    sums = _error_sums(score(model, test), LABEL, "prediction")
    baseline = F.sqrt(F.col("_variance") + F.pow(F.col("_mean") - F.lit(mean).cast("double"), 2))
    return sums.select(
        F.lit(int(stats["n"])).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
        *_metric_columns(), baseline.alias("baseline_rmse"))


@dataclass
class TrainedModel:
    """A fitted tip model with the trips it was trained and tested on."""

    model: PipelineModel
    path: str
    train: DataFrame
    test: DataFrame
    split: DataFrame | None = None

    def release(self) -> None:
        """Drops the persisted split; train and test stay usable and are recomputed on demand."""
        if self.split is not None:
            self.split.unpersist()


def load_trained(trips: DataFrame, model_path: str, seed: int = SPLIT_SEED,
                 columns: Sequence[str] = MODEL_INPUTS) -> TrainedModel:
    """The model saved at ``model_path`` with the trips split as they were for its training."""
    train, test = (part.select(*columns) for part in train_and_test(trips, SPLIT_WEIGHTS, seed))
    return TrainedModel(load_model(model_path), model_path, train, test)


def train_tip_model(trips: DataFrame, model_path: str, seed: int = SPLIT_SEED,
                    forest_seed: int = FOREST_SEED, columns: Sequence[str] = MODEL_INPUTS) -> TrainedModel:
    """Splits the trips, fits the whole model on the training part and saves it.

    The split is drawn from whole trips, then only ``columns`` (at least the
    model's inputs) are kept and persisted, so fitting the indexers, the forest's passes and
    the evaluation read that narrow copy instead of the raw tables.
    """
    split = with_split(trips, SPLIT_WEIGHTS, seed).select(*columns, "split")
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = fit_tip_model(train, forest_seed)
    save_model(model, model_path)
    return TrainedModel(model, model_path, train, test, split)


def feature_importance(model: PipelineModel) -> DataFrame:
    """The forest's importance of each of the seven features (they sum to 1), largest first."""
    forest_model = model.stages[-1]
    spark = SparkSession.getActiveSession()
    rows = [(name, float(v)) for name, v in zip(FEATURES, forest_model.featureImportances.toArray())]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.col("importance").desc())


_NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, is_leaf boolean, feature int, "
    "threshold double, categories array<double>, prediction double"
)


def _tree_table(nodes: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one tree with their depth, found by walking down from the root."""
    children = {}
    for nid, left, right in zip(nodes["node_id"], nodes["left"], nodes["right"]):
        if left >= 0:
            children[int(nid)] = (int(left), int(right))
    child_ids = {c for pair in children.values() for c in pair}
    depth = {}
    frontier = [int(n) for n in nodes["node_id"] if int(n) not in child_ids]
    level = 0
    while frontier:
        nxt = []
        for n in frontier:
            depth[n] = level
            nxt.extend(children.get(n, ()))
        frontier, level = nxt, level + 1
    is_leaf = nodes["left"] < 0
    categorical = nodes["num_categories"] >= 0
    return pd.DataFrame({
        "tree_id": nodes["tree_id"].astype("int32"),
        "node_id": nodes["node_id"].astype("int32"),
        "depth": nodes["node_id"].map(lambda n: depth.get(int(n))).astype("int32"),
        "is_leaf": is_leaf,
        "feature": nodes["feature"].where(~is_leaf).astype("Int32"),
        "threshold": [None if (leaf or cat) else float(v[0]) for leaf, cat, v in zip(is_leaf, categorical, nodes["split_values"])],
        "categories": [list(v) if (cat and not leaf) else None for leaf, cat, v in zip(is_leaf, categorical, nodes["split_values"])],
        "prediction": nodes["prediction"].astype("float64"),
    })


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node of each saved tree, with depth, split and mean label.

    Trees are grouped by id; a tree of depth at most 5 has at most 63 nodes,
    so each group is small whatever the data size.
    """
    data = spark.read.parquet(f"{model_path.rstrip('/')}/stages/*_RandomForestRegressor*/data")
    nodes = data.select(
        F.col("treeID").alias("tree_id"),
        F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("nodeData.split.numCategories").alias("num_categories"),
    )
    return nodes.groupBy("tree_id").applyInPandas(_tree_table, _NODE_SCHEMA)


def linear(reg: float = 0.0, elastic_net: float = 0.5) -> LinearRegression:
    """The linear alternative: least squares with an intercept."""
    return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=elastic_net,
                            fitIntercept=True, standardization=True, solver="normal", loss="squaredError")


def fit_tip_linear(rows: DataFrame, reg: float = 0.0, elastic_net: float = 0.5) -> DataFrame:
    """Least-squares fit of the tip on the seven features taken as plain numbers.

    Returns one row per term ('intercept' and each feature). The normal
    equations are accumulated across the cluster; only the 8 x 8 system
    reaches the driver.
    """
    fitted = linear(reg, elastic_net).fit(rows)
    terms = [("intercept", float(fitted.intercept))]
    terms += [(name, float(v)) for name, v in zip(FEATURES, fitted.coefficients.toArray())]
    return rows.sparkSession.createDataFrame(terms, "term string, coefficient double")


def compare_reloaded(model: PipelineModel, reloaded: PipelineModel, trips: DataFrame) -> DataFrame:
    """prediction and reloaded_prediction for every model row of ``trips``.

    Each row passes through the model in memory, keeps only its canonical
    columns and that prediction, then passes through the reloaded model, so
    both predictions sit on the same row without any key.
    """
    first = model.transform(model_rows(trips)).select(*[F.col(c) for c in trips.columns],
                                                      F.col("prediction").alias("_first"))
    second = reloaded.transform(first)
    return second.select(F.col("_first").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))
