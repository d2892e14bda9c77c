"""Next-hour pickup forecasters on MLlib: boosted trees and random forests.

One regressor serves all zones; its five features are, in order, ``pickups,
prev_1h, prev_3h_mean, hour, weekday`` with nulls read as 0 at the model input
only, so feature tables keep their nulls.  A fitted model is a
``PipelineModel`` (vector assembly and regressor) saved together with a small
metadata record: the model kind, its parameters, the feature options and the
grid bounds its zones came from.

The training table is the zone-hour table, bounded by zones x hours however many
trips there are, so it is cached and spread over a few partitions sized by its
row count; tree training then runs as many small Spark jobs.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.features import FEATURE_COLUMNS
from demandcast.session import checkpoint_root

log = logging.getLogger(__name__)

# Input columns the assembler reads: each feature with null read as 0.
_INPUTS = [f"_in_{c}" for c in FEATURE_COLUMNS]
ROWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class ForecasterSpec:
    """What to fit.  Defaults: 200 boosted trees of depth 6, seed 42, squared
    error and a learning rate of 0.3 per tree (MLlib's boosting fits twice the
    residual, so its step size is half that).

    MLlib trees have no L2 penalty on leaf values, which would keep the values
    of small leaves close to zero; ``min_leaf`` (rows per leaf) is the
    regulariser used instead.
    """

    kind: str = "gbt"
    trees: int = 200
    depth: int = 6
    seed: int = 42
    learning_rate: float = 0.3
    label: str = "target"
    basis: str = "rows"
    min_leaf: int = 10

    def estimator(self):
        if self.kind == "gbt":
            return GBTRegressor(featuresCol="features", labelCol=self.label, lossType="squared",
                                maxIter=self.trees, maxDepth=self.depth,
                                stepSize=self.learning_rate / 2, seed=self.seed,
                                minInstancesPerNode=self.min_leaf, checkpointInterval=10)
        if self.kind == "forest":
            return RandomForestRegressor(featuresCol="features", labelCol=self.label,
                                         numTrees=self.trees, maxDepth=self.depth,
                                         featureSubsetStrategy="all", seed=self.seed,
                                         minInstancesPerNode=self.min_leaf, checkpointInterval=10)
        raise ValueError(f"unknown model kind {self.kind!r}")


GBT = ForecasterSpec()
# Fully grown trees are capped at depth 10; every feature is tried at each split.
FOREST = ForecasterSpec(kind="forest", depth=10, min_leaf=1)


def model_inputs(df: DataFrame) -> DataFrame:
    """Add the assembler's input columns: each feature as double, null read as 0."""
    return df.withColumns({i: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                           for i, c in zip(_INPUTS, FEATURE_COLUMNS)})


def _training_frame(rows: DataFrame, label: str) -> DataFrame:
    order = [c for c in ("zone_id", "hour_ts") if c in rows.columns]
    labelled = model_inputs(rows.where(F.col(label).isNotNull())).select(*_INPUTS, label, *order)
    n = labelled.count()
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    # Bootstrap samples depend on partitions and row order, so both follow the keys.
    dealt = labelled.repartition(parts, *order, *_INPUTS, label).sortWithinPartitions(*order, *_INPUTS, label)
    return dealt.select(*_INPUTS, label).persist()


def fit(rows: DataFrame, spec: ForecasterSpec = GBT) -> PipelineModel:
    """Fit ``spec`` on the labelled rows of ``rows``."""
    checkpoint_root(rows.sparkSession)  # tree training checkpoints long lineages here
    train = _training_frame(rows, spec.label)
    try:
        pipeline = Pipeline(stages=[VectorAssembler(inputCols=_INPUTS, outputCol="features"),
                                    spec.estimator()])
        return pipeline.fit(train)
    finally:
        train.unpersist()


def fit_with_fallback(rows: DataFrame, spec: ForecasterSpec = GBT,
                      fallback: ForecasterSpec | None = None) -> tuple[PipelineModel, ForecasterSpec]:
    """Fit ``spec``; only if a ``fallback`` is given and the fit fails, log the
    cause and fit the fallback instead."""
    try:
        return fit(rows, spec), spec
    except Exception as exc:
        if fallback is None:
            raise
        log.warning("fitting %s failed (%s: %s); fitting %s instead",
                    spec.kind, type(exc).__name__, exc, fallback.kind)
        return fit(rows, fallback), fallback


def predict(model: PipelineModel, df: DataFrame, output: str = "predicted") -> DataFrame:
    """Add the model's forecast as ``output``; works on batch and streaming frames."""
    scored = model.transform(model_inputs(df))
    return scored.withColumnRenamed("prediction", f"_{output}").drop("features", *_INPUTS) \
        .withColumnRenamed(f"_{output}", output)


def feature_importance(model: PipelineModel) -> list[tuple[str, float, int]]:
    """(feature, importance, rank): the model's own importances normalised to
    sum to 1, ranked by importance descending, ties by feature name."""
    raw = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(raw)
    values = [(f, (v / total) if total > 0 else 0.0) for f, v in zip(FEATURE_COLUMNS, raw)]
    ordered = sorted(values, key=lambda fv: (-fv[1], fv[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(ordered)]


def importance_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(feature_importance(model),
                                 "feature string, importance double, rank int")


# --- persistence ------------------------------------------------------------------

def save(model: PipelineModel, path: str, spec: ForecasterSpec, *,
         grid_bounds: dict | None = None, overwrite: bool = False) -> None:
    """Save the model under ``path/model`` and its metadata under ``path/meta``.
    What is there is replaced only with ``overwrite``; otherwise an existing
    path is an error."""
    spark = SparkSession.active()
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(f"{path}/model")
    meta = {"spec": asdict(spec), "features": FEATURE_COLUMNS, "null_as": 0.0,
            "grid_bounds": grid_bounds}
    spark.createDataFrame([(json.dumps(meta),)], "meta string") \
        .write.mode("overwrite" if overwrite else "errorifexists").text(f"{path}/meta")


def load(path: str) -> tuple[PipelineModel, dict]:
    """A saved model and its metadata record."""
    spark = SparkSession.active()
    model = PipelineModel.load(f"{path}/model")
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return model, meta


def exists(path: str) -> bool:
    spark = SparkSession.active()
    try:
        spark.read.text(f"{path}/meta").first()
        PipelineModel.load(f"{path}/model")
        return True
    except Exception:
        return False
