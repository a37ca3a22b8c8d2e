"""Train and persist direct models once, then reuse them for daily forecasts, optionally in separate runs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideloom.functions.numbers import clip_lower
from tideloom.models.trees import Ensemble, TreeSettings
from tideloom.operators.boosted import forecast_direct
from tideloom.operators.features import FeatureSet, add_features, is_complete
from tideloom.operators.series import repartition_by_series
from tideloom.plans import retail
from tideloom.spec import SeriesSpec
from tideloom.workspace import Workspace, create_scratch_dir

# Sidecar file that lists the models' feature names in order.
_FEATURES_FILE = "_FEATURES"


def train_models(
    series: DataFrame,
    spec: SeriesSpec,
    features: FeatureSet,
    settings: TreeSettings,
    store_dir: str,
) -> None:
    """Train one model per series and horizon step ``h``, and overwrite ``<store_dir>/models``.

    Each model is saved with its training cutoff, ``trained_to``. Series with too little history are skipped.
    """
    workspace = Workspace.claim(series.sparkSession, store_dir)
    fitted = forecast_direct(series, spec, features, settings, keep_models=True).filter(
        F.col("model").isNotNull()
    )
    trained_to = spec.period.shift(F.col(spec.time), -F.col("h")).alias("trained_to")
    workspace.stage(
        "models", fitted.select(*spec.keys, "h", trained_to, "status", "model")
    )
    workspace.write_note(_FEATURES_FILE, ",".join(features.names))
    workspace.finish()


def _deserialize_ensemble(model: pa.StructScalar) -> Ensemble:
    """Load a stored model directly from Arrow arrays, without converting its thousands of nodes to Python objects."""
    arrays = {
        name: model[name].values.to_numpy(zero_copy_only=False)
        for name in model
        if name != "base"
    }
    return Ensemble.from_row(arrays | {"base": model["base"].as_py()})


def _predict_series(origins: pa.Table, models: pa.Table) -> pa.Table:
    ensembles = [_deserialize_ensemble(model) for model in models["model"]]
    yhat = [
        ensemble.predict(vector)
        for vector in np.array(origins["vector"].to_pylist())
        for ensemble in ensembles
    ]
    origin_idx, model_idx = np.divmod(np.arange(len(yhat)), len(ensembles))
    rows = origins.drop_columns("vector").take(origin_idx)
    return rows.append_column("h", models["h"].take(model_idx)).append_column(
        "yhat", pa.array(yhat, pa.float64())
    )


def forecast_from_models(
    series: DataFrame,
    spec: SeriesSpec,
    features: FeatureSet,
    store_dir: str,
    output_dir: str,
) -> DataFrame:
    """Forecast every horizon step from each ``origin`` at or after a series' ``trained_to``, without refitting.

    Forecasts are clipped at 0. Overwrites ``<output_dir>/forecasts``, where ``y`` is null past the end of the series,
    and ``<output_dir>/unmodelled``, which lists series with no stored model. Raises ``ValueError`` if training did
    not finish or used different features.
    """
    spark, keys = series.sparkSession, list(spec.keys)
    model_store = Workspace(spark, store_dir)
    if not model_store.is_finished() or model_store.read_note(
        _FEATURES_FILE
    ) != ",".join(features.names):
        raise ValueError(
            f"{store_dir} holds no finished set of models for these features"
        )
    path = (model_store / "models").path
    models = spark.read.parquet(path)
    cutoffs = spark.read.parquet(path).select(*keys, "trained_to").distinct()

    feature_vector = F.array(*features.names).cast("array<double>").alias("vector")
    complete_rows = (
        add_features(series, spec, features)
        .filter(is_complete(features))
        .join(cutoffs, keys)
    )
    origins = complete_rows.select(
        *keys, F.col(spec.time).alias("origin"), "trained_to", feature_vector
    )
    cogrouped = (
        repartition_by_series(origins.filter("origin >= trained_to"), spec)
        .groupBy(keys)
        .cogroup(models.groupBy(keys))
    )
    schema = StructType(
        [*origins.drop("vector").schema, *StructType.fromDDL("h int, yhat double")]
    )
    predictions = cogrouped.applyInArrow(_predict_series, schema)

    timestamped = predictions.withColumn(
        spec.time, spec.period.shift(F.col("origin"), F.col("h"))
    )
    forecasts = timestamped.join(
        series.select(*spec.row_key, "y"), spec.row_key, "left"
    ).select(
        *keys,
        "origin",
        "h",
        "trained_to",
        spec.time,
        "y",
        clip_lower(F.col("yhat")).alias("yhat"),
    )
    unmodelled = series.select(keys).distinct().join(cutoffs, keys, "left_anti")
    return Workspace.claim(spark, output_dir).stage_together(
        forecasts=forecasts, unmodelled=unmodelled
    )["forecasts"]


def product_stored_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each product's direct models, then forecast 14 days ahead from its last training day and each later day."""
    series = Workspace.scratch(spark, "products").stage(
        "series", retail.product_daily_series(spark, data_dir)
    )
    store_dir = create_scratch_dir(spark, "models")
    output_dir = create_scratch_dir(spark, "forecasts")
    train_models(series, retail.PRODUCT_SPEC, retail.FEATURES, retail.TREES, store_dir)
    forecasts = forecast_from_models(
        series, retail.PRODUCT_SPEC, retail.FEATURES, store_dir, output_dir
    )
    return forecasts.withColumnRenamed("origin", "origin_date")
