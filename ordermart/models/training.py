"""Fitting, saving and applying MLlib pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.sources.database import Database
from ordermart.sources.scratch import materialize

# Predictions are rounded to this precision because further digits depend on task completion order.
DECIMAL_PLACES = 6


def fit(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline to predict ``label``, falling back to a constant model if all labels are equal."""
    train_df = materialize(train_df)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double({min_label or 0}) AS prediction FROM __THIS__"
                )
            ]
        )
    return Pipeline(stages=list(stages)).fit(train_df)


def save_and_reload_model(
    model: PipelineModel, database: Database, name: str
) -> PipelineModel:
    """Save a model, overwriting any previous version, and return the reloaded copy."""
    model.write().overwrite().save(database.path(name))
    return PipelineModel.load(database.path(name))


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``. For a classifier, this is the probability of label 1."""
    scored = model.transform(df)
    prediction = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(
        *df.columns, F.round(prediction, DECIMAL_PLACES).alias(output_col)
    )
