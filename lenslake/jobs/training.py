"""Train, save and evaluate an image classifier."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from lenslake.functions.vectors import DIMENSION
from lenslake.operators.classification import LinearClassifier, assign_split
from lenslake.runtime.filesystem import publish_json
from lenslake.sources.parquet import write_parquet

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A trained classifier, its saved predictions for all rows, and its held-out accuracy, if available."""

    classifier: LinearClassifier
    predictions: DataFrame
    held_out_accuracy: float | None


def train_classifier(
    df: DataFrame, path: str, dimension: int = DIMENSION
) -> TrainingResult:
    """Train on a 75% split of the rows that have a `label`, and predict a label for every row.

    Writes `model`, `predictions` and `evaluation.json` under `path`, which must not already be in use.
    """
    spark = df.sparkSession
    df = df.withColumn("subset", assign_split())
    classifier = LinearClassifier.train(df.filter(col("subset") == "train"), dimension)
    classifier.save(spark, f"{path}/model")
    predictions = write_parquet(
        classifier.predict(df).drop("vector"), f"{path}/predictions"
    )
    is_correct = (col("predicted_label") == col("label")).cast("int")
    held_out = predictions.filter(col("subset") == "held_out")
    evaluation = held_out.agg(
        count("*").alias("held_out"), avg(is_correct).alias("accuracy")
    ).first()
    publish_json(spark, f"{path}/evaluation.json", evaluation.asDict())
    logger.info(
        "accuracy on %d held-out pictures: %s", evaluation.held_out, evaluation.accuracy
    )
    return TrainingResult(classifier, predictions, evaluation.accuracy)
