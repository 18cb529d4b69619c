"""Logistic models: trained on the cluster, saved as coefficients, scored as column expressions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sources.files import Folder

_MODEL_FILE = "model.json"
_RIDGE_PENALTY = 0.01
_PROBABILITY_STEPS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of log-odds over named columns. Nulls are treated as 0."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, predictors: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Fit to a boolean label, falling back to the smoothed base rate if a class is missing.

        The examples are scanned several times, so they should be checkpointed or cached.
        """
        num_positive, num_negative = examples.agg(
            F.count_if(label_col), F.count_if(~F.col(label_col))
        ).first()
        if not num_positive or not num_negative:
            return cls(log((num_positive + 1) / (num_negative + 1)), {})
        train_df = examples.select(
            *map(_double_or_zero, predictors),
            F.col(label_col).cast("double").alias("label"),
        )
        assembler = VectorAssembler(inputCols=list(predictors), outputCol="features")
        model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
            assembler.transform(train_df)
        )
        return cls(
            model.intercept,
            dict(zip(predictors, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the predictor columns."""
        terms = (
            weight * _double_or_zero(name) for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory as JSON."""
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a saved model."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))


def _double_or_zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute binary classification metrics, overall or per group.

    ``positive_share`` is the accuracy of always predicting the positive class. The area under the
    ROC curve (``auc``) uses probabilities truncated to four decimals to bound the rows to sort.
    """
    label = F.col(label_col)
    probability = F.col(probability_col)
    bins = predictions.groupBy(
        *by, F.floor(probability * _PROBABILITY_STEPS).alias("step")
    ).agg(
        F.count_if(label).cast("double").alias("yes"),
        F.count_if(~label).cast("double").alias("no"),
        F.count_if((probability >= 0.5) == label).alias("right"),
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy(*by).orderBy("step")) - F.col("no") / 2
    )
    num_rows = F.sum("yes") + F.sum("no")
    return (
        bins.withColumn("ordered_pairs", F.col("yes") * negatives_below)
        .groupBy(*by)
        .agg(
            num_rows.cast("long").alias("rows"),
            F.try_divide(F.sum("yes"), num_rows).alias("positive_share"),
            F.try_divide(F.sum("right"), num_rows).alias("accuracy"),
            F.try_divide(F.sum("ordered_pairs"), F.sum("yes") * F.sum("no")).alias(
                "auc"
            ),
        )
    )
