"""Logistic regression models trained with Spark ML and scored as a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.sources.zones import scan_parquet, write_zone


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 0.02,
    ) -> "LogisticModel":
        """Fit to a boolean ``label``. If either class is absent, fall back to predicting the smoothed positive rate."""
        positive_count, negative_count = examples.agg(
            F.count_if(label), F.count_if(~F.col(label))
        ).first()
        if not positive_count or not negative_count:
            return cls(math.log((positive_count + 1) / (negative_count + 1)), {})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        training = vectors.select(
            "features", F.col(label).cast("double").alias("label")
        )
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5).fit(
            training
        )
        # Round off the floating-point noise caused by the nondeterministic order of distributed sums.
        weights = {
            name: round(float(weight), 6)
            for name, weight in zip(features, model.coefficients)
        }
        return cls(round(model.intercept, 6), weights)

    def probability(self) -> Column:
        margin = sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))

    def save(self, spark: SparkSession, path: str) -> None:
        terms = {"intercept": self.intercept, **self.weights}
        write_zone(
            spark.range(1, numPartitions=1).select(
                *(F.lit(v).alias(name) for name, v in terms.items())
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        terms = scan_parquet(spark, path).first().asDict()
        return cls(terms.pop("intercept"), terms)
