"""Which active customers are likely to stop buying.

A logistic regression learns from past periods how buying habits relate to what
followed. Every customer of every period counts, and the fit only passes sums
of gradients to the driver. Each run also learns without the newest
known period and reports how well that would have been foreseen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.retention import FEATURES, purchase_habits
from ..sources.tables import ErpTables
from .outputs import write_table

DEFAULT_AS_OF = _dt.datetime(2025, 4, 2, tzinfo=_dt.timezone.utc)
QUALITY = "customers long, stopped_share double, mean_risk double, auc double"


def with_risk(learned: DataFrame, rows: DataFrame) -> DataFrame:
    """`rows` with the `risk` that a model of `learned` gives; 0.5 where there is nothing to learn from."""
    if learned.isEmpty():
        return rows.withColumn("risk", F.lit(0.5))
    fit = LogisticRegression(featuresCol="x", labelCol="stopped", regParam=1e-3, maxIter=50).fit(learned)
    return fit.transform(rows).withColumn("risk", vector_to_array("probability")[1])


def _habits(spark: SparkSession, root: str, as_of) -> DataFrame:
    habits = purchase_habits(ErpTables(spark, root).movements, as_of)
    return write_table(VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(habits), "purchase_habits")


def _quality(habits: DataFrame) -> DataFrame:
    judged = with_risk(habits.filter("cut > 1"), habits.filter("cut = 1")).select("stopped", "risk")
    n, stopped, mean = judged.agg(F.count("*"), F.avg("stopped"), F.avg("risk")).first()
    both = n and 0 < stopped < 1
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="stopped", numBins=0).evaluate(judged) if both else None
    return habits.sparkSession.createDataFrame([(n, stopped, mean, auc)], QUALITY)


def churn_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active customer, the estimated probability of buying nothing in the next 90 days.

    Only movements before `as_of` have any influence. The written table
    `churn_risk_quality` says how well the newest known period is foreseen by
    a model that has not seen it.
    """
    habits = _habits(spark, root, as_of)
    write_table(_quality(habits), "churn_risk_quality")
    return with_risk(habits.filter("cut > 0"), habits.filter("cut = 0")).select("customer_code", "risk")


def churn_risk_quality(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How well the last 90 days before `as_of` were foreseen: customers, share who stopped, mean risk and area under the curve."""
    return _quality(_habits(spark, root, as_of))
