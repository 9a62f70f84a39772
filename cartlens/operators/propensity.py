"""How likely shoppers who have only browsed are to cart or buy soon.

Past weeks serve as examples: who had only browsed by then, and did they convert
in the week after? Shoppers are described by a few whole numbers on coarse
scales, so examples can be counted by description. The fit reads these counts,
whose number does not follow the shoppers, and gives the same scores every time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.schema import CONVERSION_TYPES
from cartlens.session import stored

WEEK = dt.timedelta(days=7)
# Weeks before the prediction that serve as examples.
EXAMPLE_WEEKS = 2
# Steps of each scale; each step covers twice as much as the one before, and the last all that is above.
STEPS = {"idle_hours": 10, "known_days": 6, "active_days": 5, "recent_events": 8}


def shopper_days(ev: DataFrame) -> DataFrame:
    """Activity ``(user_id, date, events, last_hour, converted)`` of every shopper and day."""
    converts = F.col("event_type").isin(*CONVERSION_TYPES)
    return ev.groupBy("user_id", "date").agg(F.count("*").alias("events"), F.max("hour").alias("last_hour"), F.bool_or(converts).alias("converted"))


def browsers(days: DataFrame, at: dt.date, until: dt.date | None = None) -> DataFrame:
    """Shoppers seen before the day ``at`` who had not converted by then, described by the scales in ``STEPS``.

    ``converted`` tells whether they cart or buy from ``at`` on, and before
    ``until`` if it is given. All other columns rest on earlier days alone.
    """
    start = F.lit(at)
    days = days if until is None else days.where(F.col("date") < F.lit(until))
    before = F.col("date") < start
    earlier = lambda column: F.when(before, column)
    idle = F.date_diff(start, F.col("date")) * 24 - F.col("last_hour") - 1
    users = days.groupBy("user_id").agg(
        F.min(earlier(idle)).alias("idle_hours"),
        F.max(earlier(F.date_diff(start, F.col("date")))).alias("known_days"),
        F.count_if(before).alias("active_days"),
        F.sum(F.when(before & (F.col("date") >= F.lit(at - WEEK)), F.col("events")).otherwise(0)).alias("recent_events"),
        F.bool_or(before & F.col("converted")).alias("_done"),
        F.bool_or(~before & F.col("converted")).alias("converted"),
    )
    users = users.where((F.col("active_days") > 0) & ~F.col("_done"))
    return users.select("user_id", *[_step(F.col(name), last).alias(name) for name, last in STEPS.items()], "converted")


def _step(value: Column, last: int) -> Column:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on, up to ``last``."""
    digits = F.when(value > 0, F.length(F.bin(value))).otherwise(0)
    return F.least(digits, F.lit(last)).cast("int")


def fit_conversion(days: DataFrame, at: dt.date, weeks: int = EXAMPLE_WEEKS) -> PipelineModel:
    """Logistic model of converting within a week, learnt from the ``weeks`` before ``at``."""
    spark = days.sparkSession
    names = list(STEPS)
    # One made-up example of either outcome for the last step of every scale. It gives each scale its full
    # length, and lets a log without conversions, or without rows, be fitted too.
    corner = ", ".join(f"{last} AS {name}" for name, last in STEPS.items())
    examples = spark.sql(f"SELECT {corner}, converted, 1L AS shoppers FROM VALUES (true), (false) AS t(converted)")
    for week in range(weeks):
        until = at - week * WEEK
        counted = browsers(days, until - WEEK, until).groupBy(*names, "converted").agg(F.count("*").alias("shoppers"))
        examples = examples.unionByName(counted)
    examples = examples.groupBy(*names, "converted").agg(F.sum("shoppers").alias("shoppers"))
    # A bounded table in one ordered part: sums come out the same on any cluster.
    examples = stored(examples.repartition(1).sortWithinPartitions(*names, "converted"), "conversion-examples")
    encoded = [f"{name}_step" for name in names]
    stages = [
        OneHotEncoder(inputCols=names, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(labelCol="label", weightCol="shoppers", regParam=1e-4, standardization=False),
    ]
    return Pipeline(stages=stages).fit(examples.withColumn("label", F.col("converted").cast("double")))


def predict_conversion(ev: DataFrame, at: dt.date) -> DataFrame:
    """Shoppers who only browsed before the day ``at``: ``score`` from 0 to 1, and whether they have ``converted`` since.

    Scores rest on events before ``at`` alone. An empty log gives no rows.
    """
    days = stored(shopper_days(ev), "shopper-days")
    scored = fit_conversion(days, at).transform(browsers(days, at))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"), "converted")
