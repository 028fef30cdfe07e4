"""How likely each buyer is to order again, from a model fitted on earlier orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.session import materialize
from emporia.sources.tables import read_export

FITTED_ON, TODAY, DAYS_AHEAD = date(2020, 10, 1), date(2020, 12, 31), 90
# Half of it times the squared weights is added to the mean log loss.
PENALTY = 0.01


def buyers_on(orders: DataFrame, day: date, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """The users with an order before ``day``: what was known of them by then, and whether they came back.

    Returns ``user_id, orders, days_since_last, features, returned``; ``returned`` is 1.0 if they
    ordered on ``day`` or in the rest of the ``days_ahead`` days that it begins. Orders without a
    buyer or a time are left out.
    """
    ordered, today = F.to_date("create_time"), F.lit(day)
    before = ordered < today
    ahead = (ordered >= today) & (ordered < F.lit(day + timedelta(days_ahead)))
    counts = (orders.where("user_id is not null and create_time is not null").groupBy("user_id")
                    .agg(F.count_if(before).alias("orders"), F.datediff(today, F.max(F.when(before, ordered))).alias("days_since_last"),
                         F.datediff(today, F.min(F.when(before, ordered))).alias("days_since_first"),
                         F.max(ahead.cast("double")).alias("returned"))
                    .where("orders > 0"))
    logs = F.array(*[F.log1p(F.col(c)) for c in ("orders", "days_since_last", "days_since_first")])
    return counts.select("user_id", "orders", "days_since_last", array_to_vector(logs).alias("features"), "returned")


def return_probabilities(known: DataFrame, buyers: DataFrame) -> DataFrame:
    """``user_id, orders, days_since_last, probability`` of ``buyers``, by a logistic model fitted on ``known``.

    Both come from ``buyers_on``. Inputs are scaled by their deviation among the known buyers, and
    one that is the same for all of them has no weight. If all of these had one outcome, it is
    everyone's probability; without any, the probability is NULL.
    """
    known = materialize(known.select("features", "returned"))
    shown = ["user_id", "orders", "days_since_last"]
    outcomes = [r.returned for r in known.select("returned").distinct().collect()]
    if len(outcomes) < 2:
        return buyers.select(*shown, F.lit(outcomes[0] if outcomes else None).cast("double").alias("probability"))
    model = LogisticRegression(labelCol="returned", regParam=PENALTY, standardization=True, maxIter=500, tol=1e-12).fit(known)
    return model.transform(buyers).select(*shown, vector_to_array("probability")[1].alias("probability"))


def buyer_return_prediction_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each exported buyer's probability to order within 90 days of 31 December 2020."""
    orders = read_export(spark, export_dir, "fact_order_info")
    return return_probabilities(buyers_on(orders, FITTED_ON), buyers_on(orders, TODAY))
