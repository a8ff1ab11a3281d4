"""How likely a sold vehicle's delivery is to be registered soon, learnt from how long it took others.

On several past days, the vehicles then sold but not registered are grouped by the days since their sale,
and each group's share registered within the next ``days`` is its chance. These days lie far enough back for
all of their outcomes to be known on ``as_of``. Nothing later than ``as_of`` is read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAST_DAYS = 12
# Vehicles of the same chance for all ages, added to each group so that small ones stay moderate.
PRIOR_VEHICLES = 10


def _age_group(age: Column) -> Column:
    """Days since the sale in steps of 5 for two months, then of 30 for a year."""
    return F.when(age < 60, F.floor(age / 5)).otherwise(F.least(F.floor(age / 30), F.lit(12)) + 10).cast("int")


def delivery_forecast(vehicles: DataFrame, register: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """(vin, chance) of each vehicle sold by ``as_of`` that no register entry has named by then.

    ``register`` has ``arrived_on``. A vin sold twice counts from its first sale.
    """
    today = F.lit(as_of)
    sold = vehicles.select("vin", F.to_date("sold_at").alias("sold_on")).where(F.col("sold_on") <= today).groupBy(
        "vin").agg(F.min("sold_on").alias("sold_on"))
    arrived = register.where(F.col("arrived_on") <= today).groupBy("vin").agg(F.min("arrived_on").alias("arrived_on"))
    known = sold.join(arrived, "vin", "left")

    past = F.explode(F.transform(F.sequence(F.lit(1), F.lit(PAST_DAYS)), lambda n: F.date_sub(today, n * F.lit(days // 2) + days // 2)))
    seen = known.select("*", past.alias("day")).where(
        (F.col("sold_on") <= F.col("day")) & F.coalesce(F.col("arrived_on") > F.col("day"), F.lit(True)))
    came = F.coalesce(F.col("arrived_on") <= F.date_add("day", days), F.lit(False)).cast("int")
    groups = seen.groupBy(_age_group(F.date_diff("day", "sold_on")).alias("age")).agg(F.count("*").alias("n"), F.sum(came).alias("came"))
    total = groups.agg(F.sum("came") / F.sum("n")).first()[0] or 0.0
    chances = groups.select("age", ((F.col("came") + PRIOR_VEHICLES * total) / (F.col("n") + PRIOR_VEHICLES)).alias("chance"))

    waiting = known.where(F.col("arrived_on").isNull()).withColumn("age", _age_group(F.date_diff(today, "sold_on")))
    # One row per age group, 23 at most.
    return waiting.join(F.broadcast(chances), "age", "left").select("vin", F.coalesce("chance", F.lit(total)).cast("double").alias("chance"))
