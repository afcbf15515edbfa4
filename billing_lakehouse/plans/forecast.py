"""Forecast what each service month will finally be paid."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import month_start


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def collections_forecast(silver_transactions: DataFrame, as_of: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Payments to date and the expected total of every hospital's service months up to ``as_of``.

    Earlier months show by how much payments grow from one month after service to the next. A month's payments to date are
    multiplied by that growth for every month it still lags behind the hospital's earliest one. Payments
    dated before the service month count as made in it.

    Charges are summed per service and payment month first. What follows grows with the calendar only.
    """
    end = F.lit(as_of)
    charges = silver_transactions.where(F.col("servicedate") <= end).withColumn("month", month_start("servicedate"))
    paid = F.when(F.col("paiddate") <= end, F.col("paidamount"))
    lag = F.when(F.col("paiddate") <= end, F.greatest(_months_between(F.col("paiddate"), F.col("month")), F.lit(0)))
    sums = charges.groupBy("source_db", "month", lag.alias("lag")).agg(F.sum(paid).alias("paid"))

    months = sums.select("source_db", "month").distinct().withColumn("age", _months_between(end, F.col("month")))
    grid = months.withColumn("lag", F.explode(F.sequence(F.lit(0), F.col("age"))))
    by_lag = Window.partitionBy("source_db", "month").orderBy("lag")
    zero = F.lit(0).cast("decimal(38,2)")
    triangle = (grid.join(sums.where("lag IS NOT NULL"), ["source_db", "month", "lag"], "left")
                .withColumn("total", F.sum(F.coalesce("paid", zero)).over(by_lag).cast("decimal(38,2)"))
                .withColumn("later", F.lead("total").over(by_lag)))
    known = triangle.where("later IS NOT NULL").groupBy("source_db", "lag").agg(
        F.sum("later").cast("double").alias("later"), F.sum("total").cast("double").alias("total"))
    growth = F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("later") / F.col("total"))
    growths = (known.groupBy("source_db").agg(F.array_sort(F.collect_list(F.struct("lag", growth.alias("growth")))).alias("_g"))
               .select("source_db", F.col("_g.growth").alias("growths")))
    ahead = F.slice(F.coalesce("growths", F.array().cast("array<double>")), F.col("age") + 1, F.lit(1 << 30))
    return (triangle.where("lag = age").join(growths, "source_db", "left")
            .select("source_db", "month", F.col("total").alias("paid_to_date"),
                    F.aggregate(ahead, F.col("total").cast("double"), lambda a, b: a * b).alias("expected_total")))
