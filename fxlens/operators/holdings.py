"""Operators for money held or paid in several currencies: conversion and co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A rate that money can be converted at: NULL, NaN, infinities, zero and negative numbers are none.
TRADED = "rate > 0 AND rate < double('infinity')"


def convert_payments(payments: DataFrame, latest: DataFrame, base: str) -> DataFrame:
    """Payments with their worth in ``base``, at the latest rate on or before their day, however old.

    ``payments`` has ``currency``, ``day`` and ``amount``; its other columns are kept.
    ``latest`` has one row per series and day. Adds ``rate_date``, ``rate`` and
    ``amount_<base>``, NULL where no rate is old enough or the day is NULL.

    Rates are looked up once for each currency and day that payments name, not for
    each payment, so only a table bounded by the calendar is ordered by day.
    """
    asked = payments.filter("currency IS NOT NULL AND day IS NOT NULL").select(
        "currency", "day", F.lit(True).alias("asked"), F.lit(None).cast("struct<rate_date: date, rate: double>").alias("quote"))
    quoted = latest.filter(TRADED).filter(F.col("base") == base).select(
        "currency", F.col("date").alias("day"), F.lit(False).alias("asked"), F.struct(F.col("date").alias("rate_date"), "rate").alias("quote"))
    days = asked.unionByName(quoted).groupBy("currency", "day").agg(F.max("asked").alias("asked"), F.max("quote").alias("quote"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    quotes = days.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far)).filter("asked").select("currency", "day", "quote.*")

    worth = f"amount_{base.lower()}"
    kept = payments.drop("rate_date", "rate", worth)
    return kept.join(quotes, ["currency", "day"], "left").select(
        *kept.columns, "rate_date", "rate", (F.col("amount") / F.col("rate")).alias(worth))


def correlations(latest: DataFrame) -> DataFrame:
    """How closely each two currencies of a base move together: the correlation of their changes from day to day.

    ``latest`` has one row per series and day. A change needs rates on two consecutive
    calendar days. Pairs with fewer than two common days are left out, and those in
    which one currency always changes alike have a NULL correlation.

    Currencies meet by base and day, where there is one row for each currency code,
    and each task sums up its pairs before they are shuffled.
    """
    rates = latest.filter(TRADED)
    before = Window.partitionBy("base", "currency").orderBy("date")
    changes = rates.select(
        "base", "currency", "date", (F.col("rate") / F.lag("rate").over(before) - 1).alias("change"),
        F.lag("date").over(before).alias("_last")).filter("_last = date_sub(date, 1)").drop("_last")
    a = changes.select("base", "date", F.col("currency").alias("currency_a"), F.col("change").alias("a"))
    b = changes.select("base", "date", F.col("currency").alias("currency_b"), F.col("change").alias("b"))
    sums = a.join(b, ["base", "date"]).filter("currency_a < currency_b").groupBy("base", "currency_a", "currency_b").agg(
        F.count("*").alias("n_days"), F.covar_pop("a", "b").alias("_ab"), F.stddev_pop("a").alias("_a"), F.stddev_pop("b").alias("_b"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("_vary"))
    return sums.filter("n_days > 1").select(
        "base", "currency_a", "currency_b", "n_days", F.when(F.col("_vary"), F.try_divide("_ab", F.col("_a") * F.col("_b"))).alias("correlation"))
