"""Entities that are mentioned far more often on a day than their past month explains."""

from __future__ import annotations

from math import lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmeter.operators.marts import MONTH_LOOKBACK


def log_chance(hits: int, trials: int, share: float) -> float:
    """Natural logarithm of the chance of at least ``hits`` in ``trials``, each with probability ``share``.

    The first term is taken as a logarithm and the others relative to it, so that the
    result is right where the chance itself is too small for a number.
    """
    if hits <= 0 or share >= 1:
        return 0.0
    first = (lgamma(trials + 1) - lgamma(hits + 1) - lgamma(trials - hits + 1)
             + hits * log(share) + ((trials - hits) * log1p(-share) if trials > hits else 0.0))
    total = term = 1.0
    odds = share / (1 - share)
    for i in range(hits, trials):
        term *= (trials - i) / (i + 1) * odds
        total += term
        if term < total * 1e-17:
            break
    return min(0.0, first + log(total))


def surging_entities(daily: DataFrame, entity: DataFrame, max_chance: float = 0.001) -> DataFrame:
    """Days on which an entity's mentions can hardly be chance, with ``surprise``, the negative decimal logarithm.

    ``daily`` are daily mart rows of all dates.  The entity's mentions of the last 31
    days are expected to fall on a day as those of all entities do.
    """
    days = daily.groupBy("news_date", "entity_id").agg(F.sum("mention_qnt").alias("daily_qnt"))
    day = F.datediff("news_date", F.lit("1970-01-01").cast("date"))
    month = lambda window: window.orderBy(day).rangeBetween(-MONTH_LOOKBACK, 0)
    # One row per date: the totals of all entities.
    totals = daily.groupBy("news_date").agg(F.sum("mention_qnt").alias("all"))
    totals = totals.select("news_date", (F.col("all") / F.sum("all").over(month(Window.partitionBy()))).alias("share"))
    rows = (days.withColumn("monthly_qnt", F.sum("daily_qnt").over(month(Window.partitionBy("entity_id"))))
            .join(totals, "news_date").withColumn("expected_qnt", F.col("monthly_qnt") * F.col("share"))
            .where(F.col("daily_qnt") > F.col("expected_qnt")))

    @F.pandas_udf("double")
    def surprise(hits: pd.Series, trials: pd.Series, share: pd.Series) -> pd.Series:
        return pd.Series([-log_chance(*row) for row in zip(hits, trials, share)], dtype=float) / np.log(10)

    return (rows.withColumn("surprise", surprise("daily_qnt", "monthly_qnt", "share")).where(F.col("surprise") >= -float(np.log10(max_chance)))
            .join(entity.select("entity_id", "entity_name"), "entity_id")
            .select("news_date", "entity_id", "entity_name", "daily_qnt", "monthly_qnt", "expected_qnt", "surprise"))
