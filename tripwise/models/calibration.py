"""Calibration of a class-balanced model's probabilities against observed delay rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, least, lit

from tripwise.functions.numbers import percent, total
from tripwise.models.base import PROBABILITY_COLUMNS

RISK_BANDS = 10


def reliability_curve(
    predictions_df: DataFrame, class_counts: Mapping[int, int]
) -> DataFrame:
    """Compare the mean predicted delay risk with the observed delay rate in each risk band.

    A balanced model assumes uniform class priors. ``corrected_percent`` restores the real priors by
    reweighting each class by its training count, so it is the figure to show to travellers.
    """
    risk = 1 - col("p_on_time")
    odds = [
        col(name) * class_counts.get(label, 0)
        for label, name in enumerate(PROBABILITY_COLUMNS)
    ]
    risk_band = least(floor(risk * RISK_BANDS), lit(RISK_BANDS - 1)).cast("int")
    n_flights = count("*")
    return predictions_df.groupBy(risk_band.alias("risk_band")).agg(
        n_flights.alias("n_flights"),
        percent(F.sum(risk), n_flights).alias("forecast_percent"),
        percent(F.sum(1 - odds[0] / total(odds)), n_flights).alias("corrected_percent"),
        percent(count_if(col("delay_class") > 0), n_flights).alias("delayed_percent"),
    )
