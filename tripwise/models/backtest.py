"""Walk-forward backtesting over the training period, to check that scores are stable across seasons."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripwise.concurrency import max_concurrency_for_cache, run_concurrently
from tripwise.functions.dates import date_literal, month_start
from tripwise.models.baselines import MajorityBaseline
from tripwise.models.examples import Examples, aggregate_flight_counts
from tripwise.models.logistic import FIT_BYTES_PER_EXAMPLE, LogisticModel
from tripwise.models.tuning import scores_by
from tripwise.operators.evaluation import rounded
from tripwise.operators.features import INPUT_COLUMNS, FeatureSettings
from tripwise.sources.storage import materialize_with_metrics
from tripwise.sources.tables import create_local_table

WARM_UP_MONTHS = 3


def walk_forward_backtest(
    flights: DataFrame, sizes: Mapping[str, int], warm_up: int = WARM_UP_MONTHS
) -> DataFrame:
    """Evaluate each month using feature settings and a logistic model refitted on all earlier months.

    The flights are read once. Each month's model is fitted on the aggregated counts, and the fits run
    concurrently as far as memory allows.
    """
    monthly = flights.withColumn("month_start", month_start("fl_date"))
    flight_counts, metrics = materialize_with_metrics(
        aggregate_flight_counts(monthly, "month_start", *INPUT_COLUMNS)
    )
    months = sorted(flight_counts.groupBy("month_start").sum("n_flights").collect())

    def score_month(month: date, n_scored: int) -> tuple:
        train_df = flight_counts.filter(col("month_start") < date_literal(month))
        settings = FeatureSettings.learn(train_df, sizes, weight="n_flights")
        encode = partial(settings.encode, keep=["delay_class", "n_flights"])
        examples = Examples.of(encode(train_df), settings)
        eval_df = encode(
            flight_counts.filter(col("month_start") == date_literal(month))
        )
        models = (
            LogisticModel.fit(examples),
            MajorityBaseline.fit(examples.class_counts),
        )
        scores = [
            scores_by(model.predict(eval_df)).first().macro_f1 for model in models
        ]
        return month, examples.n_flights, n_scored, *scores

    concurrency = max_concurrency_for_cache(
        flights.sparkSession, metrics["n_rows"] * FIT_BYTES_PER_EXAMPLE
    )
    results = create_local_table(
        flights.sparkSession,
        run_concurrently(
            flights.sparkSession,
            [partial(score_month, *month) for month in months[warm_up:]],
            concurrency,
        ),
        "month_start date, n_fit bigint, n_scored bigint, macro_f1 double, majority_macro_f1 double",
    )
    return results.withColumns(
        {name: rounded(col(name), name) for name in ("macro_f1", "majority_macro_f1")}
    )
