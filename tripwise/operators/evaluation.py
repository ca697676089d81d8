"""Model evaluation reports. All derive from ``confusion``, the only step that scans every prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    percentile,
    pmod,
    row_number,
    sequence,
    when,
)

from tripwise.functions import scores
from tripwise.functions.dates import week_start
from tripwise.functions.draws import shuffle_key
from tripwise.functions.numbers import sum_counts, round_half_even, safe_divide
from tripwise.operators.ordering import report_rank
from tripwise.operators.reshape import stack_rows
from tripwise.schema import CLASS_NAMES
from tripwise.sources.storage import materialize

SCORE_DIGITS = 4
METRICS = (
    "accuracy",
    "macro_f1",
    "weighted_f1",
    *(f"recall_{name}" for name in CLASS_NAMES),
)
# Minimum macro F1 gain over the best baseline for a model to count as clearly better.
MIN_CLEAR_UPLIFT = 0.05
BOOTSTRAP_RESAMPLES = 5_000


def confusion(
    predictions_df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Aggregate ``actual_class`` and ``predicted_class`` into a single-row confusion matrix per group."""
    cell_index = col("actual_class") * len(CLASS_NAMES) + col("predicted_class")
    counts = (
        sum_counts(weight or lit(1), cell_index == i).alias(name)
        for i, name in enumerate(scores.CONFUSION_COLUMNS.values())
    )
    return predictions_df.groupBy(*keys).agg(*counts)


def rounded(score: Column, name: str) -> Column:
    """Round a score to the reporting precision and alias it as ``name``."""
    return round_half_even(score, SCORE_DIGITS).alias(name)


def _with_ranked_scores(confusion_df: DataFrame) -> DataFrame:
    metric_exprs = [
        scores.accuracy(),
        scores.macro_f1(),
        scores.weighted_f1(),
        *map(scores.recall, range(len(CLASS_NAMES))),
    ]
    scored_df = confusion_df.select(
        "*", scores.n_scored().alias("n_flights"), *map(rounded, metric_exprs, METRICS)
    )
    return scored_df.withColumn("model_rank", report_rank(desc("macro_f1"), "model"))


def comparison(confusion_df: DataFrame) -> DataFrame:
    """Return each model's summary metrics and its rank by macro F1."""
    return _with_ranked_scores(confusion_df).select(
        "model", "n_flights", *METRICS, "model_rank"
    )


def per_class(confusion_df: DataFrame) -> DataFrame:
    """Return precision, recall and F1 per model and class. ``gave_up`` flags a class that occurs but has zero recall."""
    class_metrics = [
        {
            "class_name": lit(name),
            "n_flights": scores.n_actual(label),
            "n_predicted": scores.n_predicted(label),
            "precision_score": round_half_even(scores.precision(label), SCORE_DIGITS),
            "recall_score": round_half_even(scores.recall(label), SCORE_DIGITS),
            "f1": round_half_even(scores.f1(label), SCORE_DIGITS),
            "gave_up": (scores.n_actual(label) > 0)
            & (scores.confusion_count(label, label) == 0),
        }
        for label, name in enumerate(CLASS_NAMES)
    ]
    return stack_rows(confusion_df, class_metrics, keep=["model"])


def _row_percent(actual: int, predicted: int) -> Column:
    return safe_divide(
        scores.confusion_count(actual, predicted) * 100.0, scores.n_actual(actual)
    )


def confusion_cells(confusion_df: DataFrame) -> DataFrame:
    """Unpivot each confusion matrix to nine rows, including zero counts, with percentages of the actual class."""
    cells = [
        {
            "actual_class": lit(actual),
            "predicted_class": lit(predicted),
            "n_flights": scores.confusion_count(actual, predicted),
            "row_percent": _row_percent(actual, predicted),
        }
        for actual, predicted in scores.CONFUSION_COLUMNS
    ]
    return stack_rows(confusion_df, cells, keep=["model"])


def chart_series(confusion_df: DataFrame) -> DataFrame:
    """Return the data series for the result charts. ``model_order`` puts the lowest-scoring model first."""
    series = [
        *(("comparison", metric, col(metric)) for metric in ("accuracy", "macro_f1")),
        *(
            ("recall", name, scores.recall(label))
            for label, name in enumerate(CLASS_NAMES)
        ),
        *(
            (
                "confusion",
                f"{CLASS_NAMES[actual]}>{CLASS_NAMES[predicted]}",
                _row_percent(actual, predicted),
            )
            for actual, predicted in scores.CONFUSION_COLUMNS
        ),
    ]
    ranked_df = _with_ranked_scores(confusion_df).withColumn(
        "model_order", report_rank(desc("model_rank"))
    )
    points = [
        {"chart": lit(chart), "series": lit(name), "chart_value": value}
        for chart, name, value in series
    ]
    unpivoted_df = stack_rows(ranked_df, points, keep=["model", "model_order"])
    return unpivoted_df.select("chart", "model", "series", "chart_value", "model_order")


def uplift(comparison_df: DataFrame) -> DataFrame:
    """Summarize a ``comparison`` in one row showing the best model's gain over the baselines.

    ``accuracy_trap`` is true when the majority-class baseline is more accurate than every non-baseline
    model, which is why models are not ranked by accuracy.
    """
    is_baseline = col("model").startswith("baseline")
    baseline_rank = when(is_baseline, col("model_rank"))
    best_f1 = F.max("macro_f1")
    baseline_f1 = F.max(when(is_baseline, col("macro_f1")))
    gain = round_half_even(best_f1 - baseline_f1, SCORE_DIGITS)
    majority_accuracy = F.max(
        when(col("model") == "baseline_majority", col("accuracy"))
    )
    max_model_accuracy = F.max(when(~is_baseline, col("accuracy")))
    return comparison_df.agg(
        min_by("model", "model_rank").alias("best_model"),
        best_f1.alias("best_macro_f1"),
        min_by("model", baseline_rank).alias("best_baseline"),
        baseline_f1.alias("baseline_macro_f1"),
        gain.alias("gain"),
        (gain < MIN_CLEAR_UPLIFT).alias("small_gain"),
        majority_accuracy.alias("majority_accuracy"),
        max_model_accuracy.alias("best_real_accuracy"),
        coalesce(majority_accuracy > max_model_accuracy, lit(False)).alias(
            "accuracy_trap"
        ),
    )


def weekly_scores(predictions_df: DataFrame, *keys: str) -> DataFrame:
    """Return weekly accuracy, macro F1 and the actual share of delayed flights."""
    weekly_confusion_df = confusion(
        predictions_df, *keys, week_start("fl_date").alias("week_start")
    )
    return weekly_confusion_df.select(
        *keys,
        "week_start",
        scores.n_scored().alias("n_flights"),
        rounded(scores.accuracy(), "accuracy"),
        rounded(scores.macro_f1(), "macro_f1"),
        rounded(
            safe_divide(scores.n_scored() - scores.n_actual(0), scores.n_scored()),
            "delay_share",
        ),
    )


def weekly_ranking(predictions_df: DataFrame) -> DataFrame:
    """Return each model's ``weekly_scores`` and its rank by macro F1 within each week."""
    rank = report_rank(desc("macro_f1"), "model", within=["week_start"])
    return weekly_scores(predictions_df, "model").withColumn("week_rank", rank)


def macro_f1_intervals(
    predictions_df: DataFrame, seed: int, n_resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's macro F1.

    Weather correlates flights on the same day, so whole days are resampled. Each resample only sums
    daily confusion matrices, so its cost is independent of the number of flights per day.
    """
    cell_columns = scores.CONFUSION_COLUMNS.values()
    cell_sums = [F.sum(name).alias(name) for name in cell_columns]
    model_window = Window.partitionBy("model")
    daily_df = materialize(
        confusion(predictions_df, "model", "fl_date").select(
            "model",
            *cell_columns,
            (row_number().over(model_window.orderBy("fl_date")) - 1).alias("day_no"),
            count("*").over(model_window).cast("int").alias("n_days"),
        )
    )
    # Sample with replacement: each resample draws one day for every observed day.
    sampled_day = pmod(
        shuffle_key("bootstrap", seed, "resample", "day_no"), "n_days"
    ).cast("int")
    samples_df = (
        daily_df.repartition(
            predictions_df.sparkSession.sparkContext.defaultParallelism,
            "model",
            "day_no",
        )
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .select("model", "resample", sampled_day.alias("day_no"))
    )
    resampled_df = (
        samples_df.join(daily_df, ["model", "day_no"])
        .groupBy("model", "resample")
        .agg(*cell_sums)
    )
    bounds_df = resampled_df.groupBy("model").agg(
        percentile(scores.macro_f1(), [0.025, 0.975]).alias("bounds")
    )
    observed_df = daily_df.groupBy("model", "n_days").agg(*cell_sums)
    return observed_df.join(bounds_df, "model").select(
        "model",
        "n_days",
        rounded(scores.macro_f1(), "macro_f1"),
        col("bounds")[0].alias("lower_f1"),
        col("bounds")[1].alias("upper_f1"),
    )
