"""Forecast each account's daily comment volume for moderation planning.

An account's level is an exponentially weighted mean of ln(1 + comments) over all past days, scaled
by a weekly seasonality shared by all accounts. The half-life is selected by backtesting on the last
weeks of the training period. Days without comments need no rows: they add nothing to the weighted
sum, and the total weight is known in advance.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.analytics.reception import count_daily_comments
from feedmart.functions.ratios import sum_or_zero
from feedmart.period import Period
from feedmart.sources.scratch import materialize

HORIZON = timedelta(days=28)
HALF_LIFE_DAYS = (7, 14, 28, 56, 112, 224)


def forecast_comments(
    publications: DataFrame, comments: DataFrame, period: Period
) -> DataFrame:
    """Forecast the period's last four weeks from the preceding days.

    Returns `forecast`, the actual `comments` and `last_week`, a baseline that repeats the last training week.
    """
    train_period = Period(period.start, period.end - HORIZON)
    forecast_period = Period(period.end - HORIZON, period.end)
    daily_counts = materialize(
        count_daily_comments(publications, comments, period)
        .groupBy("account_name", "comment_date")
        .agg(F.sum("comments").alias("comments"))
    )
    history = daily_counts.filter(train_period.contains_date("comment_date"))
    weekday = F.weekday("comment_date")
    in_last_week = F.col("comment_date") >= train_period.end - timedelta(days=7)
    last_week = F.collect_list(F.when(in_last_week, F.struct(weekday, "comments")))
    seasonal_factor = F.get(
        F.lit(_estimate_weekly_seasonality(history, train_period)), weekday
    )
    return (
        history.groupBy("account_name")
        .agg(
            _smoothed_level(
                train_period.start,
                train_period.end,
                _select_half_life(history, train_period),
            ).alias("level"),
            F.map_from_entries(last_week).alias("by_weekday"),
        )
        .withColumn("comment_date", F.explode(forecast_period.days()))
        .join(
            daily_counts.filter(forecast_period.contains_date("comment_date")),
            ["account_name", "comment_date"],
            "left",
        )
        .select(
            "account_name",
            "comment_date",
            F.zeroifnull("comments").alias("comments"),
            F.expm1(F.col("level") * seasonal_factor).alias("forecast"),
            F.zeroifnull(F.try_element_at("by_weekday", weekday)).alias("last_week"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared error in ln(1 + comments) for the forecast and the zero and last-week baselines."""
    predictions = {
        "model_error": F.col("forecast"),
        "zero_error": F.lit(0),
        "last_week_error": F.col("last_week"),
    }
    return forecasts.agg(
        *(
            F.avg((F.log1p(prediction) - F.log1p("comments")) ** 2).alias(name)
            for name, prediction in predictions.items()
        )
    )


def _smoothed_level(start: date, end: date, half_life: int) -> Column:
    """Return an aggregate for the exponentially weighted mean of ln(1 + comments) over `[start, end)`."""
    decay = 0.5 ** (1 / half_life)
    age = F.datediff(F.lit(end), "comment_date")
    total_weight = sum(decay**days for days in range(1, (end - start).days + 1)) or 1.0
    return (
        sum_or_zero(F.when(age > 0, F.pow(decay, age) * F.log1p("comments")))
        / total_weight
    )


def _select_half_life(history: DataFrame, train_period: Period) -> int:
    """Return the half-life with the lowest backtest error.

    Comparing against the actual mean is enough: a flat forecast's mean squared error differs from
    its squared distance to that mean only by a constant.
    """
    backtest_start = train_period.end - HORIZON
    actual_mean = (
        sum_or_zero(
            F.when(F.col("comment_date") >= backtest_start, F.log1p("comments"))
        )
        / HORIZON.days
    )
    error_exprs = [
        (
            (_smoothed_level(train_period.start, backtest_start, days) - actual_mean)
            ** 2
        ).alias(str(days))
        for days in HALF_LIFE_DAYS
    ]
    errors = history.groupBy("account_name").agg(*error_exprs).groupBy().sum().first()
    return min(zip(errors, HALF_LIFE_DAYS))[1]


def _estimate_weekly_seasonality(
    history: DataFrame, train_period: Period
) -> list[float]:
    """Return each weekday's activity relative to the daily mean, from Monday to Sunday."""
    weekdays = [
        (train_period.start + timedelta(days=n)).weekday()
        for n in range((train_period.end - train_period.start).days)
    ]
    activity = dict(
        history.groupBy(F.weekday("comment_date"))
        .agg(F.sum(F.log1p("comments")))
        .collect()
    )
    daily_mean = sum(activity.values()) / len(weekdays)
    return [
        activity[day] / weekdays.count(day) / daily_mean if day in activity else 1.0
        for day in range(7)
    ]
