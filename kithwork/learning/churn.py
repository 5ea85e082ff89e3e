"""User churn prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.clock import DAY, IDLE_CUTOFF, IDLE_HOURS, PERIOD
from kithwork.learning.classifier import fit_probability_column
from kithwork.operators.inactivity import action_times

_RECENCY_WINDOWS_DAYS = (30, 90, 180)


def predict_inactivity(
    activity: DataFrame, cutoff: int = IDLE_CUTOFF, horizon: int = IDLE_HOURS
) -> DataFrame:
    """Predict the ``risk`` of no further activity for each user seen by ``cutoff``.

    ``went_inactive`` is the observed label, returned for evaluation. It does not affect ``risk``.
    """
    active_hours = action_times(activity).distinct()
    examples = _summarize_activity(
        active_hours.filter(F.col("action_time") <= cutoff), cutoff - horizon
    )
    risk = fit_probability_column(examples, "went_inactive", _build_features())
    return _summarize_activity(active_hours, cutoff).select(
        "user_id", "went_inactive", risk.alias("risk")
    )


def _summarize_activity(active_hours: DataFrame, as_of: int) -> DataFrame:
    """Aggregate each user's activity up to ``as_of`` and label users with no later activity."""
    action_time = F.col("action_time")
    age = F.when(action_time <= as_of, as_of - action_time.cast("double"))
    return (
        active_hours.groupBy("user_id")
        .agg(
            (F.max(action_time) <= as_of).alias("went_inactive"),
            F.min(age).alias("silence"),
            F.max(age).alias("tenure"),
            F.count(age).alias("n_hours"),
            *(
                F.count_if(age < days * DAY).alias(f"n_hours_{days}d")
                for days in _RECENCY_WINDOWS_DAYS
            ),
        )
        .filter(F.col("n_hours") > 0)
    )


def _build_features() -> dict[str, Column]:
    recency = F.col("silence")
    tenure = F.col("tenure")
    n_hours = F.col("n_hours")
    smoothed_mean_gap = (tenure - recency + PERIOD) / n_hours
    return {
        "silence": F.log(DAY + recency),
        "tenure": F.log(DAY + tenure),
        "volume": F.log(n_hours),
        "gaps_overdue": F.log1p(recency / smoothed_mean_gap),
        "pace": F.log1p(IDLE_HOURS * n_hours / (tenure + PERIOD)),
        **{
            f"last_{days}d": F.log1p(f"n_hours_{days}d")
            for days in _RECENCY_WINDOWS_DAYS
        },
    }
