"""Detect routes whose operating profile is an outlier for their transport mode."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from routebook.functions.expressions import aliased_columns
from routebook.functions.numbers import round_scaled
from routebook.operators.routes import NORMALISED_MODE, dedupe_routes
from routebook.operators.skew import has_hot_key, lookup
from routebook.operators.walks import GroupWindow
from routebook.plans.reports import operating_profile
from routebook.schemas import FEED_KEY, ROUTE_KEY
from routebook.workspace import materialize


class ProfileFeature(NamedTuple):
    """A profile feature's SQL expression, scaling transform and lower bound on its spread."""

    measure: str
    scale: str
    min_spread: float


PROFILE_FEATURES = {
    "speed": ProfileFeature("avg_speed", "log1p(greatest(speed, 0))", 0.1),
    "length": ProfileFeature(
        "nullif(greatest(shape_dist_traveled, shape_dist_traveled_rt), 0)",
        "ln(length)",
        0.2,
    ),
    "headway": ProfileFeature(
        "coalesce(interval_day, interval_morning, `interval`)", "log1p(headway)", 0.3
    ),
    "weekend_share": ProfileFeature(
        "saturday_total / (monday_total + saturday_total)", "weekend_share", 0.2
    ),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def route_profile_outliers(
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stop_times: DataFrame,
    threshold: float = 4.0,
) -> DataFrame:
    """Rank each feed's routes with Monday trips by outlier score relative to their mode.

    Each of the ``PROFILE_FEATURES`` gets a robust z-score from the mode's median and IQR across
    all feeds. ``score`` is the L2 norm of the z-scores, ``main_reason`` names the most extreme one,
    and ``is_unusual`` flags scores above ``threshold``. Null features do not affect the score.
    """
    profiles = materialize(
        operating_profile(trips, calendar, dedupe_routes(routes), stop_times)
        .filter("monday_total > 0 AND saturday_total >= 0")
        .select(
            *ROUTE_KEY,
            "route_short_name",
            *aliased_columns(mode=f"coalesce({NORMALISED_MODE}, 'unknown')"),
            *aliased_columns(
                **{name: feature.measure for name, feature in PROFILE_FEATURES.items()}
            ),
        )
    )
    quartiles, z_scores = {}, {}
    for name, feature in PROFILE_FEATURES.items():
        scaled_value = f"if({name} IS NULL, NULL, {feature.scale})"
        # An exact percentile stores every distinct value, so round to keep the cardinality low.
        quartiles[f"{name}_q"] = (
            f"percentile({round_scaled(scaled_value, 2)}, array(0.25, 0.5, 0.75))"
        )
        spread = f"greatest(({name}_q[2] - {name}_q[0]) / {_NORMAL_IQR}, {feature.min_spread})"
        z_scores[f"{name}_z"] = f"({scaled_value} - {name}_q[1]) / {spread}"
    reasons = ", ".join(
        f"struct(abs({name}_z) size, concat(if({name}_z < 0, 'low ', 'high '), '{name}') text)"
        for name in PROFILE_FEATURES
    )
    sum_of_squares = " + ".join(f"coalesce(pow({z}, 2), 0)" for z in z_scores)
    scored = (
        lookup(
            profiles,
            profiles.groupBy("mode").agg(*aliased_columns(**quartiles)),
            ["mode"],
        )
        .select(*profiles.columns, *aliased_columns(**z_scores))
        .select(
            "*",
            *aliased_columns(
                score=f"sqrt({sum_of_squares})", main_reason=f"greatest({reasons}).text"
            ),
        )
    )
    rank_window = GroupWindow(FEED_KEY, [desc("score"), "route_id"], position="rank")
    return rank_window.over(scored, hot=has_hot_key(profiles, FEED_KEY)).select(
        *scored.columns,
        *aliased_columns(is_unusual=f"score > {threshold}", rank="int(rank)"),
    )
