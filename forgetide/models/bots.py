"""Behaviour-based bot detection, using self-declared bots as positive training examples."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.functions.text import has_text, is_bot
from forgetide.models.fitting import fit_until_converged
from forgetide.schemas import MAIN_TYPES, PULL_REQUEST
from forgetide.session import materialize

FEATURE_TYPES = (
    *MAIN_TYPES,
    PULL_REQUEST,
    "PullRequestReviewEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "DeleteEvent",
)


def build_behaviour_features(events: DataFrame, *keys: str) -> DataFrame:
    """Compute ``event_count`` and a ``features`` array per group: volume, event type shares and time of day.

    Time of day is the mean of a cyclical (sine and cosine) encoding of the event hour. Its magnitude is large for
    actors with a daily sleep cycle. No feature depends on the login.
    """
    angle = F.hour("created_time") * (2 * math.pi / 24)
    mean_sin = F.avg(F.sin(angle))
    mean_cos = F.avg(F.cos(angle))
    # The square root better separates a zero share from a small one.
    type_features = [
        F.sqrt(F.avg((F.col("type") == name).cast("int"))) for name in FEATURE_TYPES
    ]
    features = F.array(
        F.log(F.count("*")),
        *type_features,
        mean_sin,
        mean_cos,
        F.hypot(mean_sin, mean_cos),
    )
    return events.groupBy(*keys).agg(
        F.count("*").alias("event_count"), features.alias("features")
    )


def compute_bot_scores(
    events: DataFrame, scored_days: int = 7, min_events: int = 5
) -> DataFrame:
    """Compute each actor's bot score (0 to 1) over the last ``scored_days`` dates, training on earlier dates.

    ``is_bot`` flags logins that declare a bot. A high score without that flag suggests an undeclared bot.
    """
    events = materialize(events.filter(has_text("actor_login")))
    last_date = events.agg(F.to_date(F.max("created_time"))).scalar()
    flagged_events = events.withColumn(
        "is_scored", F.datediff(last_date, F.to_date("created_time")) < scored_days
    )
    examples = materialize(
        build_behaviour_features(flagged_events, "actor_login", "is_scored").filter(
            F.col("event_count") >= min_events
        )
    )
    examples = examples.withColumns(
        {"features": array_to_vector("features"), "label": is_bot().cast("double")}
    )
    training = examples.filter(~F.col("is_scored"))
    scored = examples.filter("is_scored")

    bot_rate = training.agg(F.avg("label")).first()[0]
    if bot_rate in (None, 0.0, 1.0):
        scored = scored.withColumn(
            "score", F.lit(0.5 if bot_rate is None else bot_rate)
        )
    else:
        model = fit_until_converged(
            LogisticRegression(regParam=0.01, tol=1e-4), training
        )
        scored = model.transform(scored).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select(
        "actor_login", "event_count", is_bot().alias("is_bot"), "score"
    )
