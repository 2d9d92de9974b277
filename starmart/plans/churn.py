"""Churn model job: learn from most users, score the held-out ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import churn
from starmart.operators.staging import stage_events
from starmart.sources.tables import read_table

HOLDOUT_MODULUS = 5


def churn_model(staged_events: DataFrame) -> DataFrame:
    """Train on users whose id is not a multiple of 5; score those that are.

    Returns userid, label (1 when the user confirmed a cancellation) and
    churn_score in [0, 1] for the held-out users.
    """
    labels = churn.user_labels(staged_events)
    # Every user is kept; one with no usable rows gets all-zero features.
    table = (labels.select("userid", "label")
             .join(churn.user_features(staged_events, labels), "userid", "left")
             .na.fill(0.0))
    held_out = F.col("userid") % HOLDOUT_MODULUS == 0
    model = churn.fit_churn(table.where(~held_out))
    return churn.score(model, table.where(held_out))


def churn_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Churn scores for held-out users of the listening log under ``root``."""
    return churn_model(stage_events(read_table(spark, root, "log_events")))
