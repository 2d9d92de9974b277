"""Churn features and model: which users will cancel, from how they listen.

Features are per-user aggregates over the rows before the user's first
cancellation confirmation, leaving out the cancellation pages themselves and
rows of a cancelled account, so the label cannot leak into them.  The model is
Spark MLlib's logistic regression on standardised features; fitting runs as
distributed aggregations over the per-user table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANCEL_PAGE = "Cancellation Confirmation"
LEAKING_PAGES = ("Cancel", CANCEL_PAGE)
LEAKING_AUTH = "Cancelled"

# Pages whose share of a user's events describes how they use the service.
BEHAVIOUR_PAGES = (
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Home", "Logout", "Help", "Downgrade", "Upgrade", "Settings", "Error", "About",
    "Save Settings", "Submit Upgrade", "Submit Downgrade",
)

DAY_MS = 86_400_000


def _feature_name(page: str) -> str:
    return "share_" + page.lower().replace(" ", "_")


def user_labels(staged_events: DataFrame, excluded_user: int = 100) -> DataFrame:
    """(userid, label, cancel_ts) for every non-NULL user other than ``excluded_user``."""
    users = staged_events.where(F.col("userid").isNotNull() & (F.col("userid") != excluded_user))
    return users.groupBy("userid").agg(
        F.min(F.when(F.col("page") == CANCEL_PAGE, F.col("ts"))).alias("cancel_ts")
    ).withColumn("label", F.col("cancel_ts").isNotNull().cast("int"))


def user_features(staged_events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-user behaviour features from the rows before the first cancellation."""
    rows = (staged_events.join(labels.select("userid", "cancel_ts"), "userid")
            .where(F.col("cancel_ts").isNull() | (F.col("ts") < F.col("cancel_ts")))
            .where(~F.col("page").isin(*LEAKING_PAGES) | F.col("page").isNull())
            .where(F.col("auth") != LEAKING_AUTH))
    events = F.count(F.lit(1))
    aggs = [events.alias("events"),
            F.count_distinct("sessionid").alias("sessions"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
            F.max_by(F.col("level") == "paid", "ts").cast("double").alias("last_paid"),
            F.avg("length").cast("double").alias("avg_length"),
            F.min("registration").cast("double").alias("registration")]
    aggs += [F.count_if(F.col("page") == p).alias(f"n_{i}") for i, p in enumerate(BEHAVIOUR_PAGES)]
    g = rows.groupBy("userid").agg(*aggs)
    span_days = (F.col("last_ts") - F.col("first_ts")) / F.lit(DAY_MS) + F.lit(1.0)
    out = g.select(
        "userid",
        F.log1p("events").alias("log_events"),
        F.log1p("sessions").alias("log_sessions"),
        span_days.alias("span_days"),
        (F.col("events") / span_days).alias("events_per_day"),
        (F.col("events") / F.col("sessions")).alias("events_per_session"),
        ((F.col("first_ts") - F.col("registration")) / F.lit(DAY_MS)).alias("tenure_days"),
        "paid_share", "last_paid", "avg_length",
        *[(F.col(f"n_{i}") / F.col("events")).alias(_feature_name(p))
          for i, p in enumerate(BEHAVIOUR_PAGES)])
    return out.na.fill(0.0)


FEATURES = ("log_events", "log_sessions", "span_days", "events_per_day", "events_per_session",
            "tenure_days", "paid_share", "last_paid", "avg_length",
            *[_feature_name(p) for p in BEHAVIOUR_PAGES])


def churn_pipeline(reg: float = 0.1) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=100),
    ])


def fit_churn(train: DataFrame, reg: float = 0.1) -> PipelineModel:
    return churn_pipeline(reg).fit(train)


def score(model: PipelineModel, users: DataFrame) -> DataFrame:
    """userid, label and the modelled probability of cancelling."""
    return model.transform(users).select(
        "userid", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("churn_score"))
