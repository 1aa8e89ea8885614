"""Predict the probability that a non-alerting series will alert soon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.clock import start_of_day
from metricwatch.operators.frames import count_window, frame_lag
from metricwatch.plans.alerts import host_blocks, with_alert_status
from metricwatch.plans.samples import normalize_readings
from metricwatch.plans.thresholds import attach_thresholds
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SERIES_KEY
from metricwatch.sources.files import exists
from metricwatch.sources.scratch import materialize

# Number of recent readings per series used to build the features.
_LOOKBACK_SAMPLES = 6


def warning_candidates(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    horizon: int = 3,
) -> DataFrame:
    """Return non-alerting samples with lookback ``features`` and a ``will_alert`` label.

    ``will_alert`` indicates whether any of the next ``horizon`` samples alerts. It is null until all of
    those samples have arrived.
    """
    blocks = host_blocks(samples)
    frame_size = max(_LOOKBACK_SAMPLES, rule.window_size)
    windowed = count_window(
        normalize_readings(samples, rule),
        SERIES_KEY,
        ["seq"],
        ["reading"],
        frame_size,
        blocks,
    )
    with_status = with_alert_status(
        attach_thresholds(windowed, thresholds, rule, blocks=blocks), rule
    )
    with_features = with_status.withColumns(
        {"features": _warning_features(), "countdown": F.bitwise_not("seq")}
    ).drop("frame")
    # Reverse the sort order so that each frame contains the following samples.
    lookahead = count_window(
        with_features, SERIES_KEY, ["countdown"], ["alerting"], horizon + 1, blocks
    )
    will_alert = F.when(
        F.size("frame") > horizon, F.array_contains("frame.alerting", True)
    ).alias("will_alert")
    return lookahead.filter(~F.col("alerting")).select(
        "seq", "proc_ts", *SERIES_KEY, "features", will_alert
    )


def train_early_warning(candidates: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labeled candidates and save it to a new directory."""
    if exists(candidates.sparkSession, model_path):
        raise FileExistsError(model_path)
    labeled = candidates.filter(F.col("will_alert").isNotNull())
    training_data = _vectorize_features(labeled).withColumn(
        "label", F.col("will_alert").cast("double")
    )
    LogisticRegression(family="binomial", regParam=1e-3, maxIter=25).fit(
        training_data
    ).save(model_path)


def score_early_warning(candidates: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the alert probability predicted by the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _vectorize_features(candidates)
    )
    # Round for reproducibility: the last digits of the fit depend on task completion order.
    risk = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*candidates.drop("features").columns, risk.alias("risk"))


def alert_early_warning(
    samples: DataFrame,
    thresholds: DataFrame,
    test_from: date,
    model_path: str,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Train on candidates before ``test_from`` and return the predicted risk and actual label for the rest.

    If the training set is empty, every risk defaults to 0.5.
    """
    candidates = materialize(
        warning_candidates(samples, thresholds, rule).filter(
            F.col("will_alert").isNotNull()
        )
    )
    is_training = F.col("proc_ts") < start_of_day(test_from)
    if candidates.filter(is_training).isEmpty():
        return candidates.select("seq", "will_alert", F.lit(0.5).alias("risk"))
    train_early_warning(candidates.filter(is_training), model_path)
    return score_early_warning(candidates.filter(~is_training), model_path).select(
        "seq", "will_alert", "risk"
    )


def _vectorize_features(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("features", array_to_vector("features"))


def _warning_features() -> Column:
    """Build the feature array: recent scaled margins to the limit, breach flags and the latest ``parsed`` flag."""
    readings = [
        F.coalesce(frame_lag(lag)["reading"], "reading")
        for lag in range(_LOOKBACK_SAMPLES)
    ]
    margins = [reading - F.col("alert_limit") for reading in readings]
    scaled_margins = [F.tanh(margin / 25) for margin in margins]
    breaches = [margin >= 0 for margin in margins[:3]]
    features = [*scaled_margins, *breaches, breaches[0] & breaches[1], F.col("parsed")]
    return F.array(*[feature.cast("double") for feature in features])
