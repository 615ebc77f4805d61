"""Rules that map a fraud probability to a risk score, status, alert level and risk band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column

# Status and reason codes stored with each decision.
APPROVED = "APPROVED"
REJECTED = "REJECTED"
LOW_RISK = "LOW_RISK"
HIGH_FRAUD_PROBABILITY = "HIGH_FRAUD_PROBABILITY"

# The rejection threshold is inclusive (>=); the model evaluation cutoff is exclusive (>).
DEFAULT_THRESHOLD = 0.70
EVALUATION_CUTOFF = 0.5

# Alert levels and the risk score boundaries between them.
ALERT_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ALERT_LEVEL_CUTS = (70, 80, 90)

# Risk histogram bands and their score boundaries. The first and last bands are open-ended.
RISK_BANDS = ("0-20", "20-40", "40-60", "60-80", "80-90", "90-100")
RISK_BAND_CUTS = (20, 40, 60, 80, 90)


def _nan_to_null(probability: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any threshold."""
    return F.nanvl(probability, F.lit(None).cast("double"))


def _bucketize(score: Column, boundaries: tuple[int, ...]) -> Column:
    return sum((score >= boundary).cast("int") for boundary in boundaries)


def risk_score(probability: ColumnOrName) -> Column:
    """Scale the probability by 100 and truncate it to an integer."""
    return (_nan_to_null(probability) * 100).try_cast("int")


def decision_status(
    probability: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return ``REJECTED`` at or above the threshold, otherwise ``APPROVED``."""
    return F.when(_nan_to_null(probability) >= threshold, REJECTED).otherwise(APPROVED)


def decision_reason(
    probability: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return the reason code corresponding to :func:`decision_status`."""
    return F.when(
        _nan_to_null(probability) >= threshold, HIGH_FRAUD_PROBABILITY
    ).otherwise(LOW_RISK)


def alert_level(score: ColumnOrName) -> Column:
    """Map a risk score to an alert level, independent of the threshold. Null maps to ``LOW``."""
    level_index = _bucketize(F.coalesce(score, F.lit(0)), ALERT_LEVEL_CUTS)
    return F.lit(list(ALERT_LEVELS))[level_index]


def decision_columns(
    probability: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> dict[str, Column]:
    """Return all decision columns derived from a probability, keyed by column name."""
    return {
        "risk_score": risk_score(probability),
        "status": decision_status(probability, threshold),
        "reason": decision_reason(probability, threshold),
        "alert_level": alert_level(risk_score(probability)),
    }


def predicted_label(
    probability: ColumnOrName, cutoff: float = EVALUATION_CUTOFF
) -> Column:
    """Return 1 above the evaluation cutoff, 0 at or below it, and null for null or NaN."""
    return (_nan_to_null(probability) > cutoff).cast("int")


def risk_band_no(score: ColumnOrName) -> Column:
    """Return the zero-based index of the score's band in ``RISK_BANDS``; null for a null score."""
    return _bucketize(to_column(score), RISK_BAND_CUTS)


def has_status(status: str) -> Column:
    """Check whether the row's status equals ``status``, using null-safe equality."""
    return F.col("status").eqNullSafe(status)


def has_probability() -> Column:
    """Check whether ``fraud_probability`` is in [0, 1]."""
    return F.col("fraud_probability").between(0.0, 1.0)
