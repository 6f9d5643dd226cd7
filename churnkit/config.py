"""Parameters and fixed vocabulary of the churn model.

Every number here is a default that callers may override; the texts appear
verbatim in the reports, so they are kept together in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns every event source must carry, and the optional ones that are added
# as typed NULL columns when absent.
REQUIRED_EVENT_COLUMNS = ("timestamp", "visitorid", "event")
OPTIONAL_EVENT_COLUMNS = ("itemid", "transactionid")
EVENT_COLUMNS = REQUIRED_EVENT_COLUMNS + OPTIONAL_EVENT_COLUMNS

# The three event values that carry meaning; every other value still counts in
# the totals.
VIEW, ADD_TO_CART, TRANSACTION = "view", "addtocart", "transaction"

# Risk segment labels, lowest risk first.
LOW_RISK, MEDIUM_RISK, HIGH_RISK = "Low Risk", "Medium Risk", "High Risk"
SEGMENTS = (LOW_RISK, MEDIUM_RISK, HIGH_RISK)

# Churn causes and their recommended actions, in rule order (first match wins).
CAUSE_RECENCY = ("High Recency (Long Inactivity)", "Send re-engagement email with personalized offer")
CAUSE_FREQUENCY = ("Low Activity Frequency", "Increase engagement with regular promotions")
CAUSE_CART = ("High Cart Abandonment", "Offer cart recovery incentives (e.g., discount, free shipping)")
CAUSE_MULTIPLE = ("Multiple Factors", "Review user behavior for targeted interventions")

# Rule thresholds of the score and the causes.
INACTIVITY_DAYS = 90
CART_ABANDONMENT_LIMIT = 0.5

# Score weights, added in this order, and the boost for lapsed non-buyers.
RECENCY_WEIGHT = 0.20
FREQUENCY_WEIGHT = 0.40
CONVERSION_WEIGHT = 0.25
ABANDONMENT_WEIGHT = 0.15
LAPSED_BOOST = 1.3

# Fallback conversion rate of a visitor without events, and the CLV floor.
EMPTY_CONVERSION_RATE = 0.01
CLV_FLOOR = 10.0

# Features correlated with the churn score, in report order.
CORRELATION_FEATURES = (
    "recency",
    "frequency",
    "total_events",
    "conversion_rate",
    "view",
    "addtocart",
    "transaction",
    "unique_items",
    "view_to_cart_rate",
    "cart_abandonment_rate",
    "events_per_session",
)

# Features described by the summary report.
SUMMARY_FEATURES = (
    "recency",
    "frequency",
    "conversion_rate",
    "cart_abandonment_rate",
    "clv_estimate",
    "churn_probability",
)

# Columns of the segment action list.
ACTION_REPORT_COLUMNS = (
    "visitorid",
    "clv_estimate",
    "churn_probability",
    "recency",
    "total_events",
    "churn_cause",
    "recommendation",
    "risk_segment",
)


@dataclass(frozen=True)
class ClvParams:
    """Lifetime-value settings: value of a purchase event, decay in days, value of a browse event."""

    avg_transaction_value: float = 100.0
    decay_factor: float = 120.0
    base_event_value: float = 20.0


@dataclass(frozen=True)
class Scenario:
    """A what-if setting: CLV parameters plus cuts to recency and rises in purchases, in percent."""

    clv: ClvParams = field(default_factory=ClvParams)
    recency_reduction: float = 0.0
    transaction_increase: float = 0.0


@dataclass(frozen=True)
class ModelParams:
    """Settings of one scoring run."""

    min_events: int = 2
    clv: ClvParams = field(default_factory=ClvParams)
    # Cut points of score, frequency and value from sketches; the p99 caps stay exact, as scores depend on them.
    approximate_quantiles: bool = False


DEFAULT_THRESHOLD = 0.7
