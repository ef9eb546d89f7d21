"""Credit-risk definitions shared by features, reports and alerts."""

from __future__ import annotations

from loantrail.functions.arithmetic import flag, greatest_or_null

# Days past due above which a customer enters the next overdue bucket.
OVERDUE_THRESHOLDS = (0, 10, 30, 60, 90)
SERIOUS_DPD_THRESHOLD = 30
DEFAULT_DPD_THRESHOLD = 90
DEFAULT_BUCKET = len(OVERDUE_THRESHOLDS)

# Sentinel bucket or debt class for customers who have left the portfolio.
EXITED_BUCKET = -1

# Debt classes range from standard to loss; those above the last performing class are bad debt.
BEST_CLASS = 1
LAST_PERFORMING_CLASS = 2
WORST_CLASS = 5

# Days past due (DPD) for a snapshot row. Null if either source column is null.
ROW_DPD = greatest_or_null("instr_dpd_no", "instr_dpd_max_no")
ROW_IN_DEFAULT = f"{ROW_DPD} > {DEFAULT_DPD_THRESHOLD}"


def overdue_bucket(dpd: str) -> str:
    """Return the number of overdue thresholds exceeded, from 0 (current) to 5 (default)."""
    return (
        "("
        + " + ".join(flag(f"{dpd} > {threshold}") for threshold in OVERDUE_THRESHOLDS)
        + ")"
    )


def is_bad_debt(debt_class: str) -> str:
    return f"({debt_class} > {LAST_PERFORMING_CLASS})"


def is_rated(debt_class: str) -> str:
    return f"({debt_class} BETWEEN {BEST_CLASS} AND {WORST_CLASS})"
