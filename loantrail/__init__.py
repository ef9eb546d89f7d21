"""Customer credit-behaviour features from monthly loan snapshots, on Spark.

Every name exported here is a job: a function that takes a SparkSession and the directory of input
tables and returns a DataFrame.
"""

from loantrail.models.anomalies import unusual_behaviour
from loantrail.models.components import feature_components
from loantrail.models.cure import cure_probability
from loantrail.models.forecast import balance_forecast
from loantrail.models.points import points_scorecard
from loantrail.models.ratings import rate_customers
from loantrail.models.scorecard import default_scorecard
from loantrail.models.segments import behaviour_segments
from loantrail.plans.families import (
    active_contracts,
    contract_utilisation,
    growth_gap_corrected,
    lagged_growth,
    monthly_balance_payment,
    monthly_credit_class,
    monthly_delinquency,
    monthly_ltv,
    monthly_tenor,
    monthly_utilisation,
    prev_month_ratio,
    trailing_balance_payment,
    trailing_credit_class,
    trailing_delinquency,
    trailing_ltv,
    trailing_utilisation,
)
from loantrail.plans.recovery import resume_interrupted_runs, run_requested_months
from loantrail.plans.serving import (
    cohort_at_root,
    customer_feature_vector,
    feature_long_table,
    point_in_time_features,
)
from loantrail.reports.arrears import (
    default_survival_curve,
    delinquency_episodes,
    flag_onsets,
    vintage_curves,
)
from loantrail.reports.data_quality import (
    contract_history_gaps,
    contract_terms_history,
    dropped_exposure,
    feature_reconciliation,
    late_row_impact,
    repeated_row_impact,
)
from loantrail.reports.exposure import (
    exposure_concentration,
    linked_borrower_groups,
    top_exposures,
)
from loantrail.reports.migration import (
    credit_class_migration,
    default_term_structure,
    observed_default_rates,
    roll_rate_matrix,
)
from loantrail.reports.monitoring import (
    approx_feature_quantiles,
    approx_window_customers,
    feature_profile,
    feature_stability,
)
from loantrail.reports.peers import peer_percentile_ranks
from loantrail.reports.portfolio import (
    balance_movement,
    bureau_class_gap,
    portfolio_rollup,
)
from loantrail.reports.recoveries import default_recoveries
from loantrail.reports.selection import (
    default_rate_by_band,
    feature_correlation,
    feature_discrimination,
)
from loantrail.streaming.features import (
    stream_delinquency_alerts,
    stream_latest_features,
    stream_monthly_features,
)
from loantrail.streaming.feeds import (
    stream_apply_corrections,
    stream_extract_intake,
    stream_load_monitor,
)

__all__ = [
    "active_contracts",
    "approx_feature_quantiles",
    "approx_window_customers",
    "balance_forecast",
    "balance_movement",
    "behaviour_segments",
    "bureau_class_gap",
    "cohort_at_root",
    "contract_history_gaps",
    "contract_terms_history",
    "contract_utilisation",
    "credit_class_migration",
    "cure_probability",
    "customer_feature_vector",
    "default_rate_by_band",
    "default_recoveries",
    "default_scorecard",
    "default_survival_curve",
    "default_term_structure",
    "delinquency_episodes",
    "dropped_exposure",
    "exposure_concentration",
    "feature_components",
    "feature_correlation",
    "feature_discrimination",
    "feature_long_table",
    "feature_profile",
    "feature_reconciliation",
    "feature_stability",
    "flag_onsets",
    "growth_gap_corrected",
    "lagged_growth",
    "late_row_impact",
    "linked_borrower_groups",
    "monthly_balance_payment",
    "monthly_credit_class",
    "monthly_delinquency",
    "monthly_ltv",
    "monthly_tenor",
    "monthly_utilisation",
    "observed_default_rates",
    "peer_percentile_ranks",
    "point_in_time_features",
    "points_scorecard",
    "portfolio_rollup",
    "prev_month_ratio",
    "rate_customers",
    "repeated_row_impact",
    "resume_interrupted_runs",
    "roll_rate_matrix",
    "run_requested_months",
    "stream_apply_corrections",
    "stream_delinquency_alerts",
    "stream_extract_intake",
    "stream_latest_features",
    "stream_load_monitor",
    "stream_monthly_features",
    "top_exposures",
    "trailing_balance_payment",
    "trailing_credit_class",
    "trailing_delinquency",
    "trailing_ltv",
    "trailing_utilisation",
    "unusual_behaviour",
    "vintage_curves",
]
