"""Peer comparison of customers within each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loantrail.functions.arithmetic import flag, cast_to_money
from loantrail.operators.borrowers import with_segment_and_region
from loantrail.operators.contracts import CUSTOMER_MONTH_KEY
from loantrail.operators.frames import aggregate, add_columns
from loantrail.operators.ranking import with_running_totals
from loantrail.operators.sizing import spread
from loantrail.plans.steps import FeatureSteps
from loantrail.sources.scratch import checkpoint
from loantrail.sources.tables import read_table

_RANKED_MEASURES = {
    "balance_rank": "d154",
    "payment_rank": "d123_d126",
    "dpd_rank": "d148",
}
_PEER_GROUP_KEY = ("snapshot_date", "segment")


def peer_percentile_ranks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute exact percent ranks by balance, payment and arrears within each month and segment.

    A customer's rank is the fraction of other customers in that month and segment with a smaller
    value. Ties share a rank. Nulls are neither ranked nor counted.
    """
    steps = FeatureSteps.open(spark, data_dir, store_dir)
    monthly_measures = steps.whole_history(
        list(_RANKED_MEASURES.values()), by_customer=False
    )
    customer_months = checkpoint(
        with_segment_and_region(
            monthly_measures, read_table(spark, data_dir, "borrowers")
        ).selectExpr(
            *CUSTOMER_MONTH_KEY,
            "segment",
            *(f"{cast_to_money(m)} AS {m}" for m in _RANKED_MEASURES.values()),
        )
    )
    feature_values = customer_months.selectExpr(
        *CUSTOMER_MONTH_KEY,
        "segment",
        f"posexplode(array({', '.join(_RANKED_MEASURES.values())})) AS (feature_no, value)",
    )
    # Keep the customer key on each value to avoid joining the ranks back. Most customers are not
    # overdue and so share one value; split ties by customer to avoid skew.
    ranked = with_running_totals(
        add_columns(feature_values, n=flag("value IS NOT NULL")),
        [*_PEER_GROUP_KEY, "feature_no"],
        ["value"],
        ["n"],
        split_ties_by="customer_id",
    )
    percent_rank_sql = "n_below / greatest(n_total - 1, 1)"
    return aggregate(
        spread(
            ranked,
            *CUSTOMER_MONTH_KEY,
            n_rows=len(_RANKED_MEASURES) * customer_months.count(),
        ),
        [*CUSTOMER_MONTH_KEY, "segment"],
        **{
            name: f"max({percent_rank_sql}) FILTER (WHERE feature_no = {index} AND n = 1)"
            for index, name in enumerate(_RANKED_MEASURES)
        },
    )
