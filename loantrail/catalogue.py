"""Data dictionary with the published name, type and description of the 164 features."""

from __future__ import annotations

from typing import NamedTuple

HORIZONS = (3, 6, 9, 12)

MONEY = "decimal(28,2)"


class MonthlyMetric(NamedTuple):
    name: str
    data_type: str
    meaning: str


class HorizonMetric(NamedTuple):
    """A trailing-window metric, published under one column name per horizon."""

    names: tuple[str, str, str, str]
    data_type: str
    meaning: str

    @property
    def name(self) -> str:
        """The 3-month column name, used as the canonical name when horizons are stacked as rows."""
        return self.names[0]


# The columns of the monthly table, in published order.
MONTHLY_METRICS = (
    MonthlyMetric("d9", "double", "age of the oldest loan, in months"),
    MonthlyMetric("d11", "double", "longest remaining term, in months"),
    MonthlyMetric("d12", "double", "longest full term, in months"),
    MonthlyMetric("d1_d4", MONEY, "total average balance"),
    MonthlyMetric(
        "d32_d35", "bigint", "most days past due, among rows with both figures"
    ),
    MonthlyMetric(
        "d36_d39", "bigint", "fewest days past due, among rows with both figures"
    ),
    MonthlyMetric("ltv_ratio", "double", "amount disbursed over implied collateral"),
    MonthlyMetric("d43_d46", "int", "flag: overdue"),
    MonthlyMetric("d63", "int", "flag: over 10 days past due"),
    MonthlyMetric("d64", "int", "flag: over 30 days past due"),
    MonthlyMetric("d65", "int", "flag: over 60 days past due"),
    MonthlyMetric("d66", "int", "flag: over 90 days past due"),
    MonthlyMetric("d67_d70", "int", "flag: 1 to 10 days past due"),
    MonthlyMetric("d71_d74", "int", "flag: 11 to 30 days past due"),
    MonthlyMetric("d75_d78", "int", "flag: 31 to 60 days past due"),
    MonthlyMetric("d79_d82", "int", "flag: 61 to 90 days past due"),
    MonthlyMetric("d87_d90", "bigint", "worst debt class given by the lender"),
    MonthlyMetric("d91_d94", "int", "flag: bad debt by the bureau's class"),
    MonthlyMetric("d95_d98", "int", "flag: bad debt by the lender's class"),
    MonthlyMetric("d119_d122", "int", "flag: payment above balance"),
    MonthlyMetric("d123_d126", MONEY, "total payment"),
    MonthlyMetric("d127", "double", "utilisation: balance over credit limit"),
    MonthlyMetric("d140_d143", "int", "flag: utilisation above 80%"),
    MonthlyMetric("d144_d147", "int", "flag: utilisation above 100%"),
    MonthlyMetric(
        "d148", "bigint", "most days past due, also among rows with one figure"
    ),
    MonthlyMetric("d149", "double", "average balance over that of the month before"),
    MonthlyMetric("d150", "double", "payment over that of the month before"),
    MonthlyMetric("d154", MONEY, "total average balance"),
    MonthlyMetric("d155", "decimal(18,2)", "largest single balance"),
    MonthlyMetric("d156", "double", "payment over credit limit"),
    MonthlyMetric("d158", "bigint", "worst debt class given by the bureau"),
    MonthlyMetric("d159", "double", "payment over balance"),
)

# The columns of the 3, 6, 9 and 12-month tables, in published order.
HORIZON_METRICS = (
    HorizonMetric(("d1", "d2", "d3", "d4"), "double", "average balance"),
    HorizonMetric(("d5", "d6", "d7", "d8"), MONEY, "highest monthly average balance"),
    HorizonMetric(
        ("d19", "d18", "d17", "d16"), "double", "loan-to-value growth figure"
    ),
    HorizonMetric(("d23", "d22", "d21", "d20"), "double", "lowest payment over limit"),
    HorizonMetric(("d27", "d26", "d25", "d24"), "double", "highest payment over limit"),
    HorizonMetric(("d31", "d30", "d29", "d28"), "double", "average payment over limit"),
    HorizonMetric(
        ("d35", "d34", "d33", "d32"), "bigint", "days past due in the worst month"
    ),
    HorizonMetric(
        ("d39", "d38", "d37", "d36"), "bigint", "days past due in the best month"
    ),
    HorizonMetric(("d43", "d44", "d45", "d46"), "bigint", "months overdue"),
    HorizonMetric(
        ("d47", "d48", "d49", "d50"), "bigint", "months over 10 days past due"
    ),
    HorizonMetric(
        ("d51", "d52", "d53", "d54"), "bigint", "months over 30 days past due"
    ),
    HorizonMetric(
        ("d55", "d56", "d57", "d58"), "bigint", "months over 60 days past due"
    ),
    HorizonMetric(
        ("d59", "d60", "d61", "d62"), "bigint", "months over 90 days past due"
    ),
    HorizonMetric(
        ("d67", "d68", "d69", "d70"), "bigint", "months 1 to 10 days past due"
    ),
    HorizonMetric(
        ("d71", "d72", "d73", "d74"), "bigint", "months 11 to 30 days past due"
    ),
    HorizonMetric(
        ("d75", "d76", "d77", "d78"), "bigint", "months 31 to 60 days past due"
    ),
    HorizonMetric(
        ("d79", "d80", "d81", "d82"), "bigint", "months 61 to 90 days past due"
    ),
    HorizonMetric(
        ("d83", "d84", "d85", "d86"), "bigint", "worst debt class given by the bureau"
    ),
    HorizonMetric(
        ("d87", "d88", "d89", "d90"), "bigint", "worst debt class given by the lender"
    ),
    HorizonMetric(
        ("d91", "d92", "d93", "d94"), "bigint", "months in bad debt by the bureau"
    ),
    HorizonMetric(
        ("d95", "d96", "d97", "d98"), "bigint", "months in bad debt by the lender"
    ),
    HorizonMetric(
        ("d103", "d104", "d105", "d106"), "bigint", "longest run without growth"
    ),
    HorizonMetric(
        ("d107", "d108", "d109", "d110"), "double", "average payment over balance"
    ),
    HorizonMetric(
        ("d119", "d120", "d121", "d122"), "double", "share of months overpaid"
    ),
    HorizonMetric(
        ("d123", "d124", "d125", "d126"), "double", "share of months with a payment"
    ),
    HorizonMetric(("d128", "d129", "d130", "d131"), "double", "average utilisation"),
    HorizonMetric(("d132", "d133", "d134", "d135"), "double", "highest utilisation"),
    HorizonMetric(("d136", "d137", "d138", "d139"), "double", "lowest utilisation"),
    HorizonMetric(
        ("d140", "d141", "d142", "d143"), "double", "share of months above 80% use"
    ),
    HorizonMetric(
        ("d144", "d145", "d146", "d147"), "double", "share of months overdrawn"
    ),
    HorizonMetric(("d160", "d163", "d166", "d13"), "double", "highest loan-to-value"),
    HorizonMetric(("d161", "d164", "d167", "d14"), "double", "lowest loan-to-value"),
    HorizonMetric(("d162", "d165", "d168", "d15"), "double", "average loan-to-value"),
)

MONTHLY_METRIC_NAMES = tuple(metric.name for metric in MONTHLY_METRICS)
HORIZON_METRIC_NAMES = tuple(metric.name for metric in HORIZON_METRICS)
GROWTH_METRIC_NAMES = ("d19", "d103")
SUMMARY_METRIC_NAMES = tuple(
    name for name in HORIZON_METRIC_NAMES if name not in GROWTH_METRIC_NAMES
)


def get_horizon_column_names(horizon: int) -> tuple[str, ...]:
    """Return the metric column names for a horizon, in ``HORIZON_METRIC_NAMES`` order."""
    if horizon not in HORIZONS:
        raise ValueError(f"features are published for {HORIZONS} months, not {horizon}")
    return tuple(metric.names[HORIZONS.index(horizon)] for metric in HORIZON_METRICS)


# The 12-month features, used by most models and reports.
ANNUAL_HORIZON = 12
ANNUAL_METRIC_NAMES = get_horizon_column_names(ANNUAL_HORIZON)


class Feature(NamedTuple):
    period_window: int
    data_type: str
    meaning: str


FEATURES = {m.name: Feature(1, m.data_type, m.meaning) for m in MONTHLY_METRICS} | {
    name: Feature(horizon, metric.data_type, metric.meaning)
    for horizon in HORIZONS
    for name, metric in zip(get_horizon_column_names(horizon), HORIZON_METRICS)
}
