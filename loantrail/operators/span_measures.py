"""SQL definitions of the 33 trailing measures: span aggregates and result expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from loantrail.functions.arithmetic import Rules, flag
from loantrail.functions.months import month_number

# Maps each measure to its statistic and monthly input column. Averages and shares divide by the
# full span length, regardless of how many months the customer was active.
_STATISTICS = {
    # Balances and payments
    "d1": ("average", "d1_d4"),
    "d5": ("max", "d1_d4"),
    "d107": ("average", "d159"),
    "d119": ("share", "overpaid"),
    "d123": ("share", "paid"),
    # Credit limit utilisation
    "d23": ("min", "d156"),
    "d27": ("max", "d156"),
    "d31": ("average", "d156"),
    "d128": ("average", "d127"),
    "d132": ("max", "d127"),
    "d136": ("min", "d127"),
    "d140": ("share", "d140_d143"),
    "d144": ("share", "d144_d147"),
    # Arrears
    "d35": ("max", "d148"),
    "d39": ("min", "d148"),
    "d43": ("count", "d43_d46"),
    "d47": ("count", "d63"),
    "d51": ("count", "d64"),
    "d55": ("count", "d65"),
    "d59": ("count", "d66"),
    "d67": ("count", "d67_d70"),
    "d71": ("count", "d71_d74"),
    "d75": ("count", "d75_d78"),
    "d79": ("count", "d79_d82"),
    # Debt classes
    "d83": ("max", "d158"),
    "d87": ("max", "d87_d90"),
    "d91": ("count", "d91_d94"),
    "d95": ("count", "d95_d98"),
    # Loan-to-value
    "d160": ("max", "ltv_ratio"),
    "d161": ("min", "ltv_ratio"),
    "d162": ("average", "ltv_ratio"),
    # Growth. In a "holding" month, the average balance is at least that of the previous month.
    "d19": ("growth", "ltv_growth"),
    "d103": ("longest_gap", "holding_bit"),
    "holding_months": ("holding_count", "holding_bit"),
}

# Maps each derived input column to the stored monthly measure it is computed from.
_DERIVED_FROM = {
    "overpaid": "d159",
    "paid": "d123_d126",
    "ltv_growth": "ltv_ratio",
    "holding_bit": "d149",
}
_DERIVED_FLAGS = {"overpaid": flag("d159 > 1"), "paid": flag("d123_d126 > 0")}

# Holding months are stored in a bigint bitmask, indexed by month number modulo the word size.
_WORD_BITS = 64


def get_required_monthly_measures(measures: Iterable[str]) -> list[str]:
    """Return the monthly measures that the given trailing measures depend on."""
    input_cols = [_STATISTICS[name][1] for name in measures]
    if "ltv_growth" in input_cols:
        input_cols.append("holding_bit")
    return list(
        dict.fromkeys(
            _DERIVED_FROM.get(input_col, input_col) for input_col in input_cols
        )
    )


class SpanMeasureSql:
    """Build the three stages of SQL that compute measures over spans of the given lengths.

    ``values`` are added to each monthly row, ``aggregates`` run over a span's rows, and ``result``
    derives the final measure. Growth also requires last month's loan-to-value as ``ltv_before``.

    A sliding window re-evaluates every aggregate for each row. Flag counters are therefore
    bit-packed into one bigint, each just wide enough for the longest span, so one sum replaces
    fifteen.
    """

    def __init__(self, names: Sequence[str], lengths: Iterable[int], rules: Rules):
        self.names = list(names)
        self.lengths = sorted(set(lengths))
        self._rules = rules
        if not self.lengths or self.lengths[0] < 1:
            raise ValueError(
                f"spans must be at least one month long, not {self.lengths}"
            )
        self.values: dict[str, str] = {}
        self.aggregates: dict[str, str] = {}
        self._counters = 0
        self._results = {name: self._define(*_STATISTICS[name]) for name in self.names}

    def result(self, name: str, length: int | str, suffix: str = "") -> str:
        """Return the measure's SQL for the given span length and aggregate column suffix."""
        return self._results[name].format(length=length, suffix=suffix)

    def _define(self, statistic: str, input_col: str) -> str:
        match statistic:
            case "min" | "max":
                return self._aggregate(statistic, input_col)
            case "average":
                return f"double({self._aggregate('sum', input_col)}) / {{length}}"
            case "count":
                return self._count(input_col)
            case "share":
                return f"{self._count(input_col)} / {{length}}"
            case "growth":
                self.values[input_col] = self._rules.growth("ltv_ratio", "ltv_before")
                factor = (
                    f"(bit_count({self._holding()}) + 2)"
                    if self._rules.growth_factor
                    else 1
                )
                return f"{factor} * {self._define('average', input_col)}"
            case "holding_count":
                return f"bigint(bit_count({self._holding()}))"
            case _:
                return _longest_gap_sql(self._holding(), "{length}")

    def _aggregate(self, func: str, input_col: str) -> str:
        self.aggregates[f"{func}_{input_col}"] = f"{func}({input_col})"
        return f"{func}_{input_col}{{suffix}}"

    def _count(self, input_col: str) -> str:
        bit_width = self.lengths[-1].bit_length()
        word_index, slot = divmod(self._counters, (_WORD_BITS - 1) // bit_width)
        self._counters += 1
        packed_col = f"flags_{word_index}"
        shift = slot * bit_width
        counter_expr = (
            f"shiftleft(bigint({_DERIVED_FLAGS.get(input_col, input_col)}), {shift})"
        )
        self.values[packed_col] = (
            f"{self.values.get(packed_col, '0L')} | {counter_expr}"
        )
        return f"(shiftright({self._aggregate('sum', packed_col)}, {shift}) & {2**bit_width - 1})"

    def _holding(self) -> str:
        if self.lengths[-1] > _WORD_BITS:
            raise ValueError(
                f"growth and gaps span 1 to {_WORD_BITS} months, not {self.lengths}"
            )
        bit_index = f"{month_number('snapshot_date')} % {_WORD_BITS}"
        self.values["holding_bit"] = f"if(d149 >= 1, shiftleft(1L, {bit_index}), 0L)"
        return self._aggregate("bit_or", "holding_bit")


def _longest_gap_sql(bitmask: str, length: str) -> str:
    """Build SQL for the longest run of 0s in the span's holding-month bit string, e.g. 010011."""
    start_bit = f"pmod({month_number('snapshot_date')} - {length} + 1, {_WORD_BITS})"
    rotated = f"shiftrightunsigned({bitmask}, {start_bit}) | shiftleft({bitmask}, {_WORD_BITS} - {start_bit})"
    return f"bigint(length(array_max(split(lpad(bin({rotated}), {length}, '0'), '1'))))"
