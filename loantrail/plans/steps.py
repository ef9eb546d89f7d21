"""Reusable pipeline steps for the feature store jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loantrail.catalogue import (
    GROWTH_METRIC_NAMES,
    HORIZONS,
    MONTHLY_METRIC_NAMES,
    HORIZON_METRIC_NAMES,
)
from loantrail.functions.arithmetic import PUBLISHED_RULES, Rules
from loantrail.functions.months import snapshot_date_in, snapshot_date_not_in
from loantrail.operators.contracts import (
    CUSTOMER_MONTH_KEY,
    filter_active_rows,
    collect_snapshot_dates,
)
from loantrail.operators.frames import union
from loantrail.operators.monthly import (
    MONTH_ON_MONTH,
    SINGLE_MONTH_NAMES,
    compute_monthly_measures,
    with_month_on_month,
)
from loantrail.operators.sizing import spread
from loantrail.operators.span_measures import get_required_monthly_measures
from loantrail.operators.trailing import (
    compute_rolling_measures,
    compute_trailing_measures,
    to_published_names,
    to_stacked_names,
    build_vectors_at,
)
from loantrail.periods import Span, months_ending, shift_months
from loantrail.plans.book import LoanBook
from loantrail.session import run_concurrently
from loantrail.sources.scratch import cached, checkpoint
from loantrail.sources.store import FeatureStore
from loantrail.sources.tables import read_snapshots

# Each task buffers its monthly rows in two aggregation hash tables, a window sort and a write sort.
_IN_MEMORY_COPIES = 4


def spans_at(root: date, lengths: Iterable[int] = HORIZONS) -> list[Span]:
    return [Span(root, length) for length in lengths]


def months_within(spans: Iterable[Span]) -> set[date]:
    return {month for root, length in spans for month in months_ending(root, length)}


def get_required_months(spans: Iterable[Span]) -> set[date]:
    """Return the input months for the spans: those they cover plus the month before each span."""
    return shift_months(months_within(spans), [-1, 0])


@dataclass(frozen=True)
class FeatureSteps:
    """Builds feature store tables from a DataFrame of loan snapshots, regardless of its source."""

    store: FeatureStore
    snapshots: DataFrame
    rules: Rules = PUBLISHED_RULES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | FeatureStore | None,
        rules: Rules | None = None,
        source_table: str | None = None,
    ) -> FeatureSteps:
        """Create steps using the store's current view of the snapshots and its calculation rules."""
        store = FeatureStore(spark, store_dir)
        loan_book = LoanBook(store, read_snapshots(spark, data_dir, source_table))
        return cls(store, loan_book.current(), store.rules(rules))

    @classmethod
    def for_writing(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | FeatureStore | None,
        rules: Rules | None = None,
        source_table: str | None = None,
    ) -> FeatureSteps:
        """Like ``open``, but also persist the calculation rules if the store has none yet."""
        steps = cls.open(spark, data_dir, store_dir, rules, source_table)
        steps.store.adopt(steps.rules)
        return steps

    def derive_months(self, months: Iterable[date]) -> DataFrame:
        """Compute monthly rows from the snapshots, with ratios against the stored previous month.

        A missing previous month is computed as well, so results do not depend on run order.
        """
        months = set(months)
        return self._derive(months | self.unstored(shift_months(months, [-1]))).filter(
            snapshot_date_in(months)
        )

    def replace_months(self, months: Iterable[date]) -> None:
        """Run the monthly step for these months in one pass, overwriting existing partitions."""
        if months := set(months):
            self.store.monthly.replace(self.derive_months(months), months)

    def unstored(self, months: Iterable[date]) -> set[date]:
        return set(months) - self.store.monthly.slices()

    def fill_months(self, months: Iterable[date]) -> None:
        """Backfill any of these months that are missing from the monthly table."""
        self.replace_months(self.unstored(months))

    def history(
        self,
        months: Iterable[date],
        by_customer: bool = True,
        rows_per_input: int = 1,
        for_growth: bool = True,
    ) -> DataFrame:
        """Read stored monthly rows and compute any missing months without persisting them.

        Each preceding month is included as a growth baseline, possibly without its own ratios.
        With ``for_growth=False``, it is included only if computed for the next month's ratios.
        Callers with no per-customer window can set ``by_customer=False`` to skip repartitioning.
        Callers that sort several copies of each row on write can set ``rows_per_input`` to get
        smaller tasks.
        """
        required_months = shift_months(months, [0])
        copies = _IN_MEMORY_COPIES + rows_per_input - 1
        if for_growth:
            required_months |= shift_months(required_months, [-1])
        else:
            required_months |= self.unstored(
                shift_months(self.unstored(required_months), [-1])
            )
        stored_df = self.store.monthly.read(required_months)
        missing_months = self.unstored(required_months)
        monthly_df = (
            stored_df.unionByName(self._derive(missing_months, copies))
            if missing_months
            else stored_df
        )
        return (
            self._by_customer(
                monthly_df, required_months - missing_months, missing_months, copies
            )
            if by_customer
            else monthly_df
        )

    def whole_history(
        self, measures: Sequence[str] = MONTHLY_METRIC_NAMES, by_customer: bool = True
    ) -> DataFrame:
        """Return the selected measures for all months, computing any months not yet stored."""
        if not (stored_months := self.store.monthly.slices()):
            return compute_monthly_measures(
                filter_active_rows(self.snapshots), measures, self.rules
            )
        months = stored_months | self._active_months_besides(stored_months)
        return self.history(months, by_customer).selectExpr(
            *CUSTOMER_MONTH_KEY, *measures
        )

    def measure(
        self, spans: Iterable[Span], measures: Sequence[str] = HORIZON_METRIC_NAMES
    ) -> DataFrame:
        """Compute trailing measures in stacked format, one row per customer and span."""
        spans = list(spans)
        for_growth = any(name in GROWTH_METRIC_NAMES for name in measures)
        monthly_df = self.history(months_within(spans), for_growth=for_growth)
        return compute_trailing_measures(monthly_df, spans, measures, self.rules)

    def vectors(self, root: date) -> DataFrame:
        """Return all features in wide format for customers active in the reporting month."""
        return build_vectors_at(
            self.history(months_within(spans_at(root))), root, self.rules
        )

    def publish(self, spans: Iterable[Span]) -> None:
        """Overwrite the spans' horizon table partitions using one pass over the monthly rows."""
        spans = list(spans)
        roots_by_horizon = _roots_by_horizon(spans)
        stacked_df = (
            checkpoint(self.measure(spans))
            if len(roots_by_horizon) > 1
            else self.measure(spans)
        )
        writes = [
            partial(
                self.store.horizon(horizon).replace,
                to_published_names(stacked_df, horizon),
                roots_by_horizon[horizon],
            )
            for horizon in roots_by_horizon
        ]
        run_concurrently(self.store.spark, writes)

    def published(self, spans: Iterable[Span] | None = None) -> DataFrame:
        """Read the stored horizon rows for ``spans`` (default: all) in stacked format."""
        roots_by_horizon = (
            dict.fromkeys(HORIZONS) if spans is None else _roots_by_horizon(spans)
        )
        return union(
            to_stacked_names(
                self.store.horizon(horizon).read(roots_by_horizon.get(horizon, ())),
                horizon,
            )
            for horizon in HORIZONS
        )

    def rebuild_monthly(self) -> None:
        """Recompute and overwrite the entire monthly table."""
        monthly_df = compute_monthly_measures(
            filter_active_rows(self.snapshots), rules=self.rules
        )
        self.store.monthly.replace_all(monthly_df)

    def rebuild_horizons(self) -> None:
        """Recompute and overwrite all horizon tables from the stored monthly table."""
        months = self.store.monthly.slices()
        self._roll_horizons(
            {
                horizon: months | self.store.horizon(horizon).slices()
                for horizon in HORIZONS
            }
        )

    def complete_monthly(self) -> None:
        """Backfill every month that has active rows but is missing from the monthly table."""
        self.replace_months(self._active_months_besides(self.store.monthly.slices()))

    def complete_horizons(self, horizons: Iterable[int] = HORIZONS) -> None:
        """Backfill months present in the monthly table but missing from a horizon table."""
        months = self.store.monthly.slices()
        self._roll_horizons(
            {
                horizon: months - self.store.horizon(horizon).slices()
                for horizon in horizons
            }
        )

    def _active_months_besides(self, stored_months: set[date]) -> set[date]:
        """Find missing active months. The scan skips stored ones, so it is cheap on a complete store."""
        return collect_snapshot_dates(
            filter_active_rows(
                self.snapshots.filter(snapshot_date_not_in(stored_months))
            )
        )

    def _active_in(self, months: set[date]) -> DataFrame:
        return filter_active_rows(self.snapshots.filter(snapshot_date_in(months)))

    def _by_customer(
        self,
        monthly_df: DataFrame,
        stored_months: set[date],
        derived_months: set[date],
        copies: int,
    ) -> DataFrame:
        """Repartition by customer, unless all rows are derived and so already partitioned that way.

        Partitions are sized by counting snapshots, to avoid computing the derived rows twice.
        """
        if not stored_months:
            return monthly_df
        n_rows = self.store.count_monthly(stored_months)
        if derived_months:
            n_rows += self._active_in(derived_months).count()
        return spread(monthly_df, "customer_id", n_rows=n_rows, copies=copies)

    def _derive(self, months: set[date], copies: int = _IN_MEMORY_COPIES) -> DataFrame:
        """Compute monthly measures, with ratios where the previous month is in ``months`` or stored."""
        active_df = self._active_in(months)
        stored_months = self.store.monthly.slices(shift_months(months, [-1]) - months)
        previous_df = self.store.monthly.read(stored_months)
        monthly_df = compute_monthly_measures(
            active_df, SINGLE_MONTH_NAMES, self.rules, copies
        ).unionByName(
            previous_df.select(*CUSTOMER_MONTH_KEY, *MONTH_ON_MONTH.values()),
            allowMissingColumns=True,
        )
        monthly_df = self._by_customer(monthly_df, stored_months, months, copies)
        with_ratios_df = with_month_on_month(monthly_df, rules=self.rules).filter(
            snapshot_date_in(months)
        )
        return with_ratios_df.selectExpr(*CUSTOMER_MONTH_KEY, *MONTHLY_METRIC_NAMES)

    def _roll_horizons(self, roots_by_horizon: Mapping[int, set[date]]) -> None:
        """Overwrite multiple partitions of each horizon table using sliding windows.

        Each table is written separately and computes only its own window over the stored monthly
        rows. The input is shuffled by customer once for all tables; the results are not shuffled.
        """
        if not (
            horizons := [
                horizon for horizon in roots_by_horizon if roots_by_horizon[horizon]
            ]
        ):
            return
        inputs_df = self.store.monthly.read().select(
            *CUSTOMER_MONTH_KEY, *get_required_monthly_measures(HORIZON_METRIC_NAMES)
        )
        monthly_df = spread(inputs_df, "customer_id").sortWithinPartitions(
            *CUSTOMER_MONTH_KEY
        )

        def write_horizon(horizon: int) -> None:
            stacked_df = compute_rolling_measures(
                monthly_df, [horizon], rules=self.rules
            )
            horizon_df = to_published_names(stacked_df, horizon).filter(
                snapshot_date_in(roots_by_horizon[horizon])
            )
            self.store.horizon(horizon).replace(horizon_df, roots_by_horizon[horizon])

        with cached(monthly_df) if len(horizons) > 1 else nullcontext():
            run_concurrently(
                self.store.spark,
                [partial(write_horizon, horizon) for horizon in horizons],
            )


def _roots_by_horizon(spans: Iterable[Span]) -> dict[int, set[date]]:
    roots_by_horizon: dict[int, set[date]] = {}
    for root, length in spans:
        roots_by_horizon.setdefault(length, set()).add(root)
    return roots_by_horizon
