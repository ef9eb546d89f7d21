"""The view of loan snapshots shared by all jobs on a feature store."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from loantrail.functions.months import snapshot_date_not_in
from loantrail.operators.corrections import (
    LATEST_CORRECTION_COLUMNS,
    apply_corrections,
    winning_corrections,
)
from loantrail.sources.schemas import LOAN_COLUMNS
from loantrail.sources.slices import PartitionedTable
from loantrail.sources.store import FeatureStore

_MESSAGE_COLUMNS = {**LATEST_CORRECTION_COLUMNS, "issued_at": "timestamp_ntz"}


@dataclass(frozen=True)
class LoanBook:
    """Staged snapshots combined with the store's closed months and applied corrections.

    Both are persisted in the store and merged into ``staged`` on read, leaving the input unchanged.
    """

    store: FeatureStore
    staged: DataFrame

    @property
    def closed(self) -> PartitionedTable:
        return self.store.table("closed_snapshots", LOAN_COLUMNS, gather=False)

    @property
    def applied(self) -> PartitionedTable:
        """Table holding the latest correction for each corrected contract-month."""
        return self.store.table("applied_corrections", _MESSAGE_COLUMNS)

    def closed_months(self) -> set[date]:
        """Return the closed months, tracked in settings because a closed month may have no rows."""
        return set(
            map(date.fromisoformat, self.store.settings().get("closed_months", ()))
        )

    def close(self, month: date, snapshots_df: DataFrame) -> None:
        """Close the month with these snapshots, superseding its staged or previously closed rows."""
        self.closed.replace(snapshots_df, [month])
        self.store.remember(
            closed_months=sorted(map(str, self.closed_months() | {month}))
        )

    def uncorrected(self) -> DataFrame:
        if not (months := self.closed_months()):
            return self.staged
        return self.staged.filter(snapshot_date_not_in(months)).unionByName(
            self.closed.read(months)
        )

    def current(self) -> DataFrame:
        if not self.applied.slices():
            return self.uncorrected()
        return apply_corrections(self.uncorrected(), self.applied.read()).drop(
            "correction_id"
        )

    def messages(
        self, corrections: DataFrame, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Union new corrections with those already applied to ``months`` (default: all months)."""
        return corrections.selectExpr(*_MESSAGE_COLUMNS).unionByName(
            self.applied.read(months)
        )

    def winners(
        self, corrections: DataFrame, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Deduplicate ``messages``; a late-arriving correction never overwrites a newer one."""
        return winning_corrections(
            self.messages(corrections, months), issued_at="max(issued_at)"
        )
