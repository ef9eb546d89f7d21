"""The feature store: a root directory with one subdirectory per table maintained by the jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from loantrail.catalogue import FEATURES, MONTHLY_METRIC_NAMES, get_horizon_column_names
from loantrail.functions.arithmetic import PUBLISHED_RULES, Rules
from loantrail.sources import files
from loantrail.sources.schemas import Columns
from loantrail.sources.scratch import new_scratch_path
from loantrail.sources.slices import PartitionedTable

MONTH_KEY = {"customer_id": "bigint", "snapshot_date": "date"}
HORIZON_KEY = {**MONTH_KEY, "period_window": "int"}


class RulesMismatchError(ValueError):
    """Raised when a job would mix features calculated under different rules in one store."""


def feature_columns(names: Iterable[str]) -> dict[str, str]:
    return {name: FEATURES[name].data_type for name in names}


class FeatureStore:
    """Provides access to the tables and settings of a feature store.

    ``path`` defaults to a new, empty directory under the session's shared directory. It may also
    be another ``FeatureStore``, which lets jobs share that instance's cached row counts.
    """

    def __init__(self, spark: SparkSession, path: str | FeatureStore | None = None):
        self.spark = spark
        self._month_sizes: dict[tuple[date, str | None], int] = {}
        if isinstance(path, FeatureStore):
            path, self._month_sizes = path.path, path._month_sizes
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def table(
        self, name: str, columns: Columns, *partition_by: str, gather: bool = True
    ) -> PartitionedTable:
        """Return a table in the store, partitioned by ``snapshot_date`` by default."""
        path = f"{self.path}/{name}"
        return PartitionedTable(
            self.spark, path, columns, partition_by or ("snapshot_date",), gather
        )

    @property
    def monthly(self) -> PartitionedTable:
        return self.table(
            "features_1m",
            MONTH_KEY | feature_columns(MONTHLY_METRIC_NAMES),
            gather=False,
        )

    def count_monthly(self, months: Iterable[date]) -> int:
        """Count the rows for ``months``, caching each month's count until it is overwritten."""
        table, cache = self.monthly, self._month_sizes
        versions = {(month, table.any_file(month)) for month in months}
        if uncached := dict(versions - cache.keys()):
            counts = dict(
                table.read(uncached).groupBy("snapshot_date").count().collect()
            )
            cache.update(
                {
                    (month, file): counts.get(month, 0)
                    for month, file in uncached.items()
                }
            )
        return sum(cache[version] for version in versions)

    def horizon(self, months: int) -> PartitionedTable:
        columns = HORIZON_KEY | feature_columns(get_horizon_column_names(months))
        return self.table(f"features_{months}m", columns, gather=False)

    def settings(self) -> dict:
        """Return the store's latest settings, such as its calculation rules and closed months."""
        revision = self._revision()
        path = f"{self.path}/settings/{revision}.json"
        return json.loads(files.read(self.spark, path)) if revision else {}

    def remember(self, **updates: object) -> None:
        """Update settings atomically by writing a new revision."""
        current = self.settings()
        if current | updates != current:
            content = json.dumps(current | updates, indent=2).encode()
            file_name = f"{self._revision() + 1}.json"
            files.create(self.spark, f"{self.path}/settings", file_name, content)

    def rules(self, requested: Rules | None = None) -> Rules:
        """Return the stored rules, falling back to ``requested`` and then the published rules.

        Raises ``RulesMismatchError`` if the stored and requested rules differ, or if a rules
        migration is in progress.
        """
        settings = self.settings()
        if settings.get("switching_rules"):
            raise RulesMismatchError(
                f"{self.path} is between two sets of rules; finish the switch first"
            )
        if "rules" not in settings:
            return requested or PUBLISHED_RULES
        if requested and requested.written_out() != settings["rules"]:
            raise RulesMismatchError(
                f"{self.path} follows other rules: {settings['rules']}"
            )
        return Rules.from_written(settings["rules"])

    def adopt(self, requested: Rules | None) -> Rules:
        """Like ``rules``, but also persist the result. Used by jobs that write features."""
        rules = self.rules(requested)
        self.remember(rules=rules.written_out())
        return rules

    def _revision(self) -> int:
        names = files.names_in(self.spark, f"{self.path}/settings")
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )
