"""Exactly-once table updates from a stream that may revise any month.

Rows can be arbitrarily late, so no watermark could evict streaming state. The jobs keep state in a
*ledger* instead: a Parquet table of totals per key, partitioned by date and key hash. A micro-batch
is merged only into the affected partitions, so its cost does not depend on how many came before.

Each partition has two copies, versioned by batch ID, and a batch overwrites the older one. The
previous state therefore remains intact if a batch fails, and a replay restarts from it without
data loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loantrail.operators.frames import add_columns
from loantrail.operators.skew import semi_join
from loantrail.sources import files
from loantrail.sources.scratch import checkpoint
from loantrail.sources.slices import PartitionValue, PartitionedTable
from loantrail.sources.store import FeatureStore
from loantrail.sources.tables import create_small_dataframe

DEFAULT_BUCKETS = 4

# Maps each partition to {copy number: ID of the batch that wrote it}.
_PartitionVersions = Mapping[tuple, Mapping[int, int]]


def hash_bucket_sql(store: FeatureStore, key: str, buckets: int | None) -> str:
    """Return SQL for a key's hash bucket. A store's first stream fixes its bucket count."""
    num_buckets = store.settings().get("buckets", buckets or DEFAULT_BUCKETS)
    if num_buckets < 1 or buckets not in (None, num_buckets):
        raise ValueError(
            f"{store.path} needs a positive number of buckets and keeps it: {num_buckets}"
        )
    store.remember(buckets=num_buckets)
    return f"int(pmod(xxhash64({key}), {num_buckets}))"


class Ledger:
    """A state table holding the per-key totals of a stream.

    ``merge`` must aggregate to one row per key and give the same result when applied in stages.
    If it also co-locates each partition's rows, ``gather`` can be disabled to skip the rebalance.
    """

    def __init__(
        self,
        store: FeatureStore,
        name: str,
        template_df: DataFrame,
        slice_by: tuple[str, ...],
        merge: Callable[[DataFrame], DataFrame],
        gather: bool = True,
    ):
        self.slice_by, self.merge = slice_by, merge
        self.columns = dict(merge(template_df).dtypes)
        versioned_columns = {**self.columns, "copy": "int", "batch_id": "bigint"}
        self.table = store.table(
            f"streams/{name}", versioned_columns, *slice_by, "copy", gather=gather
        )

    def slices(self) -> set[PartitionValue]:
        return replace(self.table, slice_by=self.slice_by).slices()

    def receive(self, batch_df: DataFrame, batch_id: int) -> MicroBatch | None:
        """Aggregate a micro-batch without writing it to the ledger. Return None if it is empty."""
        totals_df = checkpoint(self.merge(batch_df))
        partitions = set(
            map(tuple, totals_df.select(*self.slice_by).distinct().collect())
        )
        return (
            MicroBatch(self, batch_id, totals_df, self.stamps(partitions, batch_id))
            if partitions
            else None
        )

    def stamps(self, partitions: Iterable[tuple], batch_id: int) -> _PartitionVersions:
        versions: dict[tuple, dict[int, int]] = {
            partition: {} for partition in partitions
        }
        copies_df = self.table.read(
            (*partition, copy) for partition in versions for copy in (0, 1)
        )
        versions_df = copies_df.select(*self.slice_by, "copy", "batch_id").distinct()
        for *partition, copy, stored_batch_id in versions_df.collect():
            if stored_batch_id > batch_id:
                raise RuntimeError(
                    f"batch {batch_id} would count twice in {self.table.path}"
                )
            versions[tuple(partition)][copy] = stored_batch_id
        return versions


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's aggregated ``totals`` and the ledger partitions that it affects."""

    ledger: Ledger
    batch_id: int
    totals: DataFrame
    stamps: _PartitionVersions

    @property
    def slices(self) -> set[tuple]:
        return set(self.stamps)

    @property
    def replayed(self) -> bool:
        """Whether a previous attempt already wrote this batch to the ledger."""
        return any(self.batch_id in copies.values() for copies in self.stamps.values())

    def keys(self, *columns: str) -> DataFrame:
        return self.totals.select(*columns).distinct()

    def before(self, partitions: Iterable[tuple] = ()) -> DataFrame:
        """Return the totals before this batch, for the affected partitions plus ``partitions``."""
        versions = self.stamps
        if extra_partitions := set(partitions) - self.slices:
            versions = {
                **versions,
                **self.ledger.stamps(extra_partitions, self.batch_id),
            }
        current_copies = (
            (*partition, self._current(copies))
            for partition, copies in versions.items()
        )
        return self.ledger.table.read(current_copies).select(*self.ledger.columns)

    def after(
        self, partitions: Iterable[tuple] = (), keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``before`` totals, optionally filtered to ``keys``, merged with this batch."""
        previous_df = self.before(partitions)
        if not previous_df.inputFiles():
            return self.totals
        previous_df = previous_df if keys is None else semi_join(previous_df, keys)
        return self.ledger.merge(previous_df.unionByName(self.totals))

    def record(self) -> None:
        """Write the updated totals to the inactive copies, which ``before`` does not read."""
        ledger = self.ledger
        inactive_copies = [
            (*partition, int(self._current(copies) == 0))
            for partition, copies in self.stamps.items()
        ]
        columns = {name: ledger.table.columns[name] for name in ledger.table.slice_by}
        targets_df = broadcast(
            create_small_dataframe(ledger.table.spark, inactive_copies, columns)
        )
        updated_df = self.after().join(targets_df, list(ledger.slice_by))
        ledger.table.replace(add_columns(updated_df, batch_id=str(self.batch_id)))

    def _current(self, copies: Mapping[int, int]) -> int | None:
        previous_copies = (
            copy
            for copy, stored_batch_id in copies.items()
            if stored_batch_id < self.batch_id
        )
        return max(previous_copies, key=copies.get, default=None)


def make_refresh_handler(
    ledger: Ledger, table: PartitionedTable, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that updates the ledger and refreshes the affected table partitions.

    Each table partition must depend only on the matching ledger partition.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch := ledger.receive(batch_df, batch_id):
            batch.record()
            table.replace(transform(batch.after()), batch.slices)

    return process_batch


def consume_available(
    stream_df: DataFrame,
    store: FeatureStore,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop.

    The stream's checkpoint is stored alongside its ledgers, whose names start with ``<name>/``.
    """
    stream_dir = f"{store.path}/streams/{name}"
    if files.exists(store.spark, stream_dir) and not files.exists(
        store.spark, f"{stream_dir}/offsets"
    ):
        raise RuntimeError(f"{stream_dir} has lost its offsets; rows would count twice")
    query = (
        stream_df.writeStream.foreachBatch(batch_handler)
        .option("checkpointLocation", f"{stream_dir}/offsets")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
