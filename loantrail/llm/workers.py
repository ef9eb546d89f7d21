"""Limit Python worker memory usage, since Spark reuses workers across operators."""

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and the C heap otherwise retain peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
