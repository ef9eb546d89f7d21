"""Small test corpora and helpers. All text, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

from loantrail.sources.tables import create_small_dataframe

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """row version doc_key key start spans kept found fingerprint removed line items codes
    features holder blob_id path risky offset""".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate deterministic pseudo-word text that differs for each seed."""
    rng = random.Random(seed)
    syllables = "an ber co dis en fa gor hi ka lo mer nu pe ros ta ve".split()
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_documents(spark, rows, partitions: int = 1):
    """Create a DataFrame from (doc_id, text) pairs, or from texts with ids assigned from zero."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    df = create_small_dataframe(spark, pairs, {"doc_id": "bigint", "text": "string"})
    return df.repartition(partitions) if partitions > 1 else df.coalesce(1)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII and very long texts."""
    return [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(1)),
        (None, generate_text(3)),
        (None, None),
        (-7, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "naïve 🙂 straße 東京\r\n" * 4),
        (5, generate_text(5, 30_000)),
        (6, "a" * 100_000),
        (2**62, generate_text(2)),
    ]


def edge_case_documents(spark):
    df = make_documents(spark, edge_case_rows(), partitions=2)
    return df.selectExpr(*(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS), "*")


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the selected columns of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())


def is_jvm_only_plan(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
