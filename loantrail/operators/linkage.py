"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loantrail.operators.frames import aggregate
from loantrail.operators.skew import with_group_totals
from loantrail.sources.scratch import checkpoint


def build_star_edges(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Link each node to the smallest node in its group, forming a star to avoid all-pairs edges."""
    with_parent_df = with_group_totals(
        df, group_col, node_col, parent=("min", node_col)
    )
    return (
        with_parent_df.filter(f"{node_col} != parent")
        .selectExpr(f"{node_col} AS node", "parent")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Each input edge must have ``node > parent``. A component's smallest node has no output row.
    """
    links = checkpoint(links)
    while not _is_star_forest(links):
        links = checkpoint(_small_star(checkpoint(_large_star(links))))
    return links


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    degrees_df = aggregate(
        _symmetrise_edges(links), ["node"], links="count(*)", smallest="min(neighbour)"
    )
    return degrees_df.filter("smallest < node AND links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = with_group_totals(
        _symmetrise_edges(links), "node", "neighbour", low=("min", "neighbour")
    )
    larger_neighbours_df = neighbours_df.filter("neighbour > node")
    return larger_neighbours_df.selectExpr(
        "neighbour AS node", "least(node, low) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to the smallest of those parents."""
    parents_df = with_group_totals(links, "node", "parent", low=("min", "parent"))
    return parents_df.selectExpr(
        "if(parent = low, node, parent) AS node", "low AS parent"
    ).distinct()
