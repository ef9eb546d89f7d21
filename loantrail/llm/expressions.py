"""SQL expression helpers for operators that run entirely in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Catalyst would recompute it for every use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through ``value``, which would otherwise evaluate it twice."""
    return explode_outer(array(value))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call and constant-folded before tasks run."""
    return from_json(lit(json.dumps(value)), data_type)
