"""Vector arithmetic on fixed-length ``array<double>`` columns, unrolled per dimension.

Unrolling keeps every expression inside whole-stage code generation, which
higher-order functions such as ``aggregate`` or ``zip_with`` would leave. The
unrolled expressions are written as SQL text and parsed once, which builds
them in one call instead of one call per arithmetic node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """Exact SQL text for a finite double (shortest repr plus the ``D`` suffix)."""
    v = float(value)
    if not math.isfinite(v):
        raise ValueError(f"centre coordinates must be finite, got {v!r}")
    return f"{v!r}D"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def squared_distance_sql(features: str, center: Sequence[float]) -> str:
    """SQL text: squared Euclidean distance between array column ``features`` and a point."""
    col = _quoted(features)
    terms = [f"(({col}[{d}] - {double_literal(c)}) * ({col}[{d}] - {double_literal(c)}))"
             for d, c in enumerate(center)]
    return " + ".join(terms) if terms else "0.0D"


def squared_distance(features: str, center: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a literal point."""
    return F.expr(squared_distance_sql(features, center))


def squared_distance_columns(a: Column, b: Column, dims: int) -> Column:
    """Squared Euclidean distance between two array columns of ``dims`` values."""
    total = None
    for d in range(dims):
        diff = a.getItem(d) - b.getItem(d)
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def nearest(features: str, centers: Sequence[Sequence[float]]) -> Column:
    """``struct(distance, cluster)`` of the nearest centre; ties go to the lower index.

    ``least`` over structs compares the distance first, then the index.
    """
    candidates = [f"named_struct('distance', {squared_distance_sql(features, c)}, 'cluster', {i})"
                  for i, c in enumerate(centers)]
    if not candidates:
        raise ValueError("at least one centre is needed")
    text = candidates[0] if len(candidates) == 1 else "least(" + ", ".join(candidates) + ")"
    return F.expr(text)
