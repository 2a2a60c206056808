"""Evaluate expensive columns once.

Catalyst pushes a filter below the projection that computes the columns it
reads, substituting each column's full expression. For a column derived from
JSON parsing that means the payload is parsed again inside the predicate, and
the predicate can outgrow the code generator's method size limit. Passing the
computed columns through a one-row ``inline`` generator keeps them as plain
inputs to whatever runs above, while predicates on the other columns still
reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _q(name: str) -> str:
    return f"`{name}`"


def fence(df: DataFrame, computed: Sequence[str]) -> DataFrame:
    """``df`` with ``computed`` materialised per row; column order is kept."""
    computed = list(computed)
    columns = df.columns
    passthrough = [_q(c) for c in columns if c not in computed]
    inner = ", ".join(_q(c) for c in computed)
    fenced = df.selectExpr(*passthrough, f"inline(array(struct({inner})))")
    return fenced.selectExpr(*[_q(c) for c in columns])
