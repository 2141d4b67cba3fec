"""Keeping a table's own columns apart from those an operator adds on the way."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, names: Callable[[str], bool], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator(docs)`` with the columns that ``names`` picks under other names
    meanwhile."""
    aside = {c: f"own {i} {c}" for i, c in enumerate(docs.columns) if names(c)}
    return operator(docs.withColumnsRenamed(aside)).withColumnsRenamed({new: old for old, new in aside.items()})


def own_columns_apart(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators whose own working columns begin with an underscore: columns of the
    input that do so too are set aside, unless an argument names them."""

    @functools.wraps(operator)
    def run(docs: DataFrame, *args, **how) -> DataFrame:
        named = {*args, *how.values()}
        return set_aside(docs, lambda c: c.startswith("_") and c not in named, lambda rest: operator(rest, *args, **how))

    return run
