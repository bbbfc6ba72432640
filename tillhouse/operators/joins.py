"""Joins compatible with adaptive skew handling, and other helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sieve import SMALL_KEY_COUNT, prefilter_by_keys
from tillhouse.session import IN_FILTER_THRESHOLD, materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per key.

    Adaptive execution splits a skewed partition only when both sides come directly from a shuffle.
    A table that was just grouped or deduplicated on the join key is not shuffled again, so
    the hot key would stay in one task. Null-safe equality partitions by a derived expression, so
    both sides are shuffled and the split applies. Null keys still match nothing.
    """
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    return join_null_safe(df, lookup.where(keys_not_null), keys, how)


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in the materialized ``lookup`` table.

    ``df`` is filtered during the scan: by a broadcast join if ``lookup`` is small, otherwise by a Bloom filter.
    """
    lookup_keys = lookup.select(*keys).distinct()
    if lookup.count() <= SMALL_KEY_COUNT:
        return lookup_join(df, F.broadcast(lookup_keys), keys, "left_semi")
    candidates, _ = prefilter_by_keys(df, lookup, keys)
    return lookup_join(candidates, lookup_keys, keys, "left_semi")


def build_pushdown_filter(values: DataFrame) -> Column | None:
    """Build an IN predicate for Parquet pushdown from one column's non-null values; ``None`` if there are too many."""
    distinct_values = [
        row[0]
        for row in values.dropna().distinct().limit(IN_FILTER_THRESHOLD + 1).collect()
    ]
    return (
        F.col(*values.columns).isin(distinct_values)
        if len(distinct_values) <= IN_FILTER_THRESHOLD
        else None
    )


def filter_by_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Filter ``df`` by one column's values using predicate pushdown, falling back to :func:`semi_join`."""
    predicate = build_pushdown_filter(values)
    return (
        semi_join(df, values, values.columns)
        if predicate is None
        else df.where(predicate)
    )


def anti_join(
    df: DataFrame, log: DataFrame, keys: Sequence[str], sorted_by: str | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``log``, without shuffling the whole log for each small batch.

    If the log's files are ``sorted_by`` one of the keys, predicate pushdown lets a small batch skip irrelevant pages.
    """
    df = materialize(df)
    if (
        sorted_by in keys
        and (predicate := build_pushdown_filter(df.select(sorted_by))) is not None
    ):
        log = log.where(predicate)
    return lookup_join(
        df, semi_join(log.select(*keys), df, keys).distinct(), keys, "left_anti"
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the row-level changes from ``before`` to ``after``; both must have one row per ``key``.

    ``change`` is ``insert``, ``update`` or ``delete``. The columns of ``after`` hold the new values,
    or the old ones for a delete, and the struct ``previous`` holds the old values, if any.
    """
    value_columns = [column for column in after.columns if column not in key]
    old = before.select(*key, F.struct(*value_columns).alias("previous"))
    new = after.select(*key, F.struct(*value_columns).alias("_next"))
    return (
        join_null_safe(old, new, key, "full")
        .where("NOT previous <=> _next")
        .selectExpr(
            *(
                c if c in key else f"coalesce(_next, previous).{c} AS {c}"
                for c in after.columns
            ),
            "CASE WHEN previous IS NULL THEN 'insert' WHEN _next IS NULL THEN 'delete'"
            " ELSE 'update' END AS change",
            "previous",
        )
    )
