"""Exact row numbers, running totals and quantiles without a window over a whole table or group.

``ROW_NUMBER() OVER (ORDER BY ...)`` and similar window functions sort everything in one task. These operators
sort range partitions in parallel instead, then offset each partition by the total of the preceding ones.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import broadcast_if_small, materialize

ROWS_PER_SLICE = 1_000_000

# monotonically_increasing_id() puts the row index in the lower 33 bits and the partition id in the upper bits.
_RANGE_ID_EXPR = "int(shiftright(_address, 33))"
_INDEX_IN_RANGE_EXPR = f"(_address & {2**33 - 1})"


def top_rows(
    df: DataFrame, name: str, order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows, numbered from 1. Each task keeps only its local top N during the scan."""
    rank = F.row_number().over(Window.orderBy(*order)).alias(name)
    return df.orderBy(*order).limit(count).select(rank, "*")


def _materialize_sorted_ranges(
    df: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    """Add a row id, ``_address``, that follows ``order``, and materialize it so it is stable across retries."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(df.withColumn("_address", F.monotonically_increasing_id()))
    return indexed.selectExpr("*", f"{_RANGE_ID_EXPR} AS _range")


def _with_carry(ranges: DataFrame, agg_expr: str) -> DataFrame:
    """Add ``_carry``, the sum of ``agg_expr`` over all preceding range partitions.

    Only one value per shuffle partition is collected and inlined in the plan, regardless of table size.
    """
    totals = ranges.groupBy("_range").agg(F.expr(agg_expr).alias("total"))
    range_totals = dict(totals.collect())
    offsets = accumulate(
        (
            range_totals.get(range_id, 0)
            for range_id in range(max(range_totals, default=0))
        ),
        initial=0,
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        ArrayType(totals.schema["total"].dataType)
    )
    return ranges.withColumn("_carry", offset_array[F.col("_range")])


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str | Column] = ()
) -> DataFrame:
    """Add consecutive row numbers from 1, following ``order`` or, if omitted, the existing row order."""
    ranges = _with_carry(_materialize_sorted_ranges(df, order), "count(*)")
    return ranges.selectExpr(
        *df.columns, f"_carry + {_INDEX_IN_RANGE_EXPR} + 1 AS {name}"
    )


def with_running_total(
    df: DataFrame, name: str, value_expr: str, order: Sequence[str | Column]
) -> DataFrame:
    """Add the cumulative sum of the SQL expression ``value_expr``, including the current row."""
    ranges = _with_carry(
        _materialize_sorted_ranges(df, order), f"ifnull(sum({value_expr}), 0)"
    )
    local_sum = (
        f"ifnull(sum({value_expr}) OVER (PARTITION BY _range ORDER BY _address), 0)"
    )
    return ranges.selectExpr(*df.columns, f"_carry + {local_sum} AS {name}")


def with_group_row_number(
    df: DataFrame,
    name: str,
    group: str,
    position: str,
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number each group's rows from 1, ordered by the ``position`` column from :func:`with_row_number`.

    ``minima`` maps output names to columns whose per-group minimum is added. Rows with a null group
    get nulls. Groups are ranked in bounded slices of the global order, so large groups do not cause skew.
    """
    minima = minima or {}
    sliced = df.selectExpr("*", f"{position} DIV {ROWS_PER_SLICE} AS _slice")
    slice_stats = (
        sliced.where(f"{group} IS NOT NULL")
        .groupBy(group, "_slice")
        .agg(
            F.expr("count(*) AS _rows"),
            *(F.min(column).alias(alias) for alias, column in minima.items()),
        )
        .selectExpr(
            group,
            "_slice",
            f"sum(_rows) OVER (PARTITION BY {group} ORDER BY _slice) - _rows AS _carry",
            *(
                f"min({alias}) OVER (PARTITION BY {group}) AS {alias}"
                for alias in minima
            ),
        )
    )
    local_row_number = (
        f"row_number() OVER (PARTITION BY {group}, _slice ORDER BY {position})"
    )
    return sliced.join(slice_stats, [group, "_slice"], "left").selectExpr(
        *df.columns, f"_carry + {local_row_number} AS {name}", *minima
    )


def median_by_group(
    df: DataFrame, name: str, group: Sequence[str], value_column: str
) -> DataFrame:
    """Return the exact median of each group's non-null values, averaging the middle two for even counts."""
    values = df.select(*group, value_column).where(f"{value_column} IS NOT NULL")
    numbered = with_row_number(values, "_position", [*group, value_column])
    median_positions = (
        numbered.groupBy(*group)
        .agg(F.expr("min(_position) + max(_position) AS _ends"))
        .selectExpr("explode(array(_ends DIV 2, (_ends + 1) DIV 2)) AS _position")
    )
    median_rows = numbered.join(median_positions, "_position", "left_semi")
    return median_rows.groupBy(*group).agg(F.avg(value_column).alias(name))


def with_ntiles(
    df: DataFrame, scores: Mapping[str, str], num_tiles: int, group: str, tie_break: str
) -> DataFrame:
    """Add ``NTILE(num_tiles) OVER (PARTITION BY group ORDER BY measure, tie_break)`` per measure.

    ``scores`` maps each output column to its measure, and ``tie_break`` must be unique within a group. One
    parallel sort over all measures finds the last row of each tile; rows are then assigned to tiles by
    comparison with those boundaries. ``df`` is read more than once and should be materialized.
    """
    measures = list(scores.values())
    stacked = union_all(
        df.selectExpr(group, f"'{measure}' AS _measure", measure, tie_break)
        for measure in measures
    )
    ranges = _materialize_sorted_ranges(
        stacked, [group, "_measure", *measures, tie_break]
    )
    boundary_rows = ranges.join(
        broadcast_if_small(
            _find_ntile_boundaries(ranges, [group, "_measure"], num_tiles)
        ),
        "_address",
    )

    def build_boundary_expr(measure: str, tile: int) -> Column:
        condition = f"_measure = '{measure}' AND _tile = {tile}"
        return F.expr(
            f"max(if({condition}, struct({measure}, {tie_break}), NULL)) AS _{measure}_{tile}"
        )

    def build_ntile_expr(measure: str) -> str:
        comparisons = (
            f"int(struct({measure}, {tie_break}) > _{measure}_{n})"
            for n in range(1, num_tiles)
        )
        return f"1 + {' + '.join(comparisons)}"

    boundaries = boundary_rows.groupBy(group).agg(
        *(
            build_boundary_expr(m, tile)
            for m in measures
            for tile in range(1, num_tiles)
        )
    )
    return lookup_join(df, broadcast_if_small(boundaries), [group]).selectExpr(
        *df.columns,
        *(
            f"{build_ntile_expr(measure)} AS {score}"
            for score, measure in scores.items()
        ),
    )


def _find_ntile_boundaries(
    ranges: DataFrame, group_columns: Sequence[str], num_tiles: int
) -> DataFrame:
    """Return the ``_address`` of the last row in each ``_tile`` except the final one. Earlier tiles get extra rows."""
    partition_clause = f"PARTITION BY {', '.join(group_columns)}"
    return (
        ranges.groupBy(*group_columns, "_range")
        .agg(F.expr("min(_address) AS first_address"), F.expr("count(*) AS here"))
        .selectExpr(
            "first_address",
            "here",
            f"sum(here) OVER ({partition_clause} ORDER BY _range) - here AS earlier",
            f"sum(here) OVER ({partition_clause}) AS total",
        )
        .selectExpr("*", f"explode(sequence(1, {num_tiles - 1})) AS _tile")
        .selectExpr(
            "*",
            f"_tile * (total DIV {num_tiles}) + least(_tile, total % {num_tiles}) - earlier AS place",
        )
        .where("place BETWEEN 1 AND here")
        .selectExpr("first_address + place - 1 AS _address", "_tile")
    )
