"""Type 2 slowly changing dimensions (SCD2): building versions from history, and point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.sieve import split_join_by_hot_keys
from tillhouse.session import broadcast_if_small, fits_broadcast, materialize

# Ids with more versions than this are treated as skewed and range-joined on a grid of time cells (bins).
VERSION_SKEW_THRESHOLD = 64
VERSIONS_PER_CELL = 4
MAX_CELLS = 1_000_000


def build_versions(
    states: DataFrame,
    id_column: str,
    tracked_columns: Sequence[str],
    untracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Collapse each id's state history into non-overlapping SCD2 versions.

    ``states`` has one row per id and ``valid_from``, with a ``deleted`` flag. A version ends when one
    of ``tracked_columns`` changes or the id is deleted, and takes its ``untracked_columns`` from its
    latest state. The result adds ``valid_to`` (null while open), ``is_current`` and ``is_first``.

    Runs in two passes so that no task processes an id's full history. The first merges states within
    each hour. Only spans at an hour's boundaries (at most three per hour) can merge further, so the
    second pass compares only those across hours; the rest stay partitioned by hour.
    """
    spans = states.selectExpr(
        id_column,
        *tracked_columns,
        *untracked_columns,
        "deleted",
        "valid_from",
        "timestamp(NULL) AS valid_to",
        "date_trunc('hour', valid_from) AS _hour",
    )
    hourly_spans = _merge_unchanged_spans(spans, id_column, tracked_columns).withColumn(
        "_hour", F.expr("if(_opens OR is_first OR valid_to IS NULL, NULL, _hour)")
    )
    return (
        _merge_unchanged_spans(hourly_spans, id_column, tracked_columns)
        .where("NOT deleted")
        .selectExpr(
            id_column,
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *tracked_columns,
            *untracked_columns,
            "is_first AND _hour IS NULL AS is_first",
        )
    )


def _merge_unchanged_spans(
    spans: DataFrame, id_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge each open-ended span with the next one if their states are equal."""
    over_clause = f"OVER (PARTITION BY {id_column}, _hour ORDER BY valid_from)"
    state_expr = f"if(deleted, NULL, struct({', '.join(tracked_columns)}))"
    flagged_spans = spans.withColumn("_state", F.expr(state_expr)).selectExpr(
        "*",
        f"lead(valid_from) {over_clause} AS _next_from",
        f"valid_to IS NULL AND lead(valid_from) {over_clause} IS NOT NULL"
        f" AND lead(_state) {over_clause} <=> _state AS _goes_on",
        f"lag(valid_to) {over_clause} IS NULL AND lag(valid_from) {over_clause} IS NOT NULL"
        f" AND lag(_state) {over_clause} <=> _state AS _continues",
    )
    spans_with_start = flagged_spans.selectExpr(
        "*",
        f"max(if(_continues, NULL, valid_from)) {over_clause} AS _start",
        f"min(valid_from) {over_clause} AS _earliest",
        f"min(if(deleted, NULL, valid_from)) {over_clause} AS _earliest_alive",
    )
    merged_columns = {
        "valid_from": "_start",
        "valid_to": "coalesce(valid_to, _next_from)",
        "_opens": "_start = _earliest",
        "is_first": "_start <=> _earliest_alive",
    }
    return spans_with_start.where("NOT _goes_on").selectExpr(
        *(column for column in spans.columns if column not in merged_columns),
        *(f"{expr} AS {column}" for column, expr in merged_columns.items()),
    )


class VersionIndex:
    """Selected ``columns`` of the output of :func:`build_versions`, materialized for point-in-time joins.

    A plain join compares each row with every version of its id, which is quadratic for an id that has many of
    both. These skewed ids are binned into a grid of time cells, so each row joins only the versions in its cell.
    """

    def __init__(
        self,
        versions: DataFrame,
        id_column: str,
        columns: Sequence[str],
        is_stored: bool = False,
    ):
        self.id_column = id_column
        self.columns = columns
        versions = versions.select(
            id_column, "valid_from", "valid_to", "is_first", *columns
        )
        versions = versions if is_stored else materialize(versions)
        self._is_small = fits_broadcast(versions)
        self.versions = F.broadcast(versions) if self._is_small else versions
        self._spans = self.versions.selectExpr(
            id_column,
            "if(is_first, NULL, valid_from) AS _from",
            "valid_to AS _to",
            *columns,
        )
        grids = _build_time_grids(self.versions, id_column)
        self._grids = None if grids.isEmpty() else broadcast_if_small(grids)
        if self._grids is not None:
            covered_cells = f"sequence({_cell('_from', if_null='-1')}, {_cell('_to', if_null='_cells')})"
            self._spans = broadcast_if_small(
                self._with_cell(self._spans, f"explode({covered_cells})")
            )

    def join_as_of(
        self, df: DataFrame, time_column: str, uses: DataFrame | None = None
    ) -> DataFrame:
        """Add the columns of the version valid at ``time_column``, or nulls if there is none.

        A version covers ``valid_from <= time_column < valid_to``. An id's first version also covers all earlier
        times, because orders often predate the initial load.

        ``uses`` is a stored table with roughly the same id distribution as ``df``. If it is given and the versions
        are too large to broadcast, hot keys are joined separately so that only the remaining rows are shuffled.
        """
        if self._is_small or uses is None:
            return self._join(df, self._spans, time_column)
        return union_all(
            self._join(*sides, time_column)
            for sides in split_join_by_hot_keys(df, self._spans, [self.id_column], uses)
        )

    def _join(self, df: DataFrame, spans: DataFrame, time_column: str) -> DataFrame:
        join_keys, probe_df = [self.id_column], df
        if self._grids is not None:
            join_keys, probe_df = [self.id_column, "_cell"], self._with_cell(
                df, _cell(time_column, if_null="-1")
            )
        conditions = [
            *(f"{key} = _version_{key}" for key in join_keys),
            f"{time_column} IS NOT NULL",
            f"(_from IS NULL OR _from <= {time_column})",
            f"(_to IS NULL OR {time_column} < _to)",
        ]
        spans = spans.withColumnsRenamed({key: f"_version_{key}" for key in join_keys})
        return probe_df.join(spans, F.expr(" AND ".join(conditions)), "left").select(
            *df.columns, *self.columns
        )

    def _with_cell(self, df: DataFrame, cell_expr: str) -> DataFrame:
        return lookup_join(df, self._grids, [self.id_column]).selectExpr(
            *df.columns, f"{cell_expr} AS _cell"
        )


def _build_time_grids(versions: DataFrame, id_column: str) -> DataFrame:
    """Build a grid of equal-width time cells for each skewed id, from its first version to its last."""
    return (
        versions.groupBy(id_column)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("unix_micros(min(valid_from)) AS _origin"),
            F.expr("unix_micros(max(valid_from)) AS _end"),
        )
        .where(f"versions > {VERSION_SKEW_THRESHOLD}")
        .selectExpr(
            "*", f"least(versions DIV {VERSIONS_PER_CELL}, {MAX_CELLS}) AS _cells"
        )
        .selectExpr(
            id_column,
            "_origin",
            "_cells",
            "(_end - _origin) DIV _cells + 1 AS _cell_width",
        )
    )


def _cell(time_column: str, if_null: str) -> str:
    """Return SQL for a timestamp's cell index: -1 before the grid, ``_cells`` after it, and 0 without a grid."""
    offset = f"(unix_micros({time_column}) - _origin)"
    return (
        f"CASE WHEN _cells IS NULL THEN 0 WHEN {time_column} IS NULL THEN {if_null}"
        f" WHEN {offset} < 0 THEN -1 ELSE least({offset} DIV _cell_width, _cells) END"
    )
