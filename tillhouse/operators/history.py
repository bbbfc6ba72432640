"""Derive current state from append-only history tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sieve import prefilter_duplicates

# Rows with equal values in these columns are duplicates.
ARRIVAL_ORDER = ("_loaded_at", "_source_file", "_source_row")

# Load metadata that a history table adds to the source columns.
LOAD_COLUMNS = ("_delta_type", "_batch_id", "_batch_date", "load_type", *ARRIVAL_ORDER)

IS_DELETE = "(_delta_type <=> 'DELETE')"

# When the record was extracted at the source. Full loads have no batch date, so fall back to the load time.
SOURCE_TIME = "coalesce(_batch_date, _loaded_at)"


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows for each key, numbered from 1 in ``_rank``.

    Spark also applies the window group limit map-side, so each task shuffles only a few rows per
    key, even for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).where(f"_rank <= {count}")


def latest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    is_stored: bool = False,
) -> DataFrame:
    """Return the latest row for each key.

    Set ``is_stored`` if ``df`` is cheap to rescan, so that only rows with duplicate keys are shuffled and ranked.
    """
    candidates, unique_rows = prefilter_duplicates(df, key) if is_stored else (df, None)
    latest_rows = top_n_per_key(
        candidates, key, [F.desc(column) for column in order]
    ).drop("_rank")
    return latest_rows if unique_rows is None else latest_rows.unionByName(unique_rows)


def get_current_rows(
    history: DataFrame, id_column: str, is_stored: bool = False
) -> DataFrame:
    """Return the latest row per id in arrival order, excluding null ids and ids whose latest row is a delete."""
    return latest(
        history.where(f"{id_column} IS NOT NULL"), [id_column], is_stored=is_stored
    ).where(f"NOT {IS_DELETE}")
