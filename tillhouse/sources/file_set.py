"""A set of CSV files, stored as individual files in folders (loose) or as rows of a table (packed)."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_into_chunks, split_header_and_body
from tillhouse.operators.joins import union_all
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.sources.loose_files import fetch_files, fetch_ranges, repartition_for_io

LARGE_FILE_BYTES = 4 * 2**20
LINES_PER_PIECE = 2_000


@dataclass(frozen=True)
class FileSet:
    """Files with a ``key`` and ``size_bytes``. ``packed`` rows have ``content``; ``loose`` rows have a ``location``.

    Jobs filter on the :attr:`listing` metadata and :meth:`read` only the selected files, which avoids
    shuffling or reading file contents unnecessarily.
    """

    key: str
    packed: DataFrame | None = None
    loose: DataFrame | None = None
    unreadable_ok: bool = False
    # Set when scanning the packed rows produces fewer tasks than there are cores.
    needs_spreading: bool = False
    may_have_large_files: bool = True

    @property
    def listing(self) -> DataFrame:
        dfs = [df for df in (self.packed, self.loose) if df is not None]
        return union_all(df.drop("content", "location") for df in dfs)

    def read(self) -> DataFrame:
        """Return the listing with each file's bytes in ``content``."""
        dfs = []
        if self.packed is not None:
            dfs.append(
                repartition_for_io(self.packed) if self.needs_spreading else self.packed
            )
        if self.loose is not None:
            dfs.append(fetch_files(self.loose, self.unreadable_ok).drop("location"))
        return union_all(dfs)

    def read_for_copying(self) -> DataFrame:
        """Like :meth:`read`, but large loose files get an ``origin`` to stream from instead of their content."""
        remaining_files, large_df = self.large_loose_apart()
        return (
            remaining_files.read()
            if large_df is None
            else union_all(
                [
                    remaining_files.read(),
                    large_df.withColumnRenamed("location", "origin"),
                ]
            )
        )

    def split(self) -> DataFrame:
        """Split the files into lines using :func:`~tillhouse.functions.csv_text.split_header_and_body`.

        Large files are chunked into multiple rows and distributed across tasks to avoid stragglers.
        """
        if not self.may_have_large_files:
            return split_header_and_body(self.read())
        dfs = [split_header_and_body(self.where(~_is_large()).read())]
        if self.packed is not None:
            dfs.append(
                split_into_chunks(
                    split_header_and_body(self.packed.where(_is_large())),
                    LINES_PER_PIECE,
                ).hint("rebalance")
            )
        if (large_df := self.large_loose_apart()[1]) is not None:
            dfs.append(self.split_ranges(large_df))
        return union_all(dfs)

    def large_loose_apart(self) -> tuple["FileSet", DataFrame | None]:
        """Return the files that can be read as one row each, and the oversized loose files (or ``None``)."""
        if (
            self.loose is None
            or not self.may_have_large_files
            or not self.loose.where(_is_large()).count()
        ):
            return self, None
        return replace(self, loose=self.loose.where(~_is_large())), self.loose.where(
            _is_large()
        )

    def split_ranges(self, loose: DataFrame) -> DataFrame:
        """Split loose files of any size by byte range, and add file-level metadata to each row."""
        chunks_df = materialize(
            split_header_and_body(
                fetch_ranges(loose, LARGE_FILE_BYTES, self.unreadable_ok).drop(
                    "location"
                )
            )
        )
        file_window = f"OVER (PARTITION BY {self.key})"
        metadata_exprs = {
            "lines_before": f"sum(data_lines) OVER (PARTITION BY {self.key} ORDER BY range_start) - data_lines",
            "data_lines": f"sum(data_lines) {file_window}",
            "is_utf8": f"bool_and(is_utf8) {file_window}",
            # Encoding names sort in precedence order: byte order mark, then invalid bytes, then plain UTF-8.
            "encoding": f"min(encoding) {file_window}",
            "content_bytes": f"if(bool_and(content_bytes IS NOT NULL) {file_window}, stored_bytes, NULL)",
        }
        metadata_df = chunks_df.selectExpr(
            self.key,
            "range_start",
            *(f"{sql} AS {name}" for name, sql in metadata_exprs.items()),
        )
        enriched_df = chunks_df.drop(*metadata_exprs).join(
            broadcast_if_small(metadata_df), [self.key, "range_start"]
        )
        return enriched_df.drop("range_start", "stored_bytes")

    def stored(self) -> "FileSet":
        """Materialize the selected packed files and their sizes, so later reads do not rescan the source table."""
        if self.packed is None:
            return self
        return replace(
            self,
            packed=materialize(replace(self, loose=None).read()),
            needs_spreading=False,
        )

    def measured(self) -> "FileSet":
        """Check for large files once, so later :meth:`split` calls can skip the check if there are none."""
        return replace(
            self, may_have_large_files=self.listing.where(_is_large()).count() > 0
        )

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> "FileSet":
        """Apply a transformation that uses only the listing columns."""
        packed_df, loose_df = (
            None if df is None else transform_fn(df) for df in (self.packed, self.loose)
        )
        return replace(self, packed=packed_df, loose=loose_df)

    def where(self, condition: Column | str) -> "FileSet":
        return self.transform(lambda df: df.where(condition))

    def among(self, keys_df: DataFrame) -> "FileSet":
        """Return the files whose key is in ``keys_df``."""
        return self.transform(lambda df: df.join(keys_df, self.key, "left_semi"))

    def without(self, keys_df: DataFrame) -> "FileSet":
        """Return the files whose key is not in ``keys_df``."""
        return self.transform(lambda df: df.join(keys_df, self.key, "left_anti"))

    def overlaid(self, loose: DataFrame) -> "FileSet":
        """Return this set with the ``loose`` files upserted by key."""
        remaining_files = self.without(loose.select(self.key))
        return replace(
            remaining_files,
            loose=(
                loose
                if remaining_files.loose is None
                else union_all([remaining_files.loose, loose])
            ),
        )


def _is_large() -> Column:
    return F.col("size_bytes") > LARGE_FILE_BYTES
