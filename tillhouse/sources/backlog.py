"""Tracking of source table changes that a derived table has not yet processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.sources.table import Table


class Backlog:
    """Compares the versions of ``sources`` with the watermarks stored by the last write to ``target``.

    Write ``target`` with :attr:`marks` to clear the backlog. A job that stops before that write sees the
    same changes on restart, and one that stops after it sees none. ``settings`` are numeric parameters that the
    whole table depends on, such as its reporting day. ``prefix`` namespaces the watermarks of different jobs.

    Create the backlog before reading the sources. Rows that another job adds in between are then processed twice,
    which is harmless, instead of being missed.
    """

    def __init__(
        self,
        target: Table,
        sources: Sequence[Table],
        prefix: str = "",
        **settings: float
    ):
        stored_marks = target.marks
        self._seen = {
            source.name: stored_marks.get(prefix + source.name, 0) for source in sources
        }
        self.marks = {
            **{prefix + source.name: source.version for source in sources},
            **settings,
        }
        has_valid_marks = (
            settings.items() <= stored_marks.items()
            and self.marks.keys() <= stored_marks.keys()
        )
        self.needs_rebuild = not has_valid_marks or any(
            source.entry.reset_at > self._seen[source.name] for source in sources
        )
        self.is_clear = has_valid_marks and all(
            source.entry.changed_at <= self._seen[source.name] for source in sources
        )

    def changes(self, source: Table) -> DataFrame | None:
        """Return the rows appended to or merged into ``source`` since its last processed version, or ``None``."""
        return source.changes_since(self._seen[source.name])
