"""Column contracts: the required column names, order and types for each entity's files."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.casts import SPARK_TYPES


@dataclass(frozen=True)
class ContractColumn:
    name: str
    data_type: str
    nullable: bool = True
    is_delta: bool = False


@dataclass(frozen=True)
class Contract:
    """One version of the column definitions for all entities. Delta columns follow the base columns."""

    version: int
    entities: Mapping[str, Sequence[ContractColumn]]

    def __post_init__(self) -> None:
        if not any(self.entities.values()):
            raise ValueError(f"contract version {self.version} has no columns")
        data_types = {
            column.data_type for columns in self.entities.values() for column in columns
        }
        if unknown_types := sorted(data_types - SPARK_TYPES.keys()):
            raise ValueError(
                f"contract version {self.version} has unknown types: {', '.join(unknown_types)}"
            )

    @classmethod
    def from_table(cls, contracts_df: DataFrame, version: int) -> "Contract":
        """Load a contract version from a table with one row per version, entity and column."""
        rows = contracts_df.where(F.col("contract_version") == version).collect()
        entities: dict[str, list[ContractColumn]] = {}
        for row in sorted(rows, key=lambda row: row.ordinal):
            column = ContractColumn(
                row.column_name, row.data_type, row.is_nullable, row.is_delta
            )
            entities.setdefault(row.entity_type, []).append(column)
        return cls(version, entities)

    @classmethod
    def from_json(cls, json_text: str, version: int) -> "Contract":
        """Parse a contract from ``{"tables": {ENTITY: {"columns": [...], "delta_columns": [...]}}}``.

        Each column is an object with ``name``, ``type`` and, optionally, ``nullable``.
        """
        entities = {
            entity: [
                ContractColumn(
                    column["name"],
                    column["type"],
                    column.get("nullable", True),
                    is_delta,
                )
                for section, is_delta in (("columns", False), ("delta_columns", True))
                for column in table.get(section, [])
            ]
            for entity, table in json.loads(json_text)["tables"].items()
        }
        return cls(version, entities)

    def columns(self, entity: str, load_type: str = "delta") -> list[ContractColumn]:
        return [
            c
            for c in self.entities.get(entity, ())
            if load_type == "delta" or not c.is_delta
        ]

    def expected_names(self) -> Column:
        """Return the column names for a row's ``entity_type`` and ``load_type``, or null for an unknown entity."""
        return self._per_file_kind(
            lambda columns: [c.name for c in columns], "array<string>"
        )

    def columns_of_type(self, data_types: Sequence[str]) -> Column:
        """Return the columns of the given types for a row's ``entity_type`` and ``load_type``.

        Each element has a zero-based ``position`` and a ``data_type``.
        """

        def get_matching_columns(columns: list[ContractColumn]) -> list[dict]:
            column_specs = [
                {"position": index, "data_type": column.data_type}
                for index, column in enumerate(columns)
            ]
            return [spec for spec in column_specs if spec["data_type"] in data_types]

        return self._per_file_kind(
            get_matching_columns, "array<struct<position int, data_type string>>"
        )

    def expected_width(self) -> Column:
        """Return the expected column count for a row's ``entity_type`` and ``load_type``."""
        return self._per_file_kind(len, "int")

    def _per_file_kind(
        self, value_fn: Callable[[list[ContractColumn]], object], value_type: str
    ) -> Column:
        """Look up a value by entity and load type in a constant-folded map, which avoids a join."""
        lookup = {
            f"{entity}/{load_type}": value_fn(self.columns(entity, load_type))
            for entity, columns in self.entities.items()
            if columns
            for load_type in ("full", "delta")
        }
        lookup_col = F.from_json(
            F.lit(json.dumps(lookup)), f"map<string, {value_type}>"
        )
        return F.try_element_at(lookup_col, F.expr("entity_type || '/' || load_type"))
