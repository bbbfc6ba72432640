"""Role-based access control for PII columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS
from tillhouse.sources.warehouse import Warehouse

PII_COLUMNS = ("email", "first_name", "last_name")

# Whether each role may read PII columns.
PII_ACCESS_BY_ROLE = {"transformation": True, "dashboard": False, "ai": False}


def select_permitted_columns(
    df: DataFrame,
    role: str,
    tagged: Sequence[str] = PII_COLUMNS,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Select the given ``columns``, or by default all columns that ``role`` may read.

    Columns ``tagged`` as PII are dropped rather than hashed, since a hashed email is open to dictionary attacks.
    Requesting one without permission raises an error. So does tagging an unknown column, because
    a misspelt tag would otherwise leave the real column unprotected.
    """
    if role not in PII_ACCESS_BY_ROLE:
        raise ValueError(f"role must be one of {', '.join(PII_ACCESS_BY_ROLE)}")
    if unknown_columns := sorted({*tagged, *columns}.difference(df.columns)):
        raise ValueError(f"there are no such columns: {', '.join(unknown_columns)}")
    restricted_columns = set() if PII_ACCESS_BY_ROLE[role] else set(tagged)
    if denied_columns := sorted(restricted_columns.intersection(columns)):
        raise PermissionError(
            f"the role {role} may not read {', '.join(denied_columns)}"
        )
    return df.select(*columns) if columns else df.drop(*restricted_columns)


def pii_restricted_customers(
    spark: SparkSession,
    folder: str,
    role: str = "dashboard",
    tagged: Sequence[str] = PII_COLUMNS,
) -> DataFrame:
    """Publish the curated customers for a role, as a table whose files contain only the columns it may read."""
    warehouse = Warehouse.open(spark, folder)
    permitted_df = select_permitted_columns(warehouse.history(CUSTOMERS), role, tagged)
    return (
        permitted_df
        if PII_ACCESS_BY_ROLE[role]
        else warehouse.table(f"customers_for_{role}").overwrite(permitted_df).read()
    )
