"""SCD Type 2 customer and product dimensions, versioned on the attributes used in revenue reporting."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, PRODUCTS, REPORTING_DATE, Entity
from tillhouse.functions.measures import bucketize
from tillhouse.functions.times import date_id, start_of_day
from tillhouse.operators.history import ARRIVAL_ORDER, IS_DELETE, SOURCE_TIME, latest
from tillhouse.operators.joins import build_pushdown_filter
from tillhouse.operators.versions import VersionIndex, build_versions
from tillhouse.plans.curated.lookups import lookup_history
from tillhouse.plans.curated.monthly import MERGE_START_DATE, merge_by_month
from tillhouse.plans.star.holds import HistoryBacklog, released_rows, exclude_held_rows
from tillhouse.session import broadcast_if_small
from tillhouse.sources.table import Watermarks, Table
from tillhouse.sources.warehouse import Warehouse

AGE_BANDS = (
    (18, "18-24"),
    (25, "25-34"),
    (35, "35-44"),
    (45, "45-54"),
    (55, "55-64"),
    (65, "65+"),
)
LOW_STOCK_THRESHOLD = 20
STOCK_BANDS = ((1, "low"), (LOW_STOCK_THRESHOLD, "medium"), (200, "high"))


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension built from an entity's history.

    ``tracked`` maps the columns that trigger a new version to their source columns in the history. ``details``
    returns the untracked columns for a reporting date; they take their values from each version's latest row.
    The surrogate key and the ``reported`` columns are copied to the fact table.
    """

    table: str
    entity: Entity
    key_column: str
    tracked: Mapping[str, str]
    reported: tuple[str, ...]
    details: Callable[[date], Mapping[str, Column]]
    # Whether the ``details`` columns depend on the reporting date.
    ages: bool = False

    def build(
        self,
        history: DataFrame,
        as_of: date = REPORTING_DATE,
        clock: str = "_loaded_at",
    ) -> DataFrame:
        """Build all versions for every id, using the SQL expression ``clock`` as each row's effective timestamp."""
        return self.versions(self.states(history, as_of, clock))

    def states(
        self, history: DataFrame, as_of: date, clock: str = "_loaded_at"
    ) -> DataFrame:
        """Return one state per id and effective timestamp, deduplicating to the last row to arrive."""
        id_column = self.entity.id_column
        timestamped_rows = history.dropna(subset=id_column).withColumn(
            "valid_from", F.expr(clock)
        )
        return latest(
            timestamped_rows, [id_column, "valid_from"], ARRIVAL_ORDER, is_stored=True
        ).select(
            id_column,
            "valid_from",
            F.expr(IS_DELETE).alias("deleted"),
            *(F.col(source).alias(name) for name, source in self.tracked.items()),
            *(value.alias(name) for name, value in self.details(as_of).items()),
        )

    def versions(self, states: DataFrame) -> DataFrame:
        """Build versions from ``states``. Surrogate keys hash only the id and ``valid_from``, so they are stable."""
        id_column = self.entity.id_column
        detail_columns = states.drop(
            id_column, "valid_from", "deleted", *self.tracked
        ).columns
        versions = build_versions(states, id_column, list(self.tracked), detail_columns)
        return versions.select(
            F.xxhash64(id_column, "valid_from").alias(self.key_column), "*"
        )

    def index(self, versions: DataFrame, is_stored: bool = False) -> VersionIndex:
        return VersionIndex(
            versions,
            self.entity.id_column,
            [self.key_column, *self.reported],
            is_stored,
        )

    @property
    def span_columns(self) -> list[str]:
        return [
            self.entity.id_column,
            "valid_from",
            "valid_to",
            "is_current",
            *self.tracked,
        ]


def _customer_attributes(as_of: date) -> dict[str, Column]:
    age = F.floor((int(f"{as_of:%Y%m%d}") - date_id("date_of_birth")) / 10_000)
    return {
        "days_since_signup": F.datediff(F.lit(as_of), "registration_date"),
        "customer_age_band": bucketize(age, "under 18", AGE_BANDS),
    }


def _product_attributes(_: date) -> dict[str, Column]:
    stock = F.col("stock_quantity")
    return {
        "product_name": F.col("product_name"),
        "stock_quantity": stock,
        "is_low_stock": stock < LOW_STOCK_THRESHOLD,
        "stock_band": bucketize(stock, "out_of_stock", STOCK_BANDS),
    }


CUSTOMER_DIMENSION = Dimension(
    table="dim_customer",
    entity=CUSTOMERS,
    key_column="customer_key",
    tracked={"customer_tier": "customer_tier", "region": "country"},
    reported=("customer_tier", "region"),
    details=_customer_attributes,
    ages=True,
)
PRODUCT_DIMENSION = Dimension(
    table="dim_product",
    entity=PRODUCTS,
    key_column="product_key",
    tracked={"category": "category", "unit_price": "unit_price"},
    reported=("category",),
    details=_product_attributes,
)
VERSIONED_DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)


def refresh_dimension(
    warehouse: Warehouse, dimension: Dimension, as_of: date | None = None
) -> DataFrame:
    """Refresh the stored dimension from the history, and return it.

    An incremental refresh recomputes versions only for ids with new rows. It reads their full history, so rows
    may arrive out of order.
    """
    table = warehouse.table(dimension.table)
    entity = dimension.entity
    as_of = warehouse.reporting_day(as_of)
    settings = {"as_of": as_of.toordinal()} if dimension.ages else {}
    backlog = HistoryBacklog(warehouse, table, [entity], **settings)
    if backlog.needs_rebuild:
        table.overwrite(
            dimension.build(released_rows(warehouse, entity), as_of), backlog.marks
        )
    elif new_rows := backlog.arrivals():
        affected_ids = broadcast_if_small(
            new_rows[entity].select(entity.id_column).distinct()
        )
        versions = dimension.build(
            exclude_held_rows(
                warehouse, lookup_history(warehouse, entity, affected_ids)
            ),
            as_of,
        )
        table.merge(
            versions, affected_ids, backlog.marks, build_pushdown_filter(affected_ids)
        )
    return table.read()


def get_up_to_date_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return the stored dimension if it is up to date; otherwise compute it from the history."""
    table = warehouse.table(dimension.table)
    if HistoryBacklog(warehouse, table, [dimension.entity]).is_clear:
        return table.read()
    return dimension.build(released_rows(warehouse, dimension.entity))


def merge_dimension_batch(
    table: Table,
    dimension: Dimension,
    batch: DataFrame,
    start: date,
    as_of: date,
    watermarks: Watermarks | None = None,
) -> None:
    """Merge rows loaded on or after ``start`` into a dimension that already reflects all earlier history.

    The version open at ``start`` serves as the initial state, so older history is not read. Later versions
    are recomputed, which makes merging the latest batch idempotent.
    """
    states = dimension.states(batch, as_of)
    affected_ids = broadcast_if_small(
        batch.select(dimension.entity.id_column).distinct()
    )
    prior_versions = table.read(F.col("valid_from") < start_of_day(start)).join(
        affected_ids, affected_ids.columns, "left_semi"
    )
    is_open_at_start = F.col("valid_to").isNull() | (
        F.col("valid_to") >= start_of_day(start)
    )
    initial_states = (
        prior_versions.where(is_open_at_start)
        .withColumn("deleted", F.lit(False))
        .select(states.columns)
    )

    id_column = dimension.entity.id_column
    first_version_starts = prior_versions.where("is_first").select(
        id_column, F.col("valid_from").alias("first_from")
    )
    rebuilt_versions = (
        dimension.versions(initial_states.unionByName(states))
        .join(first_version_starts, id_column, "left")
        .withColumn("is_first", F.expr("ifnull(valid_from = first_from, is_first)"))
    )
    table.merge(
        prior_versions.where(~is_open_at_start).unionByName(
            rebuilt_versions.drop("first_from")
        ),
        affected_ids,
        watermarks,
    )


def dim_customer(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Build the customer dimension, with a new version and surrogate key for each tier or region change."""
    return refresh_dimension(
        Warehouse.open(spark, folder), CUSTOMER_DIMENSION, as_of
    ).drop("is_first")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension, with a new version and surrogate key for each category or price change."""
    return refresh_dimension(Warehouse.open(spark, folder), PRODUCT_DIMENSION).drop(
        "is_first"
    )


def dim_customer_merge(
    spark: SparkSession,
    folder: str,
    since: date = MERGE_START_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Merge customer rows into the stored dimension in monthly batches, and return the versions inserted or closed."""
    warehouse = Warehouse.open(spark, folder)
    table = warehouse.table(CUSTOMER_DIMENSION.table)
    merge_by_month(
        warehouse,
        table,
        CUSTOMERS,
        released_rows,
        since,
        build=lambda history: CUSTOMER_DIMENSION.build(history, as_of),
        merge=lambda batch, start, watermarks: merge_dimension_batch(
            table, CUSTOMER_DIMENSION, batch, start, as_of, watermarks
        ),
    )
    start = start_of_day(since)
    change_type = F.when(F.col("valid_from") >= start, "inserted").when(
        F.col("valid_to") >= start, "closed"
    )
    versions = table.read().select(
        "customer_key", *CUSTOMER_DIMENSION.span_columns, change_type.alias("change")
    )
    return versions.dropna(subset="change")


def dim_customer_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate customer versions by source event time, so late-arriving and replayed deltas are ordered correctly."""
    history = released_rows(Warehouse.open(spark, folder), CUSTOMERS)
    return CUSTOMER_DIMENSION.build(history, clock=SOURCE_TIME).select(
        CUSTOMER_DIMENSION.span_columns
    )
