"""Registry of the twelve warehouse models and their dependencies, in topological order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import dimensions, facts, marts
from orderloom.models.staging import VIEWS, StagingModels
from orderloom.session import run_concurrently
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TableModel:
    """A table in the marts schema. ``derive`` takes one DataFrame per dependency, in the order given by ``needs``.

    ``shortcut`` computes the same result directly from staging, for jobs that do not need the line fact.
    """

    name: str
    needs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    shortcut: Callable[[StagingModels], DataFrame] | None = None
    partition_by: str | None = None

    @property
    def table_name(self) -> str:
        return f"marts.{self.name}"


STAR_SCHEMA = (
    TableModel("dim_customers", ("stg_customers",), dimensions.customer_dimension),
    TableModel("dim_products", ("stg_products",), dimensions.product_dimension),
    TableModel("dim_date", ("stg_orders",), dimensions.date_dimension),
    TableModel(
        "fct_order_items",
        ("stg_order_items", "stg_orders", "stg_payments", "stg_customers"),
        facts.line_fact,
        partition_by="order_month",
    ),
)

REPORTING_MARTS = (
    TableModel(
        "mart_monthly_revenue",
        ("fct_order_items",),
        marts.monthly_revenue_from_fact,
        marts.monthly_revenue_from_staging,
    ),
    TableModel(
        "mart_category_performance",
        ("fct_order_items", "dim_products"),
        marts.category_performance_from_fact,
        marts.category_performance_from_staging,
    ),
    TableModel(
        "mart_delivery_performance",
        ("fct_order_items",),
        marts.delivery_performance_from_fact,
        marts.delivery_performance_from_staging,
    ),
)

TABLES = {model.name: model for model in (*STAR_SCHEMA, *REPORTING_MARTS)}
MODEL_NAMES = (*VIEWS, *TABLES)


def needs(name: str) -> tuple[str, ...]:
    """Return a model's direct dependencies. Staging views have none, as they read only raw tables."""
    return TABLES[name].needs if name in TABLES else ()


def evaluate(name: str, staged: StagingModels) -> DataFrame:
    """Return a model as a single query over the raw tables, without storing intermediate models."""
    if name in VIEWS:
        return staged.view(VIEWS[name])
    model = TABLES[name]
    if model.shortcut:
        return model.shortcut(staged)
    return model.derive(*(evaluate(dependency, staged) for dependency in model.needs))


def build_warehouse_with(
    spark: SparkSession, data_dir: str, *model_names: str
) -> Warehouse:
    """Build a new warehouse containing only the given tables of the marts schema."""
    warehouse = Warehouse.fresh(spark)

    def write_table(name: str) -> None:
        model = TABLES[name]
        warehouse.table(model.table_name).replace(
            evaluate(name, StagingModels(spark, data_dir)), model.partition_by
        )

    run_concurrently(spark, write_table, model_names)
    return warehouse
