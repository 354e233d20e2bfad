"""Data test definitions for the warehouse models, and the functions that run them.

A test passes when it has no failures. During a build, error-level failures block downstream models;
warnings are only reported.
"""

from __future__ import annotations

import logging
import re
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom.models.statuses import ACCEPTED_STATUSES, DELIVERED
from orderloom.session import run_concurrently
from orderloom.sources.inputs import create_local_df
from orderloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"
LOG_LEVELS = {PASS: logging.DEBUG, WARN: logging.WARNING, ERROR: logging.ERROR}
_MODEL_REF_PATTERN = r"\{([a-z]\w*)\}"

RESULT_SCHEMA = "model_name string, column_name string, test_name string, severity string, n_failing bigint, status string"


@dataclass(frozen=True)
class DataTest:
    """A test on a model. Failing rows match the SQL predicate ``offends`` or are returned by the SQL ``query``.

    If neither is set, the test checks ``column`` (or several comma-separated columns) for duplicates. With
    ``per_value``, it counts distinct failing values instead of failing rows.
    """

    model: str
    column: str | None
    name: str
    offends: str | None = None
    per_value: bool = False
    severity: str = ERROR
    query: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"The severity of {self.name} must be {WARN} or {ERROR}.")

    @property
    def reads(self) -> set[str]:
        """The models that must be built before the test can run."""
        return {self.model, *re.findall(_MODEL_REF_PATTERN, self.query or "")}

    def failures(
        self, df: DataFrame, other_models: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the failing rows, or the failing values with their row counts in ``n_rows``."""
        if self.query:
            models = {**(other_models or {}), self.model: df}
            escaped = self.query.replace("{", "{{").replace("}", "}}")
            query = re.sub(rf"\{{{_MODEL_REF_PATTERN}\}}", r"{\1}", escaped)
            return df.sparkSession.sql(
                query, **{name: models[name] for name in self.reads}
            )
        columns = [name.strip() for name in self.column.split(",")]
        candidates = (
            df.filter(self.offends) if self.offends else df.dropna(subset=columns)
        )
        if not self.per_value:
            return candidates
        value_counts = candidates.groupBy(columns).agg(F.count("*").alias("n_rows"))
        return value_counts if self.offends else value_counts.filter(col("n_rows") > 1)

    def status(self, n_failing: int) -> str:
        return self.severity if n_failing else PASS


def not_null(
    model: str, column: str, name: str = "not_null", severity: str = ERROR
) -> DataTest:
    return DataTest(model, column, name, f"{column} IS NULL", severity=severity)


def unique(
    model: str, column: str, name: str = "unique", severity: str = ERROR
) -> DataTest:
    """Create a uniqueness test on one column or several comma-separated columns. Nulls pass."""
    return DataTest(model, column, name, per_value=True, severity=severity)


def accepted_values(
    model: str,
    column: str,
    values: Sequence[str | int],
    name: str = "accepted_values",
    severity: str = ERROR,
) -> DataTest:
    """Create a test that fails on values not in ``values``. Nulls pass; use ``not_null`` to catch them."""
    values_sql = ", ".join(map(repr, values))
    return DataTest(
        model,
        column,
        name,
        f"{column} NOT IN ({values_sql})",
        per_value=True,
        severity=severity,
    )


def relationship(
    model: str,
    column: str,
    to: str,
    to_column: str | None = None,
    name: str = "relationship",
    severity: str = ERROR,
) -> DataTest:
    """Create a referential integrity test that fails on rows with no match in the model ``to``. Nulls pass."""
    query = (
        f"SELECT * FROM {{{model}}} AS child ANTI JOIN {{{to}}} AS parent"
        f" ON child.{column} = parent.{to_column or column} WHERE {column} IS NOT NULL"
    )
    return DataTest(model, column, name, severity=severity, query=query)


def sql_test(model: str, name: str, query: str, severity: str = ERROR) -> DataTest:
    """Create a test that fails on the rows a query returns. Reference models in braces, as in ``{stg_orders}``."""
    return DataTest(model, None, name, severity=severity, query=query)


def parse_tests(toml_text: str) -> list[DataTest]:
    """Parse tests from TOML. Each ``[[rule]]`` table holds the arguments for the factory function of that name."""
    factories = {
        factory.__name__: factory
        for factory in (not_null, unique, accepted_values, relationship, sql_test)
    }
    config = tomllib.loads(toml_text)
    if unknown_rules := config.keys() - factories.keys():
        raise ValueError(
            f"There is no rule {min(unknown_rules)}. The rules are {', '.join(factories)}."
        )
    return [factories[rule](**kwargs) for rule in config for kwargs in config[rule]]


def not_null_tests(model: str, *columns: str) -> list[DataTest]:
    return [not_null(model, column) for column in columns]


def primary_key(model: str, column: str) -> list[DataTest]:
    """Create the unique and not-null tests for a primary key column."""
    return [unique(model, column), not_null(model, column)]


ACCEPTED_STATUS = accepted_values("stg_orders", "order_status", ACCEPTED_STATUSES)
NO_NEGATIVE_PRICES = DataTest(
    "stg_order_items",
    "item_price",
    "no_negative_prices",
    "item_price < 0 OR freight_value < 0",
)
# Carriers sometimes confirm a delivery without a timestamp. This is worth a warning but should not block a build.
DELIVERED_HAS_DATE = DataTest(
    "stg_orders",
    "order_delivered_customer_ts",
    "delivered_has_date",
    f"order_status = '{DELIVERED}' AND order_delivered_customer_ts IS NULL",
    severity=WARN,
)

DATA_TESTS = (
    *primary_key("stg_orders", "order_id"),
    *not_null_tests("stg_orders", "order_status"),
    ACCEPTED_STATUS,
    DELIVERED_HAS_DATE,
    *not_null_tests("stg_order_items", "order_id", "product_id", "item_price"),
    NO_NEGATIVE_PRICES,
    *primary_key("stg_customers", "customer_id"),
    *not_null_tests("stg_customers", "customer_unique_id"),
    *primary_key("stg_products", "product_id"),
    *not_null_tests("stg_products", "category_english"),
    *primary_key("stg_payments", "order_id"),
    *not_null_tests("stg_payments", "total_payment_value"),
    *primary_key("dim_customers", "customer_unique_id"),
    *primary_key("dim_products", "product_id"),
    *primary_key("dim_date", "date_day"),
    *not_null_tests("fct_order_items", "order_id", "product_id", "item_price"),
    *primary_key("mart_monthly_revenue", "order_month"),
    *not_null_tests("mart_monthly_revenue", "total_revenue"),
    *primary_key("mart_category_performance", "category"),
    *primary_key("mart_delivery_performance", "customer_state"),
)


@dataclass(frozen=True)
class Findings:
    """A model's row count and the failure count of each of its tests."""

    n_rows: int
    n_failing: dict[DataTest, int]

    def failed(self, severity: str) -> list[DataTest]:
        """Return the failed tests with the given severity."""
        return [
            test
            for test, count in self.n_failing.items()
            if count and test.severity == severity
        ]


def run_tests(
    model: str,
    models: Mapping[str, DataFrame],
    all_tests: Sequence[DataTest] = DATA_TESTS,
) -> Findings:
    """Run a model's tests and log the results, skipping tests with dependencies outside ``models``.

    Row-level tests share an aggregation with the key's uniqueness test, so together they cost one scan and one shuffle.
    """
    df = models[model]
    tests = [
        test
        for test in all_tests
        if test.model == model and test.reads <= models.keys()
    ]
    row_tests = {f"failing_{i}": test for i, test in enumerate(tests) if test.offends}
    key_tests = [
        test
        for test in tests
        if not (test.offends or test.query) and test.column in df.columns
    ][:1]
    key_counts = df.groupBy(*(test.column for test in key_tests)).agg(
        F.count("*").alias("n_rows"),
        *(
            expr(f"count_if({test.offends}) AS {name}")
            for name, test in row_tests.items()
        ),
    )
    agg_exprs = {test: f"sum({name})" for name, test in row_tests.items()}
    agg_exprs |= {
        test: f"count_if({test.column} IS NOT NULL AND n_rows > 1)"
        for test in key_tests
    }
    n_rows, *counts = (
        count or 0
        for count in key_counts.selectExpr("sum(n_rows)", *agg_exprs.values()).first()
    )
    n_failing = dict(zip(agg_exprs, counts, strict=True))
    # Per-value predicate tests need a separate scan only if at least one row failed.
    pending = [
        test
        for test in tests
        if test not in n_failing
        or (test.offends and test.per_value and n_failing[test])
    ]
    n_failing |= {test: test.failures(df, models).count() for test in pending}
    for test in tests:
        _log_test_result(test, n_failing[test])
    return Findings(n_rows, {test: n_failing[test] for test in tests})


def results_to_dataframe(spark: SparkSession, results: Iterable[Findings]) -> DataFrame:
    """Convert test results to a DataFrame with one row per executed test."""
    rows = [
        (
            test.model,
            test.column,
            test.name,
            test.severity,
            n_failing,
            test.status(n_failing),
        )
        for model_results in results
        for test, n_failing in model_results.n_failing.items()
    ]
    return create_local_df(spark, rows, RESULT_SCHEMA).coalesce(1)


def build_test_report(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest] = DATA_TESTS,
) -> DataFrame:
    """Run the tests declared on the given models and return one result row per test."""
    return results_to_dataframe(
        spark,
        run_concurrently(spark, lambda name: run_tests(name, models, tests), models),
    )


def store_test_failures(
    warehouse: Warehouse, test: DataTest, failures: DataFrame
) -> tuple[str, DataFrame]:
    """Write a test's failures to the quality schema, log at its severity and return the status and stored rows."""
    table = warehouse.table(f"quality.{test.model}_{test.column}_{test.name}").replace(
        failures
    )
    stored_failures = table.read()
    n_failing = stored_failures.count()
    status = test.status(n_failing)
    table.annotate(status=status, n_failing=n_failing)
    _log_test_result(test, n_failing)
    return status, stored_failures


def _log_test_result(test: DataTest, n_failing: int) -> None:
    level = LOG_LEVELS[test.status(n_failing)]
    logger.log(
        level, "%s on %s.%s: %d found", test.name, test.model, test.column, n_failing
    )
