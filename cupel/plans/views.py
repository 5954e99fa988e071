"""A common interface for reading warehouse tables, whether stored or derived on demand."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.conventions import REPORTING_DATE, CleansingMode
from cupel.plans import star
from cupel.plans.rules import clean_categories, clean_locations, clean_table
from cupel.plans.silver import TableReader
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.sources.tables import RawTables
from cupel.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Views:
    """Readers for the bronze and silver tables, and the gold tables derived from them.

    Gold always cleanses countries and maintenance flags in corrected mode, regardless of the
    silver load's mode, because exact mode loses information that reports need. ``received``
    supplies the raw source rows of the silver location and category tables.
    """

    bronze: TableReader
    silver: TableReader
    received: TableReader

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
    ) -> "Views":
        """Create views that cleanse the raw Parquet tables in ``folder`` on read."""
        bronze = RawTables(spark, folder).bronze
        return cls(
            bronze, lambda table: clean_table(table, bronze(table), as_of), bronze
        )

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> "Views":
        """Create views over the stored bronze and silver layers."""
        return cls(
            lambda table: warehouse.bronze.scan(table.name, table.bronze.names),
            lambda table: warehouse.silver.scan(table.name, table.silver.names),
            lambda table: warehouse.silver.scan(table.name, ["raw.*"]),
        )

    def dim_customers(self) -> DataFrame:
        """Build the customer dimension."""
        locations = clean_locations(
            self.received(LOCATIONS), mode=CleansingMode.CORRECTED
        )
        return star.dim_customers(
            self.silver(CUSTOMERS), self.silver(DEMOGRAPHICS), locations
        )

    def customer_ids(self) -> DataFrame:
        """Return the customer dimension's keys without reading the ERP tables."""
        return self.silver(CUSTOMERS).selectExpr("cst_id AS customer_id")

    def dim_products(self) -> DataFrame:
        """Build the product dimension."""
        categories = clean_categories(
            self.received(CATEGORIES), mode=CleansingMode.CORRECTED
        )
        return star.dim_products(self.silver(PRODUCTS), categories)

    def sales_lines(self) -> DataFrame:
        """Return the sales lines with the fact columns that need no dimension join."""
        return star.sales_lines(self.silver(SALES))
