"""Readers for raw Parquet tables stored in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import (
    ARCHIVED_LINES,
    CORRECTED_LINES,
    CUSTOMERS,
    DATE,
    PRODUCTS,
    SALES,
    SOURCE_TABLES,
    SourceTable,
    extend_schema,
)

ARCHIVE_TABLE = "extract_lines"
CORRECTIONS_TABLE = "extract_corrections"
DAILY_EXTRACTS = {
    CUSTOMERS: "crm_cust_updates",
    PRODUCTS: "crm_prd_updates",
    SALES: "crm_sales_updates",
}
RAW_SCHEMAS = {
    **{table.name: table.bronze for table in SOURCE_TABLES},
    **{
        name: extend_schema(table.bronze, extract_dt=DATE)
        for table, name in DAILY_EXTRACTS.items()
    },
    ARCHIVE_TABLE: ARCHIVED_LINES,
    CORRECTIONS_TABLE: CORRECTED_LINES,
}


def get_first_file_and_count(df: DataFrame) -> tuple[str | None, int]:
    """Return the first input file by name and the file count, without fetching the full list."""
    jvm = df.sparkSession._jvm
    files = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
        jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    )
    return (
        None if files.isEmpty() else jvm.java.util.Collections.min(files)
    ), files.size()


@dataclass(frozen=True)
class RawTables:
    """Reader for raw tables, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def bronze(self, table: SourceTable) -> DataFrame:
        """Read a bronze table with its declared schema."""
        return self._read(table.name)

    def bronze_as_stored(self, table: SourceTable) -> DataFrame:
        """Read a bronze table with its stored schema, for loads that validate the schema."""
        return self.spark.read.parquet(self.path(table.name))

    def daily_extracts(self, table: SourceTable) -> DataFrame:
        """Read the changes to a CRM table since its snapshot, each with its ``extract_dt``."""
        return self._read(DAILY_EXTRACTS[table])

    def archived_lines(self) -> DataFrame:
        """Read the archived lines of all delivered CSV files."""
        return self._read(ARCHIVE_TABLE)

    def corrections(self) -> DataFrame:
        """Read the line-level corrections sent by the source system."""
        return self._read(CORRECTIONS_TABLE)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
