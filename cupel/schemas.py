"""Schemas for all source, bronze and silver tables. All columns are nullable."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
DECIMAL = DecimalType(21, 2)

DEFAULT_TEXT_WIDTH = 50


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source system table, with its extract file name and its bronze and silver schemas."""

    name: str
    file_name: str
    bronze: StructType
    silver: StructType
    text_widths: Mapping[str, int] = field(default_factory=dict)

    def width(self, column: str) -> int:
        """Return the maximum length of a text column, in characters."""
        return self.text_widths.get(column, DEFAULT_TEXT_WIDTH)


_CUSTOMER_COLUMNS = columns(
    cst_id=BIGINT,
    cst_key=TEXT,
    cst_firstname=TEXT,
    cst_lastname=TEXT,
    cst_marital_status=TEXT,
    cst_gndr=TEXT,
    cst_create_date=DATE,
)
CUSTOMERS = SourceTable(
    "crm_cust_info", "cust_info.csv", _CUSTOMER_COLUMNS, _CUSTOMER_COLUMNS
)

PRODUCTS = SourceTable(
    "crm_prd_info",
    "prd_info.csv",
    bronze=columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=TEXT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    silver=columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_cat_id=TEXT,
        prd_key_order=TEXT,
        prd_nm=TEXT,
        prd_cost=BIGINT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
)

SALES = SourceTable(
    "crm_sales_details",
    "sales_details.csv",
    bronze=columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=TEXT,
        sls_ship_dt=TEXT,
        sls_due_dt=TEXT,
        sls_sales=TEXT,
        sls_quantity=TEXT,
        sls_price=TEXT,
    ),
    silver=columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=BIGINT,
        sls_price=BIGINT,
    ),
)
SALES_KEYS = ("sls_ord_num", "sls_prd_key", "sls_cust_id")
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

_DEMOGRAPHIC_COLUMNS = columns(cid=TEXT, bdate=DATE, gen=TEXT)
DEMOGRAPHICS = SourceTable(
    "erp_cust_az12",
    "CUST_AZ12.csv",
    _DEMOGRAPHIC_COLUMNS,
    _DEMOGRAPHIC_COLUMNS,
    {"cid": 100},
)

_LOCATION_COLUMNS = columns(cid=TEXT, cntry=TEXT)
LOCATIONS = SourceTable(
    "erp_loc_a101", "LOC_A101.csv", _LOCATION_COLUMNS, _LOCATION_COLUMNS
)

_CATEGORY_COLUMNS = columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT)
CATEGORIES = SourceTable(
    "erp_px_cat_g1v2", "PX_CAT_G1V2.csv", _CATEGORY_COLUMNS, _CATEGORY_COLUMNS
)

# In load order.
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

# The archive of delivered CSV files, one row per line.
ARCHIVED_LINES = columns(
    delivery_no=INT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
)

# Corrections to individual lines, resubmitted by the source system in numbered batches.
CORRECTED_LINES = extend_schema(ARCHIVED_LINES, batch_no=INT)
