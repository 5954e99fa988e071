"""A minimal delivery of CSV files. Its rows and the errors that tests inject are synthetic."""

from collections.abc import Mapping
from pathlib import Path

from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SourceTable,
)

LINES = {
    CUSTOMERS: [
        "1,KN01, Ann,Lee,M,,2020-01-01",
        "1,KN01,Ann,Roe,S,,2021-01-01",
        "2,KN02,Bo,Ek,,M,",
    ],
    PRODUCTS: ["7,AB-CD-P-1,Trail Cap,5,T,2020-01-01,"],
    SALES: [
        "W1,P-1,1,20240101,20240103,20240110,20,2,10",
        "W2,P-9,3,20240102,0,20240110,,1,7",
    ],
    DEMOGRAPHICS: ["NASKN01,1985-05-05,F"],
    LOCATIONS: ["KN-01,United Kingdom"],
    CATEGORIES: ["AB_CD,Packs,Caps,No"],
}


def write_delivery(
    path: Path,
    overrides: Mapping[SourceTable, list[str] | None] | None = None,
    ending: str = "\n",
) -> str:
    """Write the CSV files. ``overrides`` replaces a table's lines; a None value omits its file."""
    path.mkdir(exist_ok=True)
    for table, lines in (LINES | dict(overrides or {})).items():
        if lines is not None:
            text = "".join(
                line + ending for line in [",".join(table.bronze.names), *lines]
            )
            (path / table.file_name).write_bytes(text.encode())
    return str(path)
