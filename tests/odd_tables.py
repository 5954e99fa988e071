"""Small raw tables crowded with ties, repeats, nulls and awkward text.

Every name, id and damaged line here is made up for the tests.
"""

import random
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.schemas import (
    ARCHIVED_LINES,
    CATEGORIES,
    CORRECTED_LINES,
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
    SOURCE_TABLES,
    SourceTable,
    extend_schema,
)

UPDATES = {
    "crm_cust_updates": CUSTOMERS,
    "crm_prd_updates": PRODUCTS,
    "crm_sales_updates": SALES,
}
SCHEMAS = (
    {table.name: table.bronze for table in SOURCE_TABLES}
    | {
        name: extend_schema(table.bronze, extract_dt=DATE)
        for name, table in UPDATES.items()
    }
    | {"extract_lines": ARCHIVED_LINES, "extract_corrections": CORRECTED_LINES}
)

_IDS = [None, -3, 0, 2**40, *range(1, 60)]
_CUSTOMER_NUMBERS = [f"KN000200{n:02}" for n in range(40)]
_EDGE_CASE_CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "kn00020001",
    "KN00020002 ",
    " KN00020003",
    "00020004",
    "0",
    "K%_",
]
_DATES = [None, date(2020, 1, 1), date(2020, 1, 1), date(2024, 2, 29), date(2024, 3, 1)]
_PRODUCTS = [
    "P-1",
    "P-1",
    "p-1 ",
    "P-2",
    "P-2",
    "P-3",
    "P-3",
    "P-4",
    " P-4",
    "Ü-5",
    "🌲",
    "",
    " ",
]
_CODES = [None, "", "M", "M", "F", "S", "m ", " f", "s", "T", "R ", "M\r", "Male", "X"]
_SALES_DATE_STRINGS = [
    *[
        "20240229",
        "20240301",
        "20240330",
        "20240331",
        "20250301",
        "20250701",
        "20250815",
    ]
    * 4,
    *[
        "2024-03-01",
        " 20231231 ",
        "20230229",
        "20240431",
        "19000101",
        "99991231",
        "00010101",
    ],
    *[
        "00000101",
        "0",
        " 0 ",
        "",
        " ",
        None,
        "2024011",
        "01/03/2024",
        "20240301\n",
        "2024-0301",
    ],
]
_MEASURES = [
    *["1", "1", "2", "2", "4", "10", "20", "500"] * 3,
    *[
        None,
        "",
        " ",
        "0",
        "-2",
        "-20",
        "+2",
        " 7 ",
        "007",
        "7\r",
        "\t7",
        "12.50",
        "3e2",
        "n/a",
    ],
    *["1234567890", "9" * 22, "٣", "999999"],
]
_VALUES_BY_COLUMN = {
    "cst_id": _IDS,
    "cst_key": _CUSTOMER_NUMBERS + _EDGE_CASE_CUSTOMER_NUMBERS + [None] * 30,
    "cst_firstname": [
        "Ann",
        "Ann",
        " ann ",
        "Anne",
        "Añn",
        "A🌲n",
        "Bo\t",
        "\u200bBo",
        " ",
        None,
    ],
    "cst_lastname": ["Lee", "Lee", "Lee", "LEE ", "Le", "Łee", "Lee\xa0\xa0", "", None],
    "cst_marital_status": _CODES,
    "cst_gndr": _CODES,
    "cst_create_date": _DATES,
    "prd_id": [None, *range(1, 30)],
    "prd_key": [None, None, "", "AB", "AB-CD ", "A-B-P-2      "]
    + [
        f"{group}-{number}"
        for group in ("AB-CD", "ab-cd", "EF-GH")
        for number in _PRODUCTS
    ],
    "prd_nm": [
        None,
        "",
        "Cap",
        "Trail Cap",
        "Road Cap - Red",
        "A -B",
        "A     B",
        "A B  ",
        " A--B",
    ],
    "prd_cost": _MEASURES,
    "prd_line": _CODES,
    "prd_start_dt": _DATES,
    "prd_end_dt": [*_DATES, date(2024, 2, 28), date(9999, 12, 31)],
    "sls_ord_num": [None, "", "w1", "W1 ", *(f"W{n}" for n in range(60))],
    "sls_prd_key": [None, "ZZ", *_PRODUCTS],
    "sls_cust_id": [*_IDS, 999, *[1] * 30],
    **dict.fromkeys(SALES_DATES, _SALES_DATE_STRINGS),
    **dict.fromkeys(SALES_MEASURES, _MEASURES),
    "cid": [
        *_EDGE_CASE_CUSTOMER_NUMBERS,
        "NAS",
        "nasKN00020000     ",
        "NASNASKN00020001",
        "XKN00020000",
        "-",
    ]
    + [
        spelling
        for n in _CUSTOMER_NUMBERS
        for spelling in (n, n, f"NAS{n}", f"{n[:2]}-{n[2:]}")
    ],
    "bdate": [
        None,
        date(1923, 12, 31),
        date(1924, 1, 1),
        date(2026, 1, 1),
        date(2026, 1, 2),
    ]
    + [date(1985, 5, 5)] * 12,
    "gen": [None, "\r", " ", "F", "f \r", "Female", "Female\r"]
    + ["MALE\r\n", " M", "Male\r", "Unknown"],
    "cntry": [
        None,
        "\r",
        "US",
        "US\r",
        " usa ",
        "United Kingdom\r",
        "DE\r\n",
        "Spain\r",
        "中国",
    ]
    + ["Germany\r", "canada\r", "France\r", "Australia\r", "n/a", *["Australia"] * 8],
    "id": [None, "", "AB_CD", " ab_cd ", "AB-CD", "EF_GH", "XX_YY"],
    "cat": [None, "Packs", " Packs", "PACKS ", "Boards"],
    "subcat": [None, "Tarps", " Tarps", "Nets\x00", " "],
    "maintenance": [
        None,
        "",
        "Yes",
        "Yes\r",
        " yes",
        "No",
        "No\r",
        " No",
        "n/a",
        "Y\r",
        "Nope",
    ],
}
_MALFORMED_FIELDS = [
    '"a,b"',
    "\\",
    " 12\r",
    "1x",
    "9" * 19,
    "2023-02-29",
    "0000-01-01",
    "é" * 51,
]
_EDGE_CASE_LINES = ["", " \r", "\t", ",", "\ufeffKN-1,France\r"]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Rows for all tables, drawn from short lists of values so that they collide often."""
    draw = random.Random(seed)
    sizes = dict(zip(SOURCE_TABLES, (130, 70, 500, 130, 130, 14), strict=True))
    rows = {
        table.name: _generate_rows(draw, table, size) for table, size in sizes.items()
    }
    for name, table in UPDATES.items():
        changes = _generate_rows(draw, table, 40)
        new_keys = ["N1", "N2"] if table is SALES else [101, 102]
        changes += [(draw.choice(new_keys), *row[1:]) for row in changes[:6]]
        rows[name] = [
            (*row, date(2026, 1, draw.randint(1, 4))) for row in changes + changes[:9]
        ]
    archive = _generate_archive(draw)
    return rows | {
        "extract_lines": archive,
        "extract_corrections": _generate_corrections(draw, archive),
    }


def to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Tuples as an Arrow table."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, rows: Mapping[str, list[tuple]]) -> str:
    """Write all tables into the folder, empty where ``rows`` has none, and return its path."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_rows(draw: random.Random, table: SourceTable, size: int) -> list[tuple]:
    rows = [
        tuple(draw.choice(_VALUES_BY_COLUMN[name]) for name in table.bronze.names)
        for _ in range(size)
    ]
    return rows + rows[: size // 8]


def _generate_archive(draw: random.Random) -> list[tuple]:
    """A sound delivery, a damaged one, one with files missing, and one with no known file."""
    files = {(1, table): _generate_lines(draw, table, 3) for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        files[2, table] = _generate_lines(draw, table, 60 if table is SALES else 2)
    files |= {
        (5, table): _generate_lines(draw, table, 4) for table in (CUSTOMERS, LOCATIONS)
    }
    files[2, DEMOGRAPHICS] = files[2, DEMOGRAPHICS][:1]
    del files[2, CATEGORIES]
    archive = [(7, "CUST_INFO.CSV", 1, "cst_id"), (7, "notes.txt", 2, "none")]
    for (delivery_no, table), lines in files.items():
        first = 2 if (delivery_no, table) == (5, LOCATIONS) else 1
        for position, text in enumerate(lines):
            archive.append((delivery_no, table.file_name, first + 2 * position, text))
    draw.shuffle(archive)
    return archive


def _generate_corrections(draw: random.Random, archive: list[tuple]) -> list[tuple]:
    """Up to three new versions of each line, sound or not: blank, bad, or another of its file."""
    corrections = [(9, SALES.file_name, 2, "no such line", 1)]
    for *line, _ in archive:
        others = [text for _, file_name, _, text in archive if file_name == line[1]]
        for _ in range(draw.randrange(4)):
            text = draw.choice([" \r", "bad", *draw.choices(others, k=4)])
            corrections.append((*line, text, draw.randint(1, 4)))
    return corrections + corrections[::9]


def _generate_lines(draw: random.Random, table: SourceTable, damaged: int) -> list[str]:
    records = [
        ["" if value is None else str(value).replace("\n", "") for value in row]
        for row in _generate_rows(draw, table, 30 + damaged)
    ]
    for record in records[:damaged]:
        record[draw.randrange(len(record))] = draw.choice(_MALFORMED_FIELDS)
    header = ",".join(table.bronze.names)
    ending = draw.choice(["", "\r"])
    first = draw.choice([header, f"\ufeff{header.upper()} ", header[::-1]])
    return [
        line + ending for line in (first, *map(",".join, records), header)
    ] + _EDGE_CASE_LINES
