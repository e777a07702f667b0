"""Stress-test variants of the sample tables: edge-case values, hot keys, frequent ties and empty tables."""

import random
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import SOURCE_TABLES

Rows = list[dict]

# All of these strings are synthetic and deliberately malformed.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "\\\\,",
    "two\nlines",
    "cr\ronly",
    "crlf\r\nend\n",
    "#hash",
    "\t",
    "null",
    "\\N",
    "Éé",
    "\ufffd",
    "😀",
    "\ufeffmark",
    "nul\0byte",
    "__HIVE_DEFAULT_PARTITION__",
    "../up=%41",
    "long" * 150,
]
_COMPACT_DATES = [
    "00000101",
    "19991231",
    "20200229",
    "20190229",
    "20201231",
    "20210101",
    "20190101\n",
    "+2019011",
]
_ISO_DATES = [
    "0000-01-01",
    "1582-10-10",
    "1969-12-31",
    "2020-03-08",
    "9999-12-31",
    "2020/2/30",
    "2020-1-1",
]
_EDGE_CASE_VALUES = {
    "selldate": _COMPACT_DATES,
    "numbian": [
        "-2147483648",
        "2147483647",
        "2147483648",
        "-0.9",
        "5.",
        ".5",
        "\t3",
        "3\n",
        "-000000000000007",
    ],
    "sellprice": ["999999999.99", "1000000000", "0", "5.", "1.234"],
    "dingscore": ["999999999.99", "0", "-1"],
    "sale_date": _ISO_DATES,
    "business_date": _ISO_DATES,
    "sale_time": [
        "02:30:00",
        "23:59:59",
        "00:00:00",
        "23:59:60",
        "1:02:03",
        "10:00:00.5",
    ],
    "modified_time": [
        "2020-03-08 02:30:00",
        "2020-12-01",
        "2020-01-01T00:00:00",
        "2020-02-30 10:00:00",
    ],
    "tender_detail_amount": [
        "99999999999999.9999",
        "99999999999999.99995",
        "-0.00005",
        ".5",
        "5.",
        "1e-9",
        "1d",
        "１",
    ],
    "order_no": ["0", "999999999999999999", "1000000000000000000", "+5"],
}
# This timestamp falls in the daylight saving gap of the test session's time zone.
_DST_GAP_TIMESTAMP = datetime(2020, 3, 8, 2, 30, 0, 1)
_HEADER = "a,b,c,d,e,f,g,h,i,j"
_EDGE_CASE_BODIES = [
    "",
    "\ufeff",
    "\n",
    "  ",
    "\r\r\n\n",
    _HEADER,
    f"\ufeff \r\n\n{_HEADER}\r ,S1,,,K1,red,, 3.9 \r\n  \n\t\n,,,,,,,,,,,,",
    f'"a,1","b\\"",c,d,e,f,g,h,i,j\n"x,y","","\\"q\\"",d\\e,"f\\g",h,"{"z," * 9000}",7," ",\x0b\x0c\x85\n',
    f"{_HEADER},k\n1,2,3,4,5,6,7,8,9,10,11\n",
    f"{_HEADER}\n{_HEADER}\n\ufeff,S1,,,K1,red,,-2147483648\n",
]


def write_variant(
    source_dir: str,
    target_dir: Path,
    transform: Callable[[str, Rows, random.Random], Rows],
) -> str:
    """Write a transformed copy of each source table and return the output directory."""
    for name in SOURCE_TABLES:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = transform(name, table.to_pylist(), random.Random(name))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
            row_group_size=1_000,
        )
    return str(target_dir)


def emptied(name: str, rows: Rows, chance: random.Random) -> Rows:
    """Return no rows, producing an empty table."""
    return []


def with_awkward_values(name: str, rows: Rows, chance: random.Random) -> Rows:
    """Replace a few percent of all values with edge cases and duplicate some rows."""
    if name == "landing_files":
        duplicate_files = (
            (f"stock/{i}-{suffix}.csv", body)
            for i, body in enumerate(_EDGE_CASE_BODIES)
            for suffix in "ab"
        )
        return rows + [
            {"file_key": key, "landed_at": _DST_GAP_TIMESTAMP, "body": body}
            for key, body in duplicate_files
        ]
    if name == "offers":
        return [_make_edge_case_offer(row, chance) for row in rows]

    def maybe_corrupt(column: str, value: str | None) -> str | None:
        if column in _EDGE_CASE_VALUES and chance.random() < 0.04:
            return chance.choice(_EDGE_CASE_VALUES[column])
        return chance.choice(_EDGE_CASE_STRINGS) if chance.random() < 0.03 else value

    rows_with_duplicates = rows + chance.sample(rows, len(rows) // 4)
    return [
        {column: maybe_corrupt(column, value) for column, value in row.items()}
        for row in rows_with_duplicates
    ]


def _make_edge_case_offer(offer: dict, chance: random.Random) -> dict:
    timestamps = [
        None,
        _DST_GAP_TIMESTAMP,
        datetime(2020, 7, 1),
        datetime(2020, 6, 30, 23, 59, 59, 999_999),
    ]
    values_by_column = {
        "offer_name": _EDGE_CASE_STRINGS,
        "offer_status": _EDGE_CASE_STRINGS,
        "terms": [*_EDGE_CASE_STRINGS, "x" * 40_000],
        "parent_offer_id": [None, -1, offer["offer_id"]],
        "valid_from": [None, date.min, date(2021, 1, 1)],
        "valid_to": [None, date.max, date(2018, 1, 1)],
        "max_uses": [None, -1, 0],
        "created_at": timestamps,
        "updated_at": timestamps,
    }
    return offer | {
        column: chance.choice(values)
        for column, values in values_by_column.items()
        if chance.random() < 0.3
    }


_HOT_KEY_COLUMNS = {
    "goods": [["smalllei", "midlei", "typecolorid"], ["typeid", "color"]],
    "stock_moves": [
        ["area", "stockid"],
        ["kuanid", "color"],
        ["stockid", "kuanid", "color"],
        ["area", "selldate"],
    ],
    "tenders": [
        ["id"],
        ["store_code", "tender_openid", "tender_detail_amount"],
        ["order_unique_id"],
        ["activity_id", "sale_date"],
    ],
    "students": [["id"], ["name", "birth", "address"]],
    "offers": [["parent_offer_id"], ["activity_id"]],
    "landing_files": [["body"]],
}


def with_hot_keys(name: str, rows: Rows, chance: random.Random) -> Rows:
    """Skew each grouping or join key by assigning the same value to about a third of the rows."""
    for key_columns in _HOT_KEY_COLUMNS[name]:
        sampled_row = chance.choice(
            [row for row in rows if all(row[column] for column in key_columns)]
        )
        hot_key = {column: sampled_row[column] for column in key_columns}
        rows = [row | hot_key if chance.random() < 1 / 3 else row for row in rows]
    return rows


# A few values per column, covering both sides of the report thresholds.
_LOW_CARDINALITY_VALUES = {
    "area": "east west",
    "stockid": "S1 S2 S3 S4",
    "store_code": "S1 S2",
    "kuanid": "K1 K2 K3 K4 K5 K6 K7 K8 K9",
    "typeid": "K0 K1 K2 K3 K4 K5 K6 K7 K8",
    "color": "red blue grey",
    "owner": "us them",
    "sellmonth": "202010 202011 202012",
    "selldate": "20191230 20200703 20200704 20201001 20201002 20201130 20201201 20201203 20201204 20201208 20201231",
    "reasonbian": "sale sale return receipt transfer_in transfer_out count",
    "numbian": "-2 -1 0 1 2",
    "id": " ".join(str(i) for i in range(600)),
    "create_time": "early late",
    "uuid": "u1 u2",
    "order_unique_id": " ".join(f"U{i}" for i in range(40)),
    "order_id": " ".join(f"O{i}" for i in range(60)),
    "order_type": "sale sale refund",
    "tender_openid": "P1 P2 P3",
    "tender_detail_amount": "5 5.0 -5 0",
    "business_date": "2020-12-01 2020-12-31",
    "sale_date": "2019-12-01 2020-09-30 2020-12-01 2020-12-31 2021-01-01",
    "sale_time": "00:00:00 00:02:00 00:04:01 00:34:00 01:04:00 23:30:01 23:59:00",
}


def with_crowded_values(name: str, rows: Rows, chance: random.Random) -> Rows:
    """Sample columns from low-cardinality values and null, so ties, equal sums and boundary values are common."""
    values_by_column = {
        column: [None, *values.split() * 6]
        for column, values in _LOW_CARDINALITY_VALUES.items()
        if column in rows[0]
    }
    if name == "tenders":
        values_by_column["modified_time"] = [
            None,
            "2020-11-30 23:59:59",
            "2020-12-01 00:00:00",
        ]
    return [
        row
        | {column: chance.choice(values) for column, values in values_by_column.items()}
        for row in rows
    ]
