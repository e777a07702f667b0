"""Source table schemas.

The four CSV exports have inconsistent header names, so their columns are mapped by position. Every column is read
as a string.
"""

from collections.abc import Iterable, Sequence

# Product catalogue. typecolorid is a style (typeid) in one colour; biglei, midlei and smalllei are its categories.
GOODS_COLUMNS = (
    "typecolorid",
    "typeid",
    "biglei",
    "midlei",
    "smalllei",
    "gendar",
    "yearseason",
    "goodsyear",
    "goodsseason",
    "color",
    "sellmonth",
    "selltpt",
    "dingscore",
    "yunyingscore",
    "boduan",
    "sellprice",
    "serialid",
    "bantype",
)

# Stock movements. stockid is the store, kuanid the style, reasonbian the reason and numbian the signed quantity.
STOCK_MOVE_COLUMNS = (
    "area",
    "stockid",
    "sellmonth",
    "selldate",
    "kuanid",
    "color",
    "reasonbian",
    "numbian",
    "owner",
    "stocktype",
)

# Point-of-sale (POS) payment lines. All versions of a line share the same id; tender_openid identifies the payer.
TENDER_COLUMNS = (
    "id",
    "create_time",
    "modified_time",
    "order_unique_id",
    "uuid",
    "store_code",
    "business_date",
    "sale_date",
    "sale_time",
    "order_type",
    "order_no",
    "tender_openid",
    "tender_no",
    "tender_company",
    "tender_quantity",
    "tender_detail_amount",
    "tender_description",
    "tender_dept_name",
    "tender_dept_id",
    "activity_id",
    "activity_abbreviation",
    "summary_status",
    "business_type",
    "order_number",
    "order_id",
)

# Student roster. birth is the year of birth.
STUDENT_COLUMNS = ("id", "name", "sex", "birth", "department", "address")

CSV_EXPORTS = {
    "goods": GOODS_COLUMNS,
    "stock_moves": STOCK_MOVE_COLUMNS,
    "tenders": TENDER_COLUMNS,
    "students": STUDENT_COLUMNS,
}

# One row per uploaded file, including its full text.
LANDING_FILES_SCHEMA = "file_key string, landed_at timestamp_ntz, body string"


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


def get_leading_columns(
    columns: Sequence[str], required_columns: Iterable[str]
) -> list[str]:
    """Return `columns` up to and including the last required column.

    When rows are compared column by column, later columns only break ties between rows that match on all of these,
    so they can be pruned.
    """
    return list(columns[: max(columns.index(name) for name in required_columns) + 1])
