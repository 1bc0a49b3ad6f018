"""Keys, column types and source headers of the input tables."""

import re
from dataclasses import dataclass, field, replace

PAIR_KEY = ("store_id", "sku_id")
PAIR_DAY_KEY = (*PAIR_KEY, "sale_date")
PAIR_WEEK_KEY = (*PAIR_KEY, "week")

ID_TYPES = ("bigint", "string")

# A product's selling price, purchase cost and units per pack.
PRICING_COLUMNS = ("price", "cost", "pack_size")


@dataclass(frozen=True)
class TableSpec:
    """Specification of an input table: column types, key and the mapping from source headers to columns."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    headers: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def column_headers(self) -> list[str]:
        """The source file header of each column, defaulting to the column name if unmapped."""
        header_by_column = {column: header for header, column in self.headers.items()}
        return [header_by_column.get(column, column) for column in self.types]


@dataclass(frozen=True)
class SourceFormat:
    """Retailer-specific overrides of the default input format.

    ``headers`` optionally maps raw file headers to column names, per table. ``id_type`` is the
    data type of store and product IDs; ``string`` IDs are compared exactly, so 007 does not match 7. With
    ``priced_sales``, the ``PRICING_COLUMNS`` come from the sales table instead of the SKU catalog.
    """

    headers: dict[str, dict[str, str]] = field(default_factory=dict)
    id_type: str = "bigint"
    sheet_separator: str = ","
    priced_sales: bool = False

    def __post_init__(self) -> None:
        if self.id_type not in ID_TYPES:
            raise ValueError(
                f"The id type must be one of {ID_TYPES}, not {self.id_type!r}."
            )
        columns_by_table = {spec.name: spec.types for spec in self.layouts}
        for table, mapping in self.headers.items():
            if unknown_columns := [
                column
                for column in mapping.values()
                if column not in columns_by_table.get(table, ())
            ]:
                raise ValueError(
                    f"The header map names columns that {table} does not have: {unknown_columns}."
                )

    @property
    def sales(self) -> TableSpec:
        return PRICED_SALES if self.priced_sales else DAILY_SALES

    @property
    def products(self) -> TableSpec:
        return SHELF_LIVES if self.priced_sales else SKU_CATALOG

    @property
    def layouts(self) -> list[TableSpec]:
        """The specs of all input tables."""
        return list(
            {
                spec.name: spec for spec in (*TABLE_SPECS, self.sales, self.products)
            }.values()
        )

    def adapt(self, spec: TableSpec) -> TableSpec:
        types = {
            column: self.id_type if column in PAIR_KEY else data_type
            for column, data_type in spec.types.items()
        }
        return replace(
            spec, types=types, headers=self.headers.get(spec.name, spec.headers)
        )

    def with_ids(self, schema: str) -> str:
        """Rewrite a DDL schema so that its bigint store and product IDs use this format's ``id_type``."""
        return re.sub(r"\b(store_id|sku_id) bigint\b", rf"\1 {self.id_type}", schema)


# Headers match the retailer's sales export and its product, store and inventory sheets.
DAILY_SALES = TableSpec(
    "daily_sales",
    {"store_id": "bigint", "sku_id": "bigint", "sale_date": "date", "units": "int"},
    key=PAIR_DAY_KEY,
    headers={"Loc": "store_id", "Sku": "sku_id", "Fecha": "sale_date", "Uni": "units"},
)
SKU_CATALOG = TableSpec(
    "sku_catalog",
    {
        "sheet_row": "bigint",
        "sku_id": "bigint",
        "price": "double",
        "cost": "double",
        "shelf_life_days": "int",
        "pack_size": "int",
    },
    key=("sku_id",),
    headers={
        "Sku": "sku_id",
        "Precio": "price",
        "Costo": "cost",
        "TiempoVida": "shelf_life_days",
        "TamañoSurtido": "pack_size",
    },
)
STORE_CATALOG = TableSpec(
    "store_catalog",
    {
        "sheet_row": "bigint",
        "store_id": "bigint",
        "region": "string",
        "market": "string",
    },
    key=("store_id",),
    headers={"LOC": "store_id", "REGION": "region", "PLAZA": "market"},
)
OPENING_INVENTORY = TableSpec(
    "opening_inventory",
    {
        "sheet_row": "bigint",
        "store_id": "bigint",
        "sku_id": "bigint",
        "opening_units": "int",
    },
    key=PAIR_KEY,
    headers={"Loc": "store_id", "Sku": "sku_id", "Inventario": "opening_units"},
)
SALES_TEXT = TableSpec(
    "sales_text",
    {"file_name": "string", "line_no": "bigint", "line": "string"},
    key=("file_name", "line_no"),
)
SALES_FEED = TableSpec(
    "sales_feed",
    {"message_id": "bigint", "received_at": "timestamp", **DAILY_SALES.types},
    key=("message_id",),
)
STOCK_COUNTS = TableSpec(
    "stock_counts",
    {
        "count_id": "bigint",
        "counted_at": "timestamp",
        "store_id": "bigint",
        "sku_id": "bigint",
        "units_on_hand": "int",
    },
    key=("count_id",),
)
SHELF_AUDITS = TableSpec(
    "shelf_audits",
    {
        "audit_id": "bigint",
        "counted_at": "timestamp",
        "store_id": "bigint",
        "sku_id": "bigint",
        "units_on_hand": "int",
    },
    key=("audit_id",),
)
OFFER_CALENDAR = TableSpec(
    "offer_calendar",
    {
        "offer_id": "bigint",
        "sku_id": "bigint",
        "market": "string",
        "offer_date": "date",
    },
    key=("offer_id",),
)

# Sales and SKU catalog specs for retailers whose sales include the pricing columns.
PRICED_SALES = replace(
    DAILY_SALES,
    types={
        **DAILY_SALES.types,
        "price": "double",
        "cost": "double",
        "pack_size": "bigint",
    },
    headers={
        **DAILY_SALES.headers,
        "Precio": "price",
        "Costo": "cost",
        "TamañoSurtido": "pack_size",
    },
)
SHELF_LIVES = replace(
    SKU_CATALOG,
    types={"sheet_row": "bigint", "sku_id": "bigint", "shelf_life_days": "int"},
    headers={"Sku": "sku_id", "TiempoVida": "shelf_life_days"},
)

# Planner-supplied sheets, stored outside the input directory.
STORE_BUDGETS = TableSpec(
    "store_budgets", {"store_id": "bigint", "store_budget": "double"}, key=("store_id",)
)
PRODUCT_SUPPLIES = TableSpec(
    "product_supplies", {"sku_id": "bigint", "supply_units": "bigint"}, key=("sku_id",)
)

SHEET_SPECS = (SKU_CATALOG, STORE_CATALOG, OPENING_INVENTORY)
TABLE_SPECS = (
    DAILY_SALES,
    *SHEET_SPECS,
    SALES_TEXT,
    SALES_FEED,
    STOCK_COUNTS,
    SHELF_AUDITS,
    OFFER_CALENDAR,
)
DEFAULT_SOURCE_FORMAT = SourceFormat()

PAIR_SCHEMA = "store_id bigint, sku_id bigint"
WEEKLY_SCHEMA = f"{PAIR_SCHEMA}, week date, weekly_units bigint"
WEEKLY_WITH_COUNTS_SCHEMA = f"{WEEKLY_SCHEMA}, source_rows bigint"
