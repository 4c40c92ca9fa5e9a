"""The seven-table order model: declared schemas, lengths, defaults, keys and references.

Feeds arrive as ``stores``, ``customers``, ``ingredients``, ``menu_items``,
``item_ingredients``, ``order_headers`` and ``order_items``. Once loaded, the
header feed becomes the ``orders`` table (one current row per order, without the
feed's ``ingested_at``); the line feed becomes ``order_items`` likewise.

Spark's Parquet tables do not enforce keys, checks or ``varchar`` lengths, so the
rules are kept here as plain data and checked by :mod:`tillroll.operators.integrity`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
ID = T.LongType()
TS = T.TimestampNTZType()
TEXT = T.StringType()

# Load time used for column defaults and reports that need "now".
AS_OF = "2026-01-01 00:00:00"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_length: int | None = None
    default: str | None = None  # a Spark SQL expression, applied only when the column is absent


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # cascade, set_null or restrict


@dataclass(frozen=True)
class TableSpec:
    name: str
    target: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[tuple[str, str], ...] = ()  # (column, SQL predicate that must hold)
    references: tuple[ForeignKey, ...] = ()
    feed_only: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def target_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in self.feed_only]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


STORES = TableSpec(
    name="stores", target="stores",
    columns=(
        Column("store_id", ID),
        Column("address", TEXT, max_length=255),
        Column("city", TEXT, max_length=100),
        Column("phone_number", TEXT, max_length=20),
        Column("opened_at", TS, required=False, default=f"timestamp_ntz'{AS_OF}'"),
    ),
    key=("store_id",), unique=("phone_number",),
)

CUSTOMERS = TableSpec(
    name="customers", target="customers",
    columns=(
        Column("customer_id", ID),
        Column("first_name", TEXT, max_length=100),
        Column("last_name", TEXT, max_length=100),
        Column("email", TEXT, max_length=255),
        Column("phone_number", TEXT, max_length=20),
        Column("created_at", TS, required=False, default=f"timestamp_ntz'{AS_OF}'"),
    ),
    key=("customer_id",), unique=("email", "phone_number"),
)

INGREDIENTS = TableSpec(
    name="ingredients", target="ingredients",
    columns=(
        Column("ingredient_id", ID),
        Column("name", TEXT, max_length=100),
        Column("stock_quantity", MONEY, default="cast(0 as decimal(10,2))"),
        Column("unit", TEXT, max_length=20),
    ),
    key=("ingredient_id",), unique=("name",),
)

MENU_ITEMS = TableSpec(
    name="menu_items", target="menu_items",
    columns=(
        Column("item_id", ID),
        Column("name", TEXT, max_length=150),
        Column("category", TEXT, max_length=50),
        Column("size", TEXT, required=False, max_length=20),
        Column("price", MONEY),
    ),
    key=("item_id",),
)

ITEM_INGREDIENTS = TableSpec(
    name="item_ingredients", target="item_ingredients",
    columns=(
        Column("item_id", ID),
        Column("ingredient_id", ID),
        Column("quantity_required", MONEY),
    ),
    key=("item_id", "ingredient_id"),
    references=(
        ForeignKey("item_id", "menu_items", "item_id", "cascade"),
        ForeignKey("ingredient_id", "ingredients", "ingredient_id", "restrict"),
    ),
)

ORDER_HEADERS = TableSpec(
    name="order_headers", target="orders",
    columns=(
        Column("order_id", ID),
        Column("customer_id", ID, required=False),
        Column("store_id", ID),
        Column("order_timestamp", TS, default=f"timestamp_ntz'{AS_OF}'"),
        Column("total_amount", MONEY),
        Column("status", TEXT, max_length=50, default="'Pending'"),
        Column("ingested_at", TS, required=False),
    ),
    key=("order_id",),
    references=(
        ForeignKey("customer_id", "customers", "customer_id", "set_null"),
        ForeignKey("store_id", "stores", "store_id", "restrict"),
    ),
    feed_only=("ingested_at",),
)

ORDER_ITEMS = TableSpec(
    name="order_items", target="order_items",
    columns=(
        Column("order_item_id", ID),
        Column("order_id", ID),
        Column("item_id", ID),
        Column("quantity", T.IntegerType()),
        Column("price_at_time_of_order", MONEY),
        Column("ingested_at", TS, required=False),
    ),
    key=("order_item_id",),
    checks=(("quantity", "quantity > 0"),),
    references=(
        ForeignKey("order_id", "order_headers", "order_id", "cascade"),
        ForeignKey("item_id", "menu_items", "item_id", "restrict"),
    ),
    feed_only=("ingested_at",),
)

# Parents before children: the order in which tables are loaded and written.
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (STORES, CUSTOMERS, INGREDIENTS, MENU_ITEMS, ITEM_INGREDIENTS,
                        ORDER_HEADERS, ORDER_ITEMS)
}

# Master data with validity times, read by reports but not loaded into the order store.
INGREDIENT_COSTS = TableSpec(
    name="ingredient_costs", target="ingredient_costs",
    columns=(Column("ingredient_id", ID), Column("valid_from", TS), Column("unit_cost", T.DecimalType(10, 4))),
    key=("ingredient_id", "valid_from"),
)

STORE_UTC_OFFSETS = TableSpec(
    name="store_utc_offsets", target="store_utc_offsets",
    columns=(Column("store_id", ID), Column("valid_from", TS), Column("utc_offset_minutes", T.IntegerType())),
    key=("store_id", "valid_from"),
)

TIMED_TABLES: dict[str, TableSpec] = {t.name: t for t in (INGREDIENT_COSTS, STORE_UTC_OFFSETS)}

FEEDS = tuple(TABLES)


def spec(name: str) -> TableSpec:
    """Look a table up by feed name or by target name (``orders``)."""
    if name in TABLES or name in TIMED_TABLES:
        return TABLES.get(name) or TIMED_TABLES[name]
    for t in TABLES.values():
        if t.target == name:
            return t
    raise KeyError(name)
