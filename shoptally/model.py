"""Declarative table schemas and the constraints that every write must satisfy.

Readers, validators and loaders all derive from these definitions, so each rule is declared once.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

PENDING = "pendiente"
PAID_STATUSES = ("pagado", "enviado", "entregado")
CANCELLED = "cancelado"
STATUSES = (PENDING, *PAID_STATUSES, CANCELLED)

PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
AMOUNT_SUM = "decimal(22,2)"
TIME = "timestamp_ntz"

# Staging tables use wider numeric types so that out-of-range values can be reported.
_UNCHECKED_TYPES = {"int": "bigint", PRICE: "decimal(18,4)", AMOUNT: "decimal(18,4)"}
_TYPE_LIMITS = {
    "int": (Decimal("-2147483648"), Decimal("2147483647")),
    PRICE: (Decimal("-99999999.99"), Decimal("99999999.99")),
    AMOUNT: (Decimal("-9999999999.99"), Decimal("9999999999.99")),
}


@dataclass(frozen=True)
class Field:
    """A column and its constraints. An omitted timestamp defaults to the load time."""

    name: str
    type: str
    required: bool = False
    default: bool | int | str | None = None
    max_length: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    parent: Table | None = None
    computed_as: str | None = None

    @property
    def limits(self) -> tuple[Decimal, Decimal] | None:
        """The minimum and maximum of the stored type, if a staged value can exceed them."""
        return _TYPE_LIMITS.get(self.type)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns, unique keys other than `id`, and staging table name."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    load_name: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @cached_property
    def load(self) -> Table:
        """The staging table that holds this table's unvalidated insert batches.

        `fila_id` is the row number, `lote_id` is the batch ID, and `omitidas` lists the columns
        that take their default values. A null in any other column is an explicit null.
        """
        if self.load_name is None:
            raise ValueError(f"{self.name} takes no insert batches")
        metadata_fields = (
            Field("fila_id", "bigint"),
            Field("lote_id", "bigint"),
            Field("omitidas", "array<string>"),
        )
        data_fields = (
            Field(f.name, _UNCHECKED_TYPES.get(f.type, f.type)) for f in self.fields
        )
        return Table(self.load_name, (*metadata_fields, *data_fields))


ID = Field("id", "bigint")

CATEGORIES = Table(
    "categorias",
    (
        ID,
        Field("nombre", "string", required=True, max_length=100),
        Field("descripcion", "string"),
        Field("created_at", TIME),
    ),
    unique=(("nombre",),),
    load_name="carga_categorias",
)

CUSTOMERS = Table(
    "usuarios",
    (
        ID,
        Field("email", "string", required=True, max_length=255),
        Field("nombre", "string", required=True, max_length=100),
        Field("password_hash", "string", required=True, max_length=255),
        Field("activo", "boolean", default=True),
        Field("created_at", TIME),
        Field("updated_at", TIME),
    ),
    unique=(("email",),),
    load_name="carga_usuarios",
)

PRODUCTS = Table(
    "productos",
    (
        ID,
        Field("codigo", "string", required=True, max_length=50),
        Field("nombre", "string", required=True, max_length=200),
        Field("descripcion", "string"),
        Field("precio", PRICE, required=True, minimum=0),
        Field("stock", "int", required=True, default=0, minimum=0),
        Field("categoria_id", "bigint", required=True, parent=CATEGORIES),
        Field("activo", "boolean", default=True),
        Field("created_at", TIME),
    ),
    unique=(("codigo",),),
    load_name="carga_productos",
)

ORDERS = Table(
    "ordenes",
    (
        ID,
        Field("usuario_id", "bigint", required=True, parent=CUSTOMERS),
        Field("total", AMOUNT, required=True, default=0, minimum=0),
        Field(
            "status",
            "string",
            required=True,
            default=PENDING,
            max_length=20,
            allowed=STATUSES,
        ),
        Field("created_at", TIME),
        Field("updated_at", TIME),
    ),
    load_name="carga_ordenes",
)

LINES = Table(
    "orden_detalles",
    (
        ID,
        Field("orden_id", "bigint", required=True, parent=ORDERS),
        Field("producto_id", "bigint", required=True, parent=PRODUCTS),
        Field("cantidad", "int", required=True, minimum=1),
        Field("precio_unitario", PRICE, required=True, minimum=0),
        Field("subtotal", AMOUNT, computed_as="cantidad * precio_unitario"),
    ),
    unique=(("orden_id", "producto_id"),),
    load_name="carga_detalles",
)

# Snapshots of orders after each change. Rows may be duplicated or arrive out of order.
ORDER_CHANGES = Table(
    "orden_cambios",
    (
        Field("cambio_id", "bigint"),
        Field("orden_id", "bigint"),
        Field("usuario_id", "bigint"),
        Field("total", AMOUNT),
        Field("status", "string"),
        Field("created_at", TIME),
        Field("updated_at", TIME),
        Field("recibido_at", TIME),
    ),
)

# Each request asks to delete every row it references. Requests may be duplicated.
DELETE_REQUESTS = Table(
    "bajas",
    (
        Field("baja_id", "bigint"),
        Field("orden_id", "bigint", parent=ORDERS),
        Field("usuario_id", "bigint", parent=CUSTOMERS),
        Field("producto_id", "bigint", parent=PRODUCTS),
        Field("categoria_id", "bigint", parent=CATEGORIES),
        Field("solicitado_at", TIME),
    ),
)

# Stored tables in dependency order, parents first. Tables at the same level are independent.
TABLES_BY_DEPENDENCY_LEVEL = ((CATEGORIES, CUSTOMERS), (PRODUCTS, ORDERS), (LINES,))
TABLES = tuple(table for level in TABLES_BY_DEPENDENCY_LEVEL for table in level)

# Unique keys that consist of a single text column.
TEXT_KEYS = [
    (table, key[0]) for table in TABLES for key in table.unique if len(key) == 1
]


def get_child_tables(parent: Table) -> list[tuple[Table, Field]]:
    """Return `(table, foreign key)` pairs for the stored tables that reference `parent`."""
    return [
        (table, key)
        for table in TABLES
        for key in table.foreign_keys
        if key.parent is parent
    ]
