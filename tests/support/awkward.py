"""A small synthetic shop dataset covering the edge cases that the table schemas allow.

Only ids are unique and only required columns are guaranteed non-null. The data includes negative
amounts, invalid statuses, orphaned foreign keys, ties, and boundary timestamps and lengths.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from shoptally.model import STATUSES

ONE_MICROSECOND = timedelta(microseconds=1)
# Deliberately garbled synthetic strings that exercise quoting, escaping, trimming and null markers.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  padded  ",
        "NULL",
        "null",
        "%N",
        "%25",
        "%0A",
        "\\N",
        "\\",
        'ends in \\"',
        '""',
    ),
    *(
        'say "hi", twice',
        "a,b",
        "line\nbreak",
        "cr\rlf\r\n",
        "\ttab",
        "nul\0byte",
        "\ufeffmark",
    ),
    *(
        "# note",
        "café",
        "cafe\u0301",
        "Zebra",
        "apple",
        "\U0001f600",
        "\uffff",
        "a\u2028b\x85",
    ),
]
EDGE_CASE_STATUSES = [
    "",
    "Cancelado",
    "pagado ",
    "1",
    "a/b=c",
    "otros",
    "__HIVE_DEFAULT_PARTITION__",
]
# Midnights that fall on a report cutoff or exactly 90 days before the start of a month.
_BOUNDARY_DATES = [
    "2023-01-01",
    "2025-01-01",
    "2025-03-03",
    "2025-10-23",
    "2025-11-22",
    "2026-01-21",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        datetime.fromisoformat(day) - offset * ONE_MICROSECOND
        for day in _BOUNDARY_DATES
        for offset in (0, 1)
    ),
    datetime(2022, 6, 30, 23, 59),
    datetime(2025, 3, 9, 2, 30),  # falls in a DST gap in the test time zone
    datetime(2026, 1, 1),
    datetime(2026, 3, 1),
    None,
]
LOAD_AMOUNTS = [
    *(
        "0",
        "-0.004",
        "-0.005",
        "0.005",
        "99999999.994",
        "99999999.995",
        "-99999999.995",
    ),
    *(
        "9999999999.994",
        "9999999999.995",
        "99999999999999.9999",
        "-99999999999999.9999",
    ),
]
LOAD_COUNTS = [
    0,
    -1,
    101,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    2**63 - 1,
    -(2**63),
]


class _DataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, odds: float = 0.1):
        return self.choice(edge_cases) if self.random() < odds else default

    def time(self) -> datetime | None:
        return self.mostly(
            datetime(2024, 6, 1) + self.random() * timedelta(days=600),
            EDGE_CASE_TIMESTAMPS,
            0.3,
        )

    def text(self) -> str:
        return self.choice(EDGE_CASE_TEXTS)

    def status(self, odds: float = 0.15) -> str:
        return self.mostly(self.choice(STATUSES), EDGE_CASE_STATUSES, odds)

    def amount(self) -> Decimal:
        default = self.choice(["0.01", "10.00", "99.99", "100.00", "200.00", "250.00"])
        return Decimal(
            self.mostly(default, ["0", "-0.01", "-300.00", "500.00", "500.01"], 0.2)
        )

    def load_amount(self) -> Decimal:
        return Decimal(self.mostly(f"{self.uniform(0, 50):.4f}", LOAD_AMOUNTS))

    def load_text(self, default: str, max_length: int) -> str:
        at_limit = "\U0001f600" * max_length
        return self.mostly(
            default,
            [
                at_limit,
                at_limit + "  ",
                at_limit + "x",
                at_limit + "\t",
                default + " " * max_length,
            ],
        )

    def stored(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        ids = [-3, 0, 2**40, *(n for n in range(1, count) if n % 11)]
        return [{"id": n, **make_row()} for n in self.sample(ids, len(ids))]

    def batches(
        self, count: int, make_row: Callable[[], dict], often_omitted: list[str]
    ) -> list[dict]:
        rows = []
        for row_id in self.sample(range(count * 3), count):
            row = {"id": self.randrange(count * 2), **make_row()}
            for column in row:
                row[column] = self.mostly(row[column], [None], 0.01)
            omitted = [
                c for c in row if self.random() < (0.5 if c in often_omitted else 0.01)
            ]
            if "subtotal" in row and self.random() < 0.97:
                omitted.append("subtotal")
            omitted = self.mostly(
                omitted, [None, [*omitted, None, "ID", "otra"], omitted * 2]
            )
            batch_id = self.randrange(-2, count * 2 // 3)
            rows.append(
                {"fila_id": row_id, "lote_id": batch_id, "omitidas": omitted, **row}
            )
        return rows

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * 20
        return self.sample(rows, len(rows))


def generate_edge_case_shop(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all twelve tables as lists of rows, keyed by table name."""
    gen = _DataGenerator(seed)
    return {
        **_generate_stored_tables(gen),
        **_generate_load_tables(gen),
        **_generate_feeds(gen),
    }


def _generate_stored_tables(gen: _DataGenerator) -> dict[str, list[dict]]:
    extreme_timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]

    def make_category() -> dict:
        return {
            "nombre": gen.text(),
            "created_at": gen.mostly(gen.time(), extreme_timestamps, 0.5),
        }

    def make_customer() -> dict:
        return {
            "email": f"{gen.mostly('c', ['C', ' c'], 0.3)}{gen.randrange(60)}@shop.test",
            "nombre": gen.text(),
            "password_hash": gen.text(),
            "activo": gen.choice([True, False, None]),
            "created_at": gen.time(),
            "updated_at": gen.time(),
        }

    def make_product() -> dict:
        return {
            "codigo": f"SKU{gen.randrange(60)}",
            "nombre": gen.text(),
            "descripcion": gen.mostly(gen.text(), [None, "long " * 9000]),
            "precio": gen.mostly(gen.amount(), [Decimal("99999999.99")]),
            "stock": gen.choice([0, 0, 3, 40, -2, 2**31 - 1]),
            "categoria_id": gen.mostly(gen.randrange(6), [11, 2**40]),
            "activo": gen.choice([True, False, None]),
            "created_at": gen.time(),
        }

    def make_order() -> dict:
        return {
            "usuario_id": gen.mostly(gen.randrange(55), [5], 0.3),
            "total": gen.amount(),
            "status": gen.status(),
            "created_at": gen.time(),
            "updated_at": _generate_change_time(gen),
        }

    def make_order_line() -> dict:
        order_id = gen.mostly(gen.randrange(260), [7], 0.15)
        return {
            "orden_id": order_id,
            "producto_id": gen.mostly(
                order_id % 12 * 4 + gen.randrange(5), [3, 59, 2**40], 0.2
            ),
            "cantidad": gen.mostly(gen.randrange(1, 4), [0, -5, 2**31 - 1], 0.02),
            "precio_unitario": gen.amount(),
            "subtotal": gen.amount(),
        }

    return {
        "categorias": gen.stored(12, make_category),
        "usuarios": gen.stored(70, make_customer),
        "productos": gen.stored(70, make_product),
        "ordenes": gen.stored(280, make_order),
        "orden_detalles": gen.stored(1000, make_order_line),
    }


def _generate_load_tables(gen: _DataGenerator) -> dict[str, list[dict]]:
    def make_category() -> dict:
        name = gen.mostly(f"K{gen.randrange(40)}", EDGE_CASE_TEXTS, 0.3)
        return {
            "nombre": gen.load_text(name, 100),
            "descripcion": "x",
            "created_at": gen.time(),
        }

    def make_customer() -> dict:
        email = f"{gen.choice('ccC')}{gen.randrange(50, 130)}@shop.test"
        return {
            "email": gen.load_text(email, 255),
            "nombre": gen.load_text(gen.text(), 100),
            "password_hash": gen.load_text("made-up", 255),
            "activo": gen.choice([True, False, None]),
            "created_at": gen.time(),
            "updated_at": gen.time(),
        }

    def make_product() -> dict:
        return {
            "codigo": gen.load_text(f"SKU{gen.randrange(40, 200)}", 50),
            "nombre": gen.load_text(gen.text(), 200),
            "descripcion": gen.text(),
            "precio": gen.load_amount(),
            "stock": gen.mostly(gen.randrange(9), LOAD_COUNTS),
            "categoria_id": gen.mostly(gen.randrange(12), list(range(80)), 0.3),
            "activo": gen.choice([True, False, None]),
            "created_at": gen.time(),
        }

    def make_order() -> dict:
        return {
            "usuario_id": gen.mostly(gen.randrange(70), list(range(350)), 0.3),
            "total": gen.load_amount(),
            "status": gen.load_text(gen.status(odds=0.05), 20),
            "created_at": gen.time(),
            "updated_at": gen.time(),
        }

    def make_order_line() -> dict:
        return {
            "orden_id": gen.mostly(gen.randrange(12), list(range(450))),
            "producto_id": gen.mostly(gen.randrange(20), list(range(330))),
            "cantidad": gen.mostly(gen.randrange(1, 9), LOAD_COUNTS),
            "precio_unitario": gen.load_amount(),
            "subtotal": gen.load_amount(),
        }

    return {
        "carga_categorias": gen.batches(
            40, make_category, ["id", "descripcion", "created_at"]
        ),
        "carga_usuarios": gen.batches(
            150, make_customer, ["id", "activo", "created_at"]
        ),
        "carga_productos": gen.batches(
            150, make_product, ["id", "stock", "descripcion", "activo"]
        ),
        "carga_ordenes": gen.batches(
            200, make_order, ["id", "total", "status", "updated_at"]
        ),
        "carga_detalles": gen.batches(600, make_order_line, ["id"]),
    }


def _generate_change_time(gen: _DataGenerator) -> datetime | None:
    hours = gen.choice([0, 0, 1, 24, 24, 48, 72])
    timestamp = (
        datetime(2026, 1, 10)
        + timedelta(hours=hours)
        + gen.mostly(0, [1], 0.2) * ONE_MICROSECOND
    )
    return gen.mostly(timestamp, [None], 0.15)


def _generate_feeds(gen: _DataGenerator) -> dict[str, list[dict]]:
    order_changes = [
        {
            "cambio_id": change_id,
            "orden_id": gen.mostly(gen.randrange(200, 340), [7], 0.3),
            "usuario_id": gen.randrange(80),
            "total": gen.amount(),
            "status": gen.mostly(gen.status(), ["pendiente"], 0.4),
            "created_at": gen.time(),
            "updated_at": _generate_change_time(gen),
            "recibido_at": datetime(2026, 1, 20),
        }
        for change_id in range(500)
    ]
    delete_requests = [
        {
            "baja_id": request_id,
            "orden_id": gen.mostly(gen.randrange(300), [None]),
            "usuario_id": gen.mostly(None, list(range(80)), 0.2),
            "producto_id": gen.mostly(None, list(range(80)), 0.2),
            "categoria_id": gen.mostly(None, list(range(14)), 0.05),
        }
        for request_id in range(400)
    ]
    return {
        "orden_cambios": gen.with_repeats(order_changes),
        "bajas": gen.with_repeats(delete_requests),
    }
