"""Sequential reference implementation of batch inserts, used to verify the distributed loader.

The constraints are deliberately duplicated here rather than imported from the library's model.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

LOAD_TABLES = {
    "categorias": "carga_categorias",
    "usuarios": "carga_usuarios",
    "productos": "carga_productos",
    "ordenes": "carga_ordenes",
    "orden_detalles": "carga_detalles",
}
_NATURAL_KEYS = {
    "categorias": [("nombre",)],
    "usuarios": [("email",)],
    "productos": [("codigo",)],
    "orden_detalles": [("orden_id", "producto_id")],
}
_FOREIGN_KEYS = {
    "categoria_id": "categorias",
    "usuario_id": "usuarios",
    "orden_id": "ordenes",
    "producto_id": "productos",
}
_VALID_RANGES = {
    "precio": (0, Decimal("99999999.99")),
    "precio_unitario": (0, Decimal("99999999.99")),
    "total": (0, Decimal("9999999999.99")),
    "subtotal": (0, Decimal("9999999999.99")),
    "stock": (0, 2**31 - 1),
    "cantidad": (1, 2**31 - 1),
}
_OPTIONAL_COLUMNS = {"descripcion", "activo", "created_at", "updated_at"}
_STATUSES = {"pendiente", "pagado", "enviado", "entregado", "cancelado"}


@dataclass
class SequentialLoader:
    """Loads five in-memory tables, tracking the rows `added` to each and a `ledger` of all batches."""

    tables: dict[str, list[dict]]
    now: datetime
    added: dict[str, list[dict]] = field(default_factory=dict)
    ledger: list[dict] = field(default_factory=list)

    def load_all(self, data: dict[str, list[dict]]) -> SequentialLoader:
        for table, load_table in LOAD_TABLES.items():
            self.load(table, data[load_table])
        return self

    def load(self, table: str, load_rows: list[dict]) -> SequentialLoader:
        ids_by_table = {
            name: {row["id"] for row in self.tables.get(name, [])}
            for name in LOAD_TABLES
        }
        existing_rows = self.tables.get(table, [])
        batches = defaultdict(list)
        for load_row in sorted(
            load_rows, key=lambda row: (row["lote_id"], row["fila_id"])
        ):
            batches[load_row["lote_id"]].append(
                self._checked(table, load_row, ids_by_table)
            )

        existing_keys = set(_keys(table, existing_rows))
        accepted = {}
        for batch_id, rows in batches.items():
            if all(rows):
                keys = _keys(table, rows)
                if len(set(keys)) == len(keys) and existing_keys.isdisjoint(keys):
                    existing_keys.update(keys)
                    accepted[batch_id] = rows

        new_rows = [row for rows in accepted.values() for row in rows]
        max_id = max(
            (row["id"] for row in existing_rows + new_rows if row["id"] is not None),
            default=0,
        )
        for new_id, row in enumerate(
            [row for row in new_rows if row["id"] is None], max_id + 1
        ):
            row["id"] = new_id

        self.added[table] = new_rows
        rows_to_insert = [
            {name: row[name] for name in row if name != "fila_id"} for row in new_rows
        ]
        self.tables = {**self.tables, table: existing_rows + rows_to_insert}
        self.ledger += [
            {
                "tabla": table,
                "lote_id": batch_id,
                "filas": len(rows),
                "aceptado": batch_id in accepted,
                "min_id": (
                    min(row["id"] for row in rows) if batch_id in accepted else None
                ),
            }
            for batch_id, rows in batches.items()
        ]
        return self

    def _checked(
        self, table: str, load_row: dict, ids_by_table: dict[str, set]
    ) -> dict | None:
        """Return the row as it would be stored, or None if it violates a row-level constraint."""
        omitted = set(load_row["omitidas"] or [])
        defaults = {
            "activo": True,
            "stock": 0,
            "total": Decimal(0),
            "status": "pendiente",
        }
        defaults |= {"created_at": self.now, "updated_at": self.now}
        max_lengths = {"email": 255, "password_hash": 255, "codigo": 50, "status": 20}
        max_lengths["nombre"] = 200 if table == "productos" else 100

        row = {"fila_id": load_row["fila_id"]}
        for name in list(load_row)[3:]:
            value = defaults.get(name) if name in omitted else load_row[name]
            if name == "subtotal":
                value = (
                    row["cantidad"] * row["precio_unitario"]
                    if name in omitted
                    else None
                )
            if value is None and name not in _OPTIONAL_COLUMNS | (omitted & {"id"}):
                return None
            if isinstance(value, Decimal):
                value = value.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
            if name in max_lengths:
                if value[max_lengths[name] :].strip(" "):
                    return None
                value = value[: max_lengths[name]]
            if (
                name in _VALID_RANGES
                and not _VALID_RANGES[name][0] <= value <= _VALID_RANGES[name][1]
            ):
                return None
            if name in _FOREIGN_KEYS and value not in ids_by_table[_FOREIGN_KEYS[name]]:
                return None
            if name == "status" and value not in _STATUSES:
                return None
            row[name] = value
        return row


def _keys(table: str, rows: list[dict]) -> list[tuple]:
    unique_keys = [("id",), *_NATURAL_KEYS.get(table, [])]
    key_values = [
        (key, *(row[name] for name in key)) for row in rows for key in unique_keys
    ]
    return [value for value in key_values if None not in value]
