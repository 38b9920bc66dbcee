"""Plain-Python views of a dataset, used to verify estimates and models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date, datetime


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def month_of(timestamp: datetime | None) -> date | None:
    return timestamp and timestamp.date().replace(day=1)


def dated_sales(data: dict[str, list[dict]]) -> list[dict]:
    """Inner-join order lines to dated, non-cancelled orders and to each product's category id."""
    category_by_product = {
        product["id"]: product["categoria_id"] for product in data["productos"]
    }
    valid_orders = {
        o["id"]: o
        for o in data["ordenes"]
        if o["created_at"] and o["status"] != "cancelado"
    }
    return [
        {
            **valid_orders[line["orden_id"]],
            **line,
            "categoria_id": category_by_product[line["producto_id"]],
        }
        for line in data["orden_detalles"]
        if line["orden_id"] in valid_orders
        and line["producto_id"] in category_by_product
    ]
