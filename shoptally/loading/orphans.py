"""Split a table into rows with valid foreign keys and orphaned rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptally.model import Table
from shoptally.operators.joins import union_all
from shoptally.scratch import save_with_count, materialize
from shoptally.sources.shop import Shop


class OrphanSplit(NamedTuple):
    """Valid rows and orphans. `referencia` lists each orphan's unmatched foreign key columns."""

    kept: DataFrame
    orphans: DataFrame


def split_orphans(shop: Shop, table: Table) -> OrphanSplit:
    """Split a child table's rows by whether all their foreign keys match a parent in `shop`.

    Missing ids are found in one scan of the key columns. There are usually few, in which case the
    full rows are never shuffled. If there are none, the orphans DataFrame requires no scan.
    """
    fk_columns = [key.name for key in table.foreign_keys]
    df = shop[table]
    referenced_ids = df.selectExpr(
        f"posexplode(array({', '.join(fk_columns)})) AS (place, id)"
    ).distinct()
    parent_ids = union_all(
        shop[key.parent].selectExpr(f"{key_index} AS place", "id")
        for key_index, key in enumerate(table.foreign_keys)
    )
    missing_ids, n_missing = save_with_count(
        materialize, referenced_ids.join(parent_ids, ["place", "id"], "anti")
    )
    for key_index, key in enumerate(fk_columns):
        violations = missing_ids.filter(f"place = {key_index}").selectExpr(
            f"id {key}", f"'{key}' fault_{key}"
        )
        df = df.join(violations, key, "left")
    violations_expr = f"concat_ws(', ', {', '.join(f'fault_{key}' for key in fk_columns)}) AS referencia"
    validated = df.selectExpr(*table.columns, violations_expr)
    return OrphanSplit(
        kept=validated.filter("referencia = ''").drop("referencia"),
        orphans=(
            validated.filter("referencia != ''") if n_missing else validated.limit(0)
        ),
    )
