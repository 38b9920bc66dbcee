"""Incrementally maintained tables that rewrite only the key ranges affected by an update.

Each range is a directory of fully merged rows, readable by any Parquet reader. Keys that hash
below a threshold become range boundaries, so ranges stay similar in size regardless of the key
distribution, and new boundaries appear as new keys arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptally.operators.key_ranges import range_start
from shoptally.scratch import checkpoint, save_with_count
from shoptally.sources.store import Store

_RANGE_START_COLUMN = "rango"
_MIN_BIGINT = -(2**63)


class PreparedUpdate(NamedTuple):
    """A checkpointed `update` and the existing rows (`held`) in the ranges it affects.

    `starts` holds the lower bounds of those ranges, and `cuts` the lower bounds of new ranges.
    """

    update: DataFrame
    held: DataFrame
    starts: list[int]
    cuts: list[int]


class IncrementalTable:
    """A range-partitioned `Store` table with one row per `key`, empty until its first update.

    Ranges are based on the first key column, an integer or a date. Unless `rows_per_range` is set,
    both range size and range count grow with the square root of the number of rows written.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        key: Sequence[str],
        rows_per_range: int | None = None,
    ) -> None:
        self._store = store
        self._name = name
        self._schema = schema
        self._key = list(key)
        self._rows_per_range = rows_per_range

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later updates."""
        return self._store.read(self._name, or_empty=self._schema)

    def touch(self, update_df: DataFrame, keep: Column | None = None) -> PreparedUpdate:
        """Find the ranges an update affects. Only rows matching `keep` can start new ranges."""
        update_df, row_count = save_with_count(checkpoint, update_df)
        rows_written = self._store.notes.setdefault("rows_written", {})
        rows_written[self._name] = rows_written.get(self._name, 0) + row_count
        rows_per_range = self._rows_per_range or 1024 + 16 * isqrt(
            rows_written[self._name]
        )

        is_boundary = (
            F.pmod(F.xxhash64(*self._key), F.lit(2**32)) < 2**32 // rows_per_range
        )
        range_key = self._position(update_df)
        range_starts, split_points = update_df.agg(
            F.collect_set(range_start(range_key, self._starts())),
            F.collect_set(
                F.when(is_boundary if keep is None else is_boundary & keep, range_key)
            ),
        ).first()
        existing_df = self._store.read_parts(self._name, range_starts, self._schema)
        return PreparedUpdate(update_df, existing_df, range_starts, split_points)

    def rewrite(self, prepared: PreparedUpdate, df: DataFrame) -> DataFrame:
        """Overwrite the affected ranges with `df` and return them, read back from storage."""
        start = range_start(self._position(df), [*self._starts(), *prepared.cuts])
        rebalanced_df = df.withColumn(_RANGE_START_COLUMN, start).hint(
            "rebalance", _RANGE_START_COLUMN
        )
        partition_ids = {*prepared.starts, *prepared.cuts}
        self._store.replace_parts(
            self._name,
            rebalanced_df.sortWithinPartitions(_RANGE_START_COLUMN, *self._key),
            _RANGE_START_COLUMN,
            partition_ids,
        )
        return self._store.read_parts(self._name, partition_ids, self._schema)

    def _starts(self) -> list[int]:
        return [_MIN_BIGINT, *self._store.parts(self._name)]

    def _position(self, df: DataFrame) -> Column:
        column = self._key[0]
        numeric_key = (
            F.unix_date(column) if dict(df.dtypes)[column] == "date" else F.col(column)
        )
        return F.coalesce(numeric_key.cast("long"), F.lit(_MIN_BIGINT))


class AggregateTable(IncrementalTable):
    """Counts and sums by key. A group is deleted when its first measure, a row count, reaches 0."""

    def add(self, deltas_df: DataFrame, summed: bool = False) -> DataFrame:
        """Add signed deltas to their groups and return all groups in the affected ranges.

        Set `summed` if `deltas_df` already has one row per key and matches the table's schema.
        """
        prepared = self.touch(deltas_df if summed else self._sums(deltas_df))
        totals_df = prepared.update
        if prepared.held.inputFiles():
            totals_df = self._sums(prepared.held.unionByName(totals_df))
        return self.rewrite(
            prepared, totals_df.filter(F.col(totals_df.columns[len(self._key)]) != 0)
        )

    def _sums(self, df: DataFrame) -> DataFrame:
        measures = [
            f for f in StructType.fromDDL(self._schema) if f.name not in self._key
        ]
        sum_exprs = (F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures)
        return df.groupBy(*self._key).agg(*sum_exprs)


class UpsertTable(IncrementalTable):
    """A table with a non-null key and last-write-wins semantics."""

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` (at most one row per key) and return all rows in the affected ranges."""
        return self.revise(df, keep=F.lit(True))

    def revise(self, df: DataFrame, keep: Column) -> DataFrame:
        """Upsert the rows matching `keep` and delete the keys of the remaining rows in `df`."""
        prepared = self.touch(df, keep)
        unchanged_df = prepared.held.join(prepared.update, self._key, "anti")
        return self.rewrite(
            prepared, prepared.update.filter(keep).unionByName(unchanged_df)
        )
