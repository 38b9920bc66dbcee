"""Run the standard queries and cache their results for the whole test session."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptally.standard import standard_queries

QUERIES = standard_queries()

# Spark local property inherited by a query's threads, used to attribute plans to that query.
_OWNER = "tests.query"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


class StandardQueryRunner:
    """Runs queries on named datasets concurrently, since a single query leaves most cores idle."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, str]) -> None:
        self._spark, self._folders = spark, folders
        self._runs: dict[tuple[str, str], Future] = {}
        self._plans: dict[str, list[str]] = defaultdict(list)

    def run_all(self, run_keys: Iterable[tuple[str, str]]) -> None:
        """Run the given `(query, dataset)` pairs. A failed run raises when its result is read."""
        df_class = type(self._spark.range(0))
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
            max_workers=5
        ) as pool:
            patch.setattr(
                DataFrameWriter, "parquet", self._recording(DataFrameWriter.parquet)
            )
            for action in ("checkpoint", "collect", "count", "toArrow"):
                patch.setattr(
                    df_class, action, self._recording(getattr(df_class, action))
                )
            for run_key in run_keys:
                if run_key not in self._runs:
                    self._runs[run_key] = pool.submit(self._run, *run_key)

    def table(self, query: str, data_set: str) -> pa.Table:
        self.run_all([(query, data_set)])
        return self._runs[query, data_set].result()

    def rows(self, query: str, data_set: str) -> list[dict]:
        return self.table(query, data_set).to_pylist()

    def plans(self, query: str) -> list[str]:
        """Return the physical plans of the query's writes, checkpoints and fetches on the sample."""
        self.table(query, "sample")
        return self._plans[query]

    def _run(self, query: str, data_set: str) -> pa.Table:
        self._spark.sparkContext.setLocalProperty(
            _OWNER, query if data_set == "sample" else None
        )
        return QUERIES[query](self._spark, self._folders[data_set]).toArrow()

    def _recording(self, action: Callable) -> Callable:
        def wrapper(target: DataFrame | DataFrameWriter, *args, **kwargs):
            if query := self._spark.sparkContext.getLocalProperty(_OWNER):
                df = target if isinstance(target, DataFrame) else target._df
                self._plans[query].append(get_physical_plan(df))
            return action(target, *args, **kwargs)

        return wrapper
