"""Base class for streaming jobs: read incoming files and publish each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptally.model import Table
from shoptally.sources.files import Files
from shoptally.sources.footers import require_columns
from shoptally.sources.store import Store

_CHECKPOINT_DIR = "_checkpoint"
_LAST_MICRO_BATCH_KEY = "last_delivery"


@dataclass
class StreamJob(ABC):
    """Stream new files from `<data_dir>/<table>.parquet` and keep `output_dir` up to date.

    A micro-batch's tables are published atomically with its batch id. If Spark replays a
    micro-batch after a restart, it is recognised by that id, so no row is lost or duplicated. Each
    job needs its own output directory.

    A table with no input files yet is treated as empty. A missing data directory, a file with a
    missing column, or a versioned table published by a batch job raises an error.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    files_per_delivery: int | None = None

    output_mode: ClassVar[str] = "append"

    def __post_init__(self) -> None:
        self._checked_files: dict[Table, set[str]] = {}

    def catch_up(self) -> DataFrame:
        """Process all currently available files, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.current()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query that polls for new files every `interval`."""
        return self._start(processingTime=interval)

    def current(self) -> DataFrame:
        """Return the result as of the last published micro-batch."""
        return self._result(Store(self.spark, self.output_dir))

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Build the streaming DataFrame to process. Spark does not prune its columns."""

    @abstractmethod
    def _update(self, store: Store, batch_df: DataFrame) -> None:
        """Write one micro-batch's changes to the store."""

    @abstractmethod
    def _result(self, store: Store) -> DataFrame:
        """Read the result from a published version."""

    def _arrivals(self, table: Table) -> DataFrame:
        source = Store(self.spark, self.data_dir)
        if not source.files.exists(""):
            raise FileNotFoundError(f"there is no data folder {self.data_dir}")
        input_exists = source.files.exists(f"{table.name}.parquet")
        if table.name in source or source.version and not input_exists:
            raise FileNotFoundError(
                f"{self.data_dir} is the output of a job, but a stream can only follow files that"
                f" arrive in {table.name}.parquet"
            )
        self._checked_files.setdefault(table, set())
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_delivery:
            reader = reader.option("maxFilesPerTrigger", self.files_per_delivery)
        # A file stream needs a directory or a glob; this glob also matches a single file.
        return reader.parquet(f"{self.data_dir}/{{{table.name}.parquet}}")

    def _check_new_files(self) -> None:
        files = Files(self.spark, self.data_dir)
        for table, checked_files in self._checked_files.items():
            if files.exists(input_path := f"{table.name}.parquet"):
                input_df = self.spark.read.schema(table.schema).parquet(
                    files.location(input_path)
                )
                new_files = sorted(set(input_df.inputFiles()) - checked_files)
                require_columns(self.spark, new_files, table.columns)
                checked_files.update(new_files)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        store = Store(self.spark, self.output_dir)
        if _LAST_MICRO_BATCH_KEY in store.notes and not store.files.exists(
            _CHECKPOINT_DIR
        ):
            raise FileNotFoundError(
                f"{self.output_dir} has results but has lost {_CHECKPOINT_DIR}"
            )
        stream = self._stream()
        self._check_new_files()
        return (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", store.files.location(_CHECKPOINT_DIR))
            .trigger(**trigger)
            .foreachBatch(self._deliver)
            .start()
        )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, self.output_dir)
        if batch_id <= store.notes.get(_LAST_MICRO_BATCH_KEY, -1):
            # Already published, but Spark's state store advances only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        self._check_new_files()
        self._update(store, batch_df)
        store.notes[_LAST_MICRO_BATCH_KEY] = batch_id
        store.publish()
