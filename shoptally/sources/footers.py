"""Check each Parquet footer for missing columns, which Spark would silently read as null."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shoptally.session import create_local_df, get_shuffle_partitions

# Up to this many footers are read on the driver, which is faster than launching a job.
FEW_FILES_THRESHOLD = 32

# Maps Hadoop to Arrow URI schemes for the file systems that executors can open through Arrow.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "gs": "gs", "s3": "s3", "s3a": "s3"}


class SchemaError(ValueError):
    """Raised when a table is missing a declared column."""


def require_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> None:
    """Raise `SchemaError` if any of the Parquet `files` (URIs) is missing any of `columns`."""

    def format_missing(file: str, file_columns: Sequence[str]) -> str:
        return ", ".join(
            c for c in columns if c not in file_columns and f"/{c}=" not in file
        )

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            fs, path = FileSystem.from_uri(f"{scheme}:{file.partition(':')[2]}")
            if missing_columns := format_missing(
                file, pq.read_schema(path, filesystem=fs).names
            ):
                yield pa.record_batch({"file": [file], "lacking": [missing_columns]})

    scheme = (
        _ARROW_SCHEMES.get(urlsplit(files[0]).scheme)
        if len(files) > FEW_FILES_THRESHOLD
        else None
    )
    if scheme:
        files_df = create_local_df(spark, ((file,) for file in files), "file string")
        partitioned_df = files_df.repartition(
            min(len(files) // FEW_FILES_THRESHOLD, get_shuffle_partitions(spark))
        )
        results = (
            partitioned_df.mapInArrow(check_footers, "file string, lacking string")
            .orderBy("file")
            .take(1)
        )
    else:
        results = (
            (file, format_missing(file, names))
            for file, names in _read_column_names(spark, files)
        )
    for file, missing_columns in results:
        if missing_columns:
            raise SchemaError(f"{file} lacks {missing_columns}")


def _read_column_names(
    spark: SparkSession, files: Sequence[str]
) -> Iterator[tuple[str, list[str]]]:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_cls, path_cls, input_file_cls, reader_cls, options_cls = (
        getattr(spark._jvm, name)
        for name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
            "org.apache.parquet.HadoopReadOptions",
        )
    )
    # Build the options once; by default, the reader reparses the Hadoop config for every file.
    read_options = options_cls.builder(hadoop_conf).build()
    for file in files:
        input_file = input_file_cls.fromPath(path_cls(uri_cls(file)), hadoop_conf)
        with closing(reader_cls.open(input_file, read_options)) as reader:
            schema = reader.getFileMetaData().getSchema()
        yield file, [schema.getFieldName(i) for i in range(schema.getFieldCount())]
