"""Test table reads and versioned publishing."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptally import Shop, Store
from shoptally.model import CATEGORIES, TABLES
from shoptally.scratch import materialize, new_scratch_path
from shoptally.session import create_local_df
from shoptally.sources.footers import FEW_FILES_THRESHOLD, SchemaError
from shoptally.sources.incremental import UpsertTable, AggregateTable
from tests.support.compare import collect_tuples
from tests.support.tables import write_file_atomically


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [1], "nombre": ["a"]}), tmp_path / "categorias.parquet"
    )
    with pytest.raises(SchemaError, match="lacks descripcion, created_at"):
        Shop.read(spark, str(tmp_path))[CATEGORIES]


@pytest.mark.parametrize("column", ["nombre", "descripcion"])
@pytest.mark.parametrize(
    "n_files, faulty",
    [(2, 0), (2, 1), (FEW_FILES_THRESHOLD + 8, FEW_FILES_THRESHOLD + 7)],
)
def test_column_missing_from_any_file_raises(spark, tmp_path, column, n_files, faulty):
    data_dir = tmp_path / "my shop"
    files = [
        data_dir / "categorias.parquet" / f"{n:02}.parquet" for n in range(n_files)
    ]
    for index, file in enumerate(files):
        write_file_atomically(file, CATEGORIES, [{"id": index}])
    assert Shop.read(spark, str(data_dir)).categories.count() == n_files
    pq.write_table(pq.read_table(files[faulty]).drop(column), files[faulty])
    with pytest.raises(SchemaError, match=f"{faulty:02}.parquet lacks {column}$"):
        Shop.read(spark, str(data_dir))[CATEGORIES]


def test_reads_partitioned_export_and_widens_types(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 1 id, 'a' nombre, 'b' descripcion, localtimestamp() created_at, 0 x"
    )
    source_df.write.partitionBy("nombre").parquet(
        str(tmp_path / "_shop" / "categorias.parquet")
    )
    categories_df = Shop.read(spark, str(tmp_path / "_shop")).categories
    assert categories_df.dtypes == [
        (field.name, field.type) for field in CATEGORIES.fields
    ]
    assert collect_tuples(categories_df, "id", "nombre") == [(1, "a")]


def test_reads_tables_from_catalog(spark, folders):
    shop = Shop.read(spark, folders["awkward"])
    for table in TABLES:
        shop[table].createOrReplaceGlobalTempView(table.name)
    assert Shop.from_catalog(spark, "global_temp").orders.count() == shop.orders.count()


def test_writes_are_visible_only_after_publish(spark, out):
    store = Store(spark, out)
    store.replace_all({"a": spark.range(1), "b": spark.range(2)})
    store.publish()
    store.append("a", spark.range(5))
    assert Store(spark, out).read("a").count() == 1
    store.publish()
    assert [Store(spark, out).read(name).count() for name in "ab"] == [6, 2]
    assert Store(spark, out, version=1).read("a").count() == 1


def test_store_resolves_latest_version(spark, out):
    writer = Store(spark, out)
    for version in range(1, 12):
        writer.publish()
        assert Store(spark, out).version == version


def test_lists_folders_referenced_only_by_old_versions(spark, out):
    store = Store(spark, out)
    store.replace_all({"a": spark.range(1), "b": spark.range(1)})
    store.publish()
    replaced_dirs = store.folders("a")
    store.replace("a", spark.range(2))
    store.publish()
    assert store.superseded_folders() == replaced_dirs
    assert store.superseded_folders(keep_versions=2) == []


def test_second_concurrent_writer_is_rejected(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_store_is_relocatable(spark, out, tmp_path):
    store = Store(spark, out)
    store.replace("a", spark.range(3))
    store.publish()
    copied_df = Store(spark, str(shutil.copytree(out, tmp_path / "copy"))).read("a")
    assert copied_df.count() == 3 and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_append_to_partitioned_table_raises(spark, out):
    store = Store(spark, out)
    df = spark.range(2).selectExpr("id", "id AS part")
    store.replace("a", df, partition_by=["part"])
    with pytest.raises(ValueError, match="partitioned"):
        store.append("a", df)


def test_reading_unknown_table_raises(spark, out):
    with pytest.raises(KeyError, match="no table"):
        Store(spark, out).read("a")


def test_aggregate_table_handles_split_and_emptied_key_ranges(spark, out):
    store = Store(spark, out)
    schema = "k bigint, n bigint, amount bigint"
    table = AggregateTable(store, "t", schema, ["k"], rows_per_range=1)
    updates = [
        [(1, 1, 5), (None, 1, 1)],
        [(1, -1, -5)],
        [(2, 2, 0)],
        [(None, 1, 2)] * 2,
    ]
    for rows in updates:
        table.add(create_local_df(spark, rows, schema))
    assert set(collect_tuples(table.read())) == {(None, 3, 5), (2, 2, 0)}
    assert len(store.folders("t")) == 2


def test_upsert_table_handles_split_and_emptied_key_ranges(spark, out):
    schema = "k bigint, v bigint"
    table = UpsertTable(Store(spark, out), "r", schema, ["k"], rows_per_range=1)
    for rows in (
        [(1, 1), (2, 2), (9, None)],
        [(1, None), (3, 3)],
        [(2, 20)],
        [(1, 5), (3, None)],
    ):
        table.revise(create_local_df(spark, rows, schema), keep=F.col("v") > 0)
    assert sorted(collect_tuples(table.read())) == [(1, 5), (2, 20)]
    assert collect_tuples(table.touch(spark.range(2, 4).toDF("k")).held) == [(2, 20)]
    assert table.touch(spark.range(0).toDF("k")).held.isEmpty()


def test_upsert_of_distant_keys_reads_and_rewrites_only_affected_ranges(spark, out):
    store = Store(spark, out)
    table = UpsertTable(store, "r", "id bigint, v int", ["id"])
    table.upsert(spark.range(100_000).selectExpr("id * id AS id", "0 AS v"))
    dirs_before = set(store.folders("r"))
    updates_df = create_local_df(spark, [(4, 1), (99_000**2, 1)], "id bigint, v int")
    assert len(table.touch(updates_df).held.inputFiles()) == 2 < len(dirs_before) / 4
    table.upsert(updates_df)
    assert len(dirs_before - set(store.folders("r"))) == 2
    assert collect_tuples(table.read().selectExpr("count(*)", "sum(v)")) == [
        (100_000, 2)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
