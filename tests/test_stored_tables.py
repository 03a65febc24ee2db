from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, when

from tests.support import create_df, rows
from tillwise.schema import MissingColumnsError
from tillwise.session import session_options
from tillwise.sources import files, tables, workspace
from tillwise.sources.stored import UNDATED_PARTITION, StoredTable, partition_by_month

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def make_quantities_df(spark, *records):
    sales = [
        {"sale_date": day, "category": category, "quantity": quantity}
        for day, category, quantity in records
    ]
    return create_df(spark, sales).select("sale_date", "category", "quantity")


def collect_quantities(df):
    return sorted(quantity for (quantity,) in rows(df, "quantity"))


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, tmp_path / "a table", partition_by_month("sale_date")
    )
    stored_table.replace(
        make_quantities_df(
            spark, (MAY, "Tea", 1), (MAY, None, 2), (JUNE, "Tea", 3), (None, "Tea", 4)
        )
    )
    return stored_table


def test_read_returns_only_requested_partitions(table):
    assert collect_quantities(table.read()) == [1, 2, 3, 4]
    assert collect_quantities(table.read({"2024-06", UNDATED_PARTITION})) == [3, 4]
    assert collect_quantities(table.read({"1999-01"})) == []


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    snapshot_df = table.read()
    june_files = table.read({"2024-06"}).inputFiles()
    table.upsert(
        make_quantities_df(spark, (MAY, None, 20), (MAY, "Ink", 5)),
        ["sale_date", "category"],
        source_version=7,
    )
    assert collect_quantities(table.read()) == [1, 3, 4, 5, 20]
    assert collect_quantities(snapshot_df) == [1, 2, 3, 4]
    assert table.read({"2024-06"}).inputFiles() == june_files
    assert table.partitions_changed_since(1) == {"2024-05"}
    assert table.has_applied(7) and not table.has_applied(8)


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "quantity", expr("if(quantity = 3, raise_error('stop'), quantity)")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_quantities(table.read()) == [1, 2, 3, 4]


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="columns"):
        table.append(table.read().drop("category"))


def test_compaction_preserves_rows_and_leaves_appended_folder_unreferenced(
    spark, table
):
    table.append(make_quantities_df(spark, (MAY, "Ink", 5)), source_version=3)
    assert table.unused_folders() == []
    table.compact()
    assert collect_quantities(table.read()) == [1, 2, 3, 4, 5]
    assert len(table.read({"2024-05"}).inputFiles()) == 1
    assert table.has_applied(3)
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder).is_dir()


def test_incremental_compaction_rewrites_only_new_appends(spark, table):
    table.append(make_quantities_df(spark, (MAY, "Ink", 5)))
    table.compact()
    (compacted_file,) = table.read({"2024-05"}).inputFiles()
    for quantity in (6, 7, 8):
        table.append(make_quantities_df(spark, (MAY, "Ink", quantity)))
        assert collect_quantities(table.read_last_write()) == [quantity]
        table.compact(from_folders=3)
    may_df = table.read({"2024-05"})
    assert collect_quantities(may_df) == [1, 2, 5, 6, 7, 8]
    assert len(may_df.inputFiles()) == 2 and compacted_file in may_df.inputFiles()


def test_revise_overwrites_selected_partitions_and_appends_to_any_partition(
    spark, table
):
    retained_df = table.read({"2024-05", UNDATED_PARTITION}).filter("quantity = 2")
    table.revise(
        {"2024-05", UNDATED_PARTITION},
        retained_df,
        make_quantities_df(spark, (MAY, "Ink", 5), (JUNE, "Ink", 6)),
    )
    assert {
        partition: collect_quantities(table.read({partition}))
        for partition in table.commit().partitions
    } == {
        "2024-05": [2, 5],
        "2024-06": [3, 6],
    }


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by_month("sale_date"))
    sales_df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "sale_date", when(col("id") > 9, MAY)
    )
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.replace(sales_df)
    assert (
        len(table.read({"2024-05"}).inputFiles()) >= 4
        and table.read().count() == 100_000
    )


def test_reading_missing_table_requires_fallback_schema(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "new")
    assert not table.exists() and not table.has_applied(0)
    assert table.read(like=spark.range(3)).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    files.create_text(spark, path, "zażółć")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "other")
    assert files.read_text(spark, path) == "zażółć"


def test_errors_identify_missing_input_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="retail_sales"):
        tables.read_sales(spark, str(tmp_path))
    create_df(spark, [{"id": 1}]).drop("cogs", "age").write.parquet(
        str(tmp_path / "retail_sales.parquet")
    )
    with pytest.raises(MissingColumnsError, match="age, cogs"):
        tables.read_sales(spark, str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in workspace.materialize(spark.range(5)).inputFiles()
    )


def test_cleanup_preserves_result_and_discard_deletes_only_scratch_tables(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediate_dfs = []

    def duplicate_rows(df):
        intermediate_dfs.append(workspace.materialize(df))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    def exists_on_disk(df):
        return files.exists(spark, df.inputFiles()[0])

    result_df = workspace.materialize_with_cleanup(duplicate_rows, source_df)
    assert result_df.count() == 6 and not exists_on_disk(intermediate_dfs[0])
    workspace.discard(source_df, result_df)
    assert exists_on_disk(source_df) and not exists_on_disk(result_df)


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    (outer_file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    with workspace.short_lived_scratch():
        (inner_file,) = workspace.materialize(
            spark.range(1, numPartitions=1)
        ).inputFiles()
    assert files.exists(spark, outer_file) and not files.exists(spark, inner_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
