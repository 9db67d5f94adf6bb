import csv
import gzip
from unittest import mock

import pytest
from haulsight.session import (
    materialise,
    run_concurrently,
    scratch_folder,
    temporary_steps,
)
from haulsight.sources.revisions import RevisableTable, RunningTotals, sum_by
from haulsight.sources.tables import create_local_dataframe
from haulsight.sources.warehouse import MissingTableError
from tests.support import SimulatedCrash, to_local_path, collect_tuples

PARTITION_COLUMNS = ["year", "month"]


def create_year_month_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id int, year int, month int")


def test_table_replace_is_atomic_on_write_failure(spark, warehouse):
    failing_df = spark.range(5).filter("assert_true(id < 4, 'lost') is null")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("numbers", failing_df)
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("numbers", failing_df)
    assert warehouse.read("numbers").count() == 3


@pytest.mark.parametrize("name", ["", "..", "exports/", "exports/../..", "/elsewhere"])
def test_warehouse_path_rejects_traversal_and_empty_segments(warehouse, name):
    with pytest.raises(ValueError, match="inside the warehouse"):
        warehouse.path(name)


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    warehouse.replace_partitions(
        "t", create_year_month_df(spark, (1, 2024, 1), (2, 2024, 2)), PARTITION_COLUMNS
    )
    warehouse.replace_partitions(
        "t",
        create_year_month_df(spark, (3, 2024, 1), (4, None, None)),
        PARTITION_COLUMNS,
    )
    assert sorted(collect_tuples(warehouse.read("t"))) == [
        (2, 2024, 2),
        (3, 2024, 1),
        (4, None, None),
    ]
    assert to_local_path(warehouse.path("t/year=2024/month=02")).is_dir()


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not external"):
        warehouse.publish("precious", spark.range(5))
    assert spark.table("precious").count() == 2


def test_read_completes_rewrite_interrupted_after_staging(spark, warehouse):
    table = RevisableTable(warehouse, "t", PARTITION_COLUMNS)
    table.create_if_missing(
        create_year_month_df(spark, (1, 2024, 1), (2, 2024, 2), (3, None, None))
    )
    stale_partitions = table.folders() - {"year=2024/month=02"}
    with mock.patch.object(
        RevisableTable, "_publish", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        table.rewrite(create_year_month_df(spark, (1, 2024, 3)), stale_partitions)
    assert sorted(collect_tuples(table.read())) == [(1, 2024, 3), (2, 2024, 2)]
    assert table.revision() == 1


def test_running_totals_are_idempotent_per_step(spark, warehouse):
    totals = RunningTotals(warehouse, "t", sum_by("key"))
    for step in (0, 1, 1, 2, 2):
        result_df = totals.advance(
            step, create_local_dataframe(spark, [("a", 10**step)], "key string, n int")
        )
    assert collect_tuples(result_df) == [("a", 111)]


def test_temporary_steps_deletes_only_files_materialised_in_scope(spark):
    retained_df = materialise(spark.range(1))
    with temporary_steps(spark):
        temp_dfs = run_concurrently(
            spark, lambda size: materialise(spark.range(size)), [1, 2]
        )
        temp_files = [file for df in temp_dfs for file in df.inputFiles()]
    assert temp_files
    assert not any(to_local_path(file).exists() for file in temp_files)
    assert retained_df.count() == 1


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")
