from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from martflow import files
from martflow.scratch import (
    settle,
    materialize_with_metric,
    settled_step,
    get_scratch_root,
)


def make_mock_session(master, checkpoint_dir):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=spark_context
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_mock_session(master, None))


def test_local_mode_sets_default_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_task_retry_does_not_duplicate_or_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    materialized_df, row_count = materialize_with_metric(
        spark.range(1000, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    )
    assert (
        row_count
        == materialized_df.count()
        == materialized_df.distinct().count()
        == 1000
    )
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_step_deletes_intermediate_files_and_keeps_input_and_output(spark):
    intermediate_dfs = []

    @settled_step
    def filter_even_ids(df):
        intermediate_dfs.append(settle(df.filter("id % 2 = 0")))
        return intermediate_dfs[-1].distinct()

    source_df = settle(spark.range(10))
    assert filter_even_ids(source_df).count() == 5 and source_df.count() == 10
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
