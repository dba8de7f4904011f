from pathlib import Path
from unittest.mock import Mock

import pytest

from skytally import storage
from skytally.session import temporary_settings, filter_unset_settings


def test_intermediate_files_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    storage.checkpoint_df(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert all(
        str(checkpoint_dir) in file
        for file in storage.materialize(spark.range(3)).inputFiles()
    )


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.create_temp_dir(cluster_session)


def test_temporary_settings_are_reverted_and_user_settings_override_defaults(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("3", "5")
    assert spark.conf.get(configured_key) == "8"
    assert filter_unset_settings(spark, {configured_key: "3", unset_key: "5"}) == {
        unset_key: "5"
    }


def test_materialize_step_deletes_only_its_own_temp_dirs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = storage.materialize(spark.range(3))
    dirs_before = set(checkpoint_dir.glob("skytally-*"))
    result_df = storage.materialize_step(
        lambda: storage.materialize(existing_df.union(existing_df)).distinct()
    )
    assert len(set(checkpoint_dir.glob("skytally-*")) - dirs_before) == 1
    assert result_df.count() == existing_df.count() == 3
