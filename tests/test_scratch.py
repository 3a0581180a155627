from pathlib import Path
from unittest.mock import Mock

import pytest

from smeltline.scratch import materialize, staging_folder, get_scratch_root
from smeltline.session import default_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_staging_folder_removes_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    with staging_folder(spark) as folder:
        Path(folder, "landed.csv").write_text("id")
    assert not Path(folder).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "99", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "1k",
        )
    assert spark.conf.get(unset_key, None) is None
