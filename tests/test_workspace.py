from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import configured
from weirstone import workspace


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert workspace.materialize(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet"))


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_resources(spark, database):
    def create_scratch_file(num_rows):
        return Path(
            urlparse(workspace.materialize(spark.range(num_rows)).inputFiles()[0]).path
        )

    outer_file = create_scratch_file(1)
    with workspace.scratch_scope():
        inner_files = [
            create_scratch_file(1),
            *workspace.run_concurrently(spark, create_scratch_file, [2, 3]),
        ]
        assert all(path.exists() for path in inner_files)
        inner_database = workspace.scratch_database(spark, "inner")
        spark.catalog.createTable(
            f"{inner_database}.borrowed", str(outer_file.parent), "parquet"
        )
    assert spark.catalog.databaseExists(database) and not spark.catalog.databaseExists(
        inner_database
    )
    assert outer_file.exists() and not any(path.exists() for path in inner_files)
