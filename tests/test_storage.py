"""Tests for scratch directories and small files in shared storage."""

from types import SimpleNamespace

import pytest

from ledgerflow import storage
from ledgerflow.storage import (
    IterationMaterializer,
    Location,
    to_safe_folder_name,
    materialize,
    scratch_path,
    scratch_scope,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    path = scratch_path(spark, "rows")
    assert path.startswith(
        Location(spark, checkpoint_dir or spark.sparkContext.getCheckpointDir()).uri
        + "/"
    )
    assert path != scratch_path(spark, "rows")


def test_cluster_requires_shared_storage():
    def resolve_shared_dir(master: str, warehouse_dir: str) -> str:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": warehouse_dir}
        return storage._get_shared_folder(
            SimpleNamespace(sparkContext=context, conf=conf)
        )

    assert (
        resolve_shared_dir("yarn", "hdfs://lake/warehouse") == "hdfs://lake/warehouse"
    )
    assert (
        resolve_shared_dir("local[2]", "file:/home/warehouse") == "file:/home/warehouse"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_dir("yarn", "file:/home/warehouse")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path / "folder" / "note.txt"))
    file.create_text("première")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "première"


def test_folder_names_are_escaped_without_collisions():
    names = [
        to_safe_folder_name(text)
        for text in ("..", "a/b", "a%2Fb", "a+2Fb", "a*{b}", "2024-04")
    ]
    assert len(set(names)) == len(names) and names[-1] == "2024-04"
    assert not any(character in name for name in names for character in "./%*{}")


def test_iteration_materializer_deletes_previous_result(spark):
    materializer = IterationMaterializer()
    first_df = materializer.store(spark.range(3))
    files = first_df.inputFiles()
    assert sorted(
        materializer.store(first_df.selectExpr("id + 1 AS id")).collect()
    ) == [(1,), (2,), (3,)]
    assert not any(Location(spark, file).exists() for file in files)
