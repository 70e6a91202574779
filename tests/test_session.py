"""The work folder: taken from the session, new sub-folders per run, sizes from file metadata."""

from __future__ import annotations

import os

from feedsmith.session import fresh_subdir, input_bytes, is_directory, path_exists, work_dir


def test_work_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = configured or spark.sparkContext.getCheckpointDir()
    assert work_dir(spark) == expected.rstrip("/")


def test_fresh_folders_are_new_and_distinct(spark):
    a, b = fresh_subdir(spark, "job"), fresh_subdir(spark, "job")
    assert a != b
    assert path_exists(spark, a) and is_directory(spark, a)


def test_input_bytes_counts_files(spark, tmp_path):
    (tmp_path / "t.parquet").mkdir()
    (tmp_path / "t.parquet" / "part-0").write_bytes(b"x" * 1000)
    (tmp_path / "t.parquet" / "part-1").write_bytes(b"y" * 24)
    assert input_bytes(spark, str(tmp_path / "t.parquet")) == 1024
    assert input_bytes(spark, str(tmp_path / "missing")) == 0
    assert not path_exists(spark, os.path.join(str(tmp_path), "missing"))
