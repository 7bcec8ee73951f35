import gzip
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tidemark.scratch import SHUFFLE_CLEANUP_SETTING, scratch_space
from tidemark.session import materialize, get_shared_folder


def list_shared_files(spark) -> set[Path]:
    return set(Path(get_shared_folder(spark)).rglob("part-*"))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file for local_dir in local_dirs for file in Path(local_dir).rglob("shuffle_*")
    }


def test_scratch_space_cleans_up_only_its_own_tables_on_failure(spark):
    existing_df = materialize(spark.range(3))
    existing_files = list_shared_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(Exception, match="broken step"), scratch_space(spark):
        staged_df = materialize(existing_df.selectExpr("id + 1 AS id"))
        assert (
            staged_df.agg(F.sum("id")).first()[0] == 6
            and list_shared_files(spark) - existing_files
        )
        materialize(staged_df.filter(F.raise_error("broken step").isNull()))
    assert (
        list_shared_files(spark) <= existing_files
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )
    assert existing_df.count() == 3 and not materialize(existing_df).inputFiles()
