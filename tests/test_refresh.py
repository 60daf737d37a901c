"""Refreshes and exports write every output, replace the previous version and repeat themselves exactly."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.plans import master
from marketlens.sources.schemas import SOURCE_TABLES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_the_wide_table_is_written_once_for_each_state_of_its_files(spark, data_root, tmp_path):
    folder = str(tmp_path)
    for table in SOURCE_TABLES:
        shutil.copyfile(data_root / "sf0.001" / f"{table}.parquet", f"{folder}/{table}.parquet")
    first = master.build_master(spark, folder)
    assert master.build_master(spark, folder).inputFiles() == first.inputFiles()
    shutil.copyfile(data_root / "odd" / "sellers.parquet", f"{folder}/sellers.parquet")
    assert set(master.build_master(spark, folder).inputFiles()).isdisjoint(first.inputFiles())
