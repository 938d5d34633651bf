"""Parquet tables of the master-data store, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "address_lines", "district_records", "wfs_responses", "office_areas",
    "category_rows", "category_store", "category_links", "org_unit_responses",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` below ``base_dir`` (``name.parquet`` or a folder ``name``)."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if base_dir.startswith(("/", "file:")) and not os.path.exists(candidate.replace("file:", "")):
        return os.path.join(base_dir, name)
    return candidate


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its own schema."""
    return spark.read.parquet(table_path(base_dir, name))
