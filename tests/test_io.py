"""Typed reads refuse drifted files; table sets are written whole to a new place."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tillroll.schema import TABLES
from tillroll.sources import io


def test_read_refuses_missing_column(spark, tmp_path):
    # A made-up category file that lacks the description column.
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "name": ["x"]}), tmp_path / "categories.parquet")
    with pytest.raises(io.SchemaMismatch, match="description"):
        io.read_table(spark, str(tmp_path / "categories.parquet"), TABLES["categories"])


def test_read_refuses_changed_type(spark, tmp_path):
    # A made-up category file whose key is a 32-bit integer instead of BIGINT.
    table = pa.table({"id": pa.array([1], pa.int32()), "name": ["x"], "description": [None]})
    pq.write_table(table, tmp_path / "categories.parquet")
    with pytest.raises(io.SchemaMismatch, match="id"):
        io.read_table(spark, str(tmp_path / "categories.parquet"), TABLES["categories"])


def test_load_normalizes_status_only(spark):
    source = data_dir("odd")
    stored = io.read_tables(spark, source).shop_orders
    loaded = io.load_tables(spark, source).shop_orders
    assert loaded.filter("status IS NULL").count() == 0
    assert loaded.count() == stored.count()
    assert loaded.exceptAll(stored.fillna({"status": "created"})).count() == 0


def test_write_tables_round_trip(spark, tmp_path):
    source = data_dir("odd")
    tables = io.read_tables(spark, source)
    target = str(tmp_path / "copy")
    counts = {r["table_name"]: r["row_count"] for r in io.write_tables(tables, target).collect()}
    for name, df in tables.as_dict().items():
        back = io.read_written(spark, target, name, TABLES[name])
        assert back.schema == df.schema
        assert counts[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(FileExistsError):
        io.write_tables(tables, target)
    assert not list(tmp_path.glob("copy.staging-*"))
