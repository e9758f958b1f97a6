"""Streaming jobs end equal to their batch counterparts over the whole table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vatbook.jobs import masters
from vatbook.streaming import arrival
from vatbook.streaming import masters as master_streams


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_import_batch_stream_equals_batch_import(spark, odd_dir):
    streamed = master_streams.import_batch_stream(spark, odd_dir, tempfile.mkdtemp(prefix="stream-"))
    batch = masters.customer_import(spark, odd_dir, tempfile.mkdtemp(prefix="batch-"))
    assert _rows(streamed) == _rows(batch)


def test_master_edit_stream_matches_edits_applied_in_order(spark, odd_dir):
    from vatbook.operators import masters as M
    from vatbook.sources.tables import read_table
    streamed = master_streams.master_edit_stream(spark, odd_dir, tempfile.mkdtemp(prefix="stream-"))
    ms = M.masters_union(read_table(spark, odd_dir, "customer_master"), read_table(spark, odd_dir, "supplier_master"))
    batch = M.apply_edits(ms, read_table(spark, odd_dir, "record_edits")).select(
        "kind", "code", "name", "short_name", "parent_name", "last_edit_id")
    assert _rows(streamed) == _rows(batch)


def test_close_on_arrival_restart_gives_same_rows(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="arrival-")
    first = _rows(arrival.close_on_arrival(spark, odd_dir, out))
    again = _rows(arrival.close_on_arrival(spark, odd_dir, out))
    assert first and first == again


@pytest.fixture
def dealt_tables(spark, odd_dir, tmp_path):
    """The odd tables with one table's rows dealt over a number of files in random order."""
    def deal(table: str, files: int) -> str:
        folder = tmp_path / f"{table}-{files}"
        folder.mkdir()
        for name in os.listdir(odd_dir):
            if name != f"{table}.parquet":
                os.symlink(os.path.join(odd_dir, name), folder / name)
        rows = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
        rows.repartition(files, F.rand(files)).write.parquet(str(folder / f"{table}.parquet"))
        return str(folder)
    return deal


@pytest.mark.parametrize("files", [3, 7])
def test_import_stream_does_not_depend_on_files(spark, odd_dir, dealt_tables, tmp_path, files):
    tables = dealt_tables("customer_imports", files)
    streamed = master_streams.import_batch_stream(spark, tables, str(tmp_path / "out"), max_files=1)
    assert _rows(streamed) == _rows(masters.customer_import(spark, odd_dir, str(tmp_path / "batch")))


@pytest.mark.parametrize("stream,table", [(master_streams.import_batch_stream, "customer_imports"),
                                          (master_streams.master_edit_stream, "record_edits")])
def test_batch_replayed_after_a_stop_changes_nothing(spark, dealt_tables, tmp_path, stream, table):
    tables, out = dealt_tables(table, 3), tmp_path / "out"
    whole = _rows(stream(spark, tables, str(out), max_files=1))
    last = max((p for p in (out / "_checkpoint" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert _rows(stream(spark, tables, str(out), max_files=1)) == whole


def test_import_stream_counts_equal_batch_counts(spark, odd_dir, dealt_tables, tmp_path):
    tables, out = dealt_tables("customer_imports", 4), tmp_path / "out"
    master_streams.import_batch_stream(spark, tables, str(out), max_files=1)
    (counts,) = out.glob("run-*/import_counts")
    expected = masters.import_counts(spark, odd_dir).filter("kind = 'customer'")
    assert _rows(spark.read.parquet(str(counts)).select(expected.columns)) == _rows(expected)


def test_batch_loaded_again_applies_at_its_first_load(spark, odd_dir, tmp_path):
    from vatbook.sources.tables import SCHEMAS

    day = lambda n: dt.datetime(2026, 1, n)
    row = lambda batch, n, loaded, name: (batch, "f.csv", day(loaded), n, "N1", name, None, None)
    pieces = [[row("A", 1, 1, "first")], [row("B", 1, 2, "second")], [row("A", 1, 3, "first"), row("A", 2, 3, "first again")],
              [("A", "f.csv", day(3), 3, "N2", "only here", None, None)]]
    spark.read.parquet(f"{odd_dir}/customer_master.parquet").limit(0).write.parquet(str(tmp_path / "customer_master.parquet"))
    for piece in pieces:
        spark.createDataFrame(piece, SCHEMAS["customer_imports"]).write.mode("append").parquet(str(tmp_path / "customer_imports.parquet"))
        result = master_streams.import_batch_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.code, r.name, r.seq_order) for r in result) == [("N1", "second", 1), ("N2", "only here", 2)]


def test_arrival_windows(spark, tmp_path):
    """Two uploads on one day (one loaded twice, one for two periods) and a late one just after midnight."""
    from vatbook.sources.tables import SCHEMAS

    at = lambda day, hour=9: dt.datetime(2026, 4, day, hour)
    rows = lambda name, loaded, book, month, numbers: [(name, loaded, book, 2026, month, n, [], []) for n in numbers]
    table = (rows("a", at(1), "B1", 3, range(1, 4)) * 2 + rows("b", at(1, 23), "B2", 2, [1, 2]) + rows("b", at(1, 23), "B2", 3, [2, 40_000])
             + rows("c", at(2, 0), "B1", 1, [5]) + rows("a", at(2), "B1", 3, [1]))
    spark.createDataFrame(table, SCHEMAS["sheet_rows"]).repartition(5).write.parquet(str(tmp_path / "sheet_rows.parquet"))
    result = arrival.upload_arrival_windows(spark, str(tmp_path), str(tmp_path / "out"), max_files=1).orderBy("window_start").collect()
    midnight = [dt.datetime(2026, 4, d) for d in (1, 2, 3)]
    assert [tuple(r) for r in result] == [(midnight[0], midnight[1], 2, 6, 2, 0), (midnight[1], midnight[2], 2, 2, 1, 1)]
