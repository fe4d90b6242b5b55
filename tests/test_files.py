"""Delivered files: what is written arrives unchanged, what does not fit is set aside."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.plans.etl import load_source_files
from storelens.sources import files
from storelens.sources.tables import SCHEMAS

# Texts made up to break naive readers.
TEXTS = ["", None, " padded ", "\ttab", 'say "hi"', '"', '""', "a,b", "two\nlines", "cr\rlf\r\nend", "é ü ñ 日本", "\\", "\\N", "null", "-", "#x", "'", "\\\"",
         ",", "\n", " "]
MOMENT = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(i, t, "c", t, None if i % 2 else "b", 0.1 + i, None if i % 3 else 1e-7, i, bool(i % 2), dt.date(2024, 1, 1 + i)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMAS["catalog"]).repartition(3)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, 1, 7, 8, MOMENT, t, 2, 9.99, None, 5, "Completed", t, "Web", None, "r", None, t, MOMENT) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMAS["order_lines"]).repartition(2)


def test_csv_and_json_keep_every_value(spark, catalog, lines, tmp_path):
    for df, write, read in ((lines, files.write_csv, files.read_csv), (catalog, files.write_csv, files.read_csv),
                            (catalog, files.write_json_arrays, files.read_json_arrays)):
        path = str(tmp_path / f"{write.__name__}{len(df.columns)}")
        write(df, path)
        back = read(spark, path, df.schema).collect()
        assert not [r[files.RAW] for r in back if r[files.RAW] is not None]
        assert sorted(repr(tuple(r)[:-1]) for r in back) == sorted(repr(tuple(r)) for r in df.collect())


def test_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    folder = tmp_path / "orders"
    folder.mkdir()
    (folder / "a.csv").write_text('id,name\n1,x\ntwo,y\n3,"z, z"\n4\n')
    kept, rejected = files.load_table(files.read_csv(spark, str(folder), _schema(spark)), "here", "orders")
    assert sorted(map(tuple, kept.collect())) == [(1, "x"), (3, "z, z")]
    assert sorted(r[0] for r in rejected.collect()) == ["4", "two,y"]
    (folder / "a.csv").write_text("id,name\n9,new\n")
    kept, rejected = files.load_table(files.read_csv(spark, str(folder), _schema(spark)), "here", "orders")
    assert (kept.collect(), rejected.count()) == ([(9, "new")], 0)


def _schema(spark):
    return spark.createDataFrame([], "id int, name string").schema


def test_load_reports_every_column(spark, catalog, lines, tmp_path):
    accounts = spark.createDataFrame([], SCHEMAS["accounts"])
    files.write_csv(accounts, str(tmp_path / "accounts"))
    files.write_csv(lines, str(tmp_path / "order_lines"))
    files.write_json_arrays(catalog, str(tmp_path / "catalog"))
    found = {(r[0], r[1]): tuple(r[2:]) for r in load_source_files(spark, str(tmp_path), "shop").collect()}
    assert len(found) == sum(len(SCHEMAS[t].fields) for t in ("accounts", "order_lines", "catalog"))
    own = TEXTS + TEXTS[3:5]
    texts = [t for t in own if t is not None]
    assert found["catalog", "product_name"] == (len(own), 1, len(set(texts)), 1, sum(map(len, texts)))
    assert found["catalog", "stock_qty"] == (len(own), 0, len(TEXTS), None, None)
    assert found["accounts", "city"] == (0, 0, 0, 0, 0)
    assert found["order_lines", "order_ts"] == (len(TEXTS), 0, 1, None, None)
