"""Jobs that write: reruns change nothing, restarts resume, streams that
stop and start again end with the batch answer."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storelens.operators import lake as lake_ops
from storelens.operators import warehouse as wh
from storelens.operators.base import latest_accounts
from storelens.plans import etl, lake, streams, warehouse
from storelens.session import source_path
from storelens.sources.tables import read_table
from storelens.streaming import jobs, merge


@pytest.fixture()
def fresh_output(spark, tmp_path):
    """Point the session's output folder at a new folder for one test."""
    old = spark.conf.get("spark.storelens.output.dir")
    spark.conf.set("spark.storelens.output.dir", str(tmp_path / "out"))
    yield tmp_path
    spark.conf.set("spark.storelens.output.dir", old)


def _small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_etl_rerun_rewrites_tables_and_appends_audit(spark, data_dir, fresh_output):
    root = _small(data_dir)
    first = etl.etl_batch_load(spark, root, run_id="20250102_030000",
                               loaded_at=dt.datetime(2025, 1, 2, 3))
    out = source_path(spark, root, "etl")
    runs = {t: {p.name for p in Path(f"{out}/{t}").iterdir()} for t in etl.LOAD_TABLES}
    before = {t: sorted(spark.read.parquet(f"{out}/{t}/*").collect()) for t in etl.LOAD_TABLES}
    second = etl.etl_batch_load(spark, root, run_id="20250103_030000",
                                loaded_at=dt.datetime(2025, 1, 3, 3))
    after = {t: sorted(spark.read.parquet(*(str(p) for p in Path(f"{out}/{t}").iterdir() if p.name not in runs[t])).collect())
             for t in etl.LOAD_TABLES}
    assert before == after
    audit = spark.read.parquet(f"{out}/load_audit")
    assert audit.count() == 6
    assert sorted(r["rows"] for r in first.collect()) == sorted(r["rows"] for r in second.collect())
    assert {r["table_name"]: r["rows"] for r in first.collect()}["fact_orders"] == \
        read_table(spark, root, "order_lines").select("order_id", "line_no").distinct().count()


def test_lake_day_rerun_is_identical(spark, data_dir, fresh_output):
    root = _small(data_dir)
    day = read_table(spark, root, "order_events").agg(F.min("ingest_date")).first()[0]
    a = sorted(lake.lake_daily_batch(spark, root, day).collect())
    b = sorted(lake.lake_daily_batch(spark, root, day).collect())
    assert a == b and a
    raw = Path(source_path(spark, root, "lake", "raw", "order_events"))
    assert (raw / f"year={day.year:04d}" / f"month={day.month:02d}" / f"day={day.day:02d}").is_dir()


def test_backfill_resumes_and_equals_one_pass(spark, data_dir, fresh_output):
    root = _small(data_dir)
    events = read_table(spark, root, "order_events")
    days = sorted(r[0] for r in events.select("ingest_date").distinct().collect())
    # An earlier run that stopped after the first days.
    lake.land_and_curate(spark, root, events, days[:3])
    spark.createDataFrame([(d,) for d in days[:3]], "batch_date date").write.parquet(
        source_path(spark, root, "lake", "backfill_progress"))
    got = lake.lake_backfill(spark, root, days_per_run=50)
    want = lake_ops.curate_events(events).select(got.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_lake_keeps_source_folders_apart(spark, data_dir, fresh_output, tmp_path):
    root, other = _small(data_dir), str(tmp_path / "other")
    events = read_table(spark, root, "order_events")
    day = events.agg(F.min("ingest_date")).first()[0]
    events.where(F.col("ingest_date") == day).write.parquet(f"{other}/order_events.parquet")
    lake.lake_daily_batch(spark, root)
    got = lake.lake_backfill(spark, other)
    assert [r[0] for r in got.select("batch_date").distinct().collect()] == [day]


def _two_part_stream(spark, tmp_path, df, name, split_col, schema):
    """Write ``df`` as two files arriving one after the other; the second
    repeats some rows of the first (made-up replays)."""
    src = tmp_path / f"src_{name}"
    ordered = df.orderBy(split_col).collect()
    half = len(ordered) // 2
    first = spark.createDataFrame(ordered[:half], schema)
    second = spark.createDataFrame(ordered[half:] + ordered[: max(1, half // 10)], schema)
    return src, first, second


def _run_twice(spark, tmp_path, name, df, split_col, run):
    schema = df.schema
    src, first, second = _two_part_stream(spark, tmp_path, df, name, split_col, schema)
    first.coalesce(1).write.parquet(str(src / "part1"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(src)))
    ckpt = str(tmp_path / f"ckpt_{name}")
    run(stream, ckpt)
    second.coalesce(1).write.parquet(str(src / "part2"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(src)))
    run(stream, ckpt)
    run(stream, ckpt)


def test_order_line_stream_restart(spark, data_dir, tmp_path):
    lines = read_table(spark, _small(data_dir), "order_lines")
    sink = str(tmp_path / "fact")
    _run_twice(spark, tmp_path, "lines", lines, "ingested_at",
               lambda s, c: jobs.upsert_order_line_stream(s, sink, c))
    got = spark.read.parquet(sink).select(*jobs.ORDER_FACT_COLS, "first_ingested_at")
    want = (lines.groupBy(*jobs.ORDER_FACT_COLS)
            .agg(F.min("ingested_at").alias("first_ingested_at")))
    assert got.count() == lines.select("order_id", "line_no").distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_event_stream_restart_keeps_earliest_landing(spark, data_dir, tmp_path):
    events = read_table(spark, _small(data_dir), "order_events")
    sink = str(tmp_path / "curated")
    _run_twice(spark, tmp_path, "events", events, "ingest_date",
               lambda s, c: jobs.curate_event_stream(s, sink, c))
    got = spark.read.parquet(sink)
    first = events.groupBy("event_id").agg(F.min("ingest_date").alias("d"))
    assert got.count() == first.count()
    pairs = sorted((r["event_id"], r["first_ingest_date"]) for r in got.collect())
    assert pairs == sorted((r["event_id"], r["d"]) for r in first.collect())


def test_customer_change_stream_equals_batch_merge(spark, data_dir, tmp_path):
    root = _small(data_dir)
    updates = read_table(spark, root, "account_updates")
    accounts = latest_accounts(read_table(spark, root, "accounts"))
    out = str(tmp_path / "dim")
    # Later changes arrive first: split on change time, newest half first.
    newest_first = updates.withColumn("_order", -F.unix_micros(F.col("changed_at").cast("timestamp")))
    _run_twice(spark, tmp_path, "changes", newest_first, "_order",
               lambda s, c: jobs.customer_change_stream(s.drop("_order"), accounts, out, c))
    got = jobs.current_dimension(spark, out).drop("customer_sk")
    want = wh.customer_scd2_merge(accounts, updates).drop("customer_sk")
    assert sorted(got.collect()) == sorted(want.select(got.columns).collect())


def test_session_stream_restart(spark, data_dir, tmp_path):
    sessions = read_table(spark, _small(data_dir), "web_sessions")
    out = str(tmp_path / "daily")
    _run_twice(spark, tmp_path, "sessions", sessions, "started_at",
               lambda s, c: jobs.daily_session_stream(s, out, c))
    got = spark.read.parquet(out + "/daily").select(
        "session_date", "channel", "sessions", "visits", "carts", "purchases", "known_users")
    want = jobs.daily_counts(sessions.dropDuplicates(["session_id"])).select(got.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_warehouse_keeps_keys_and_results_of_every_source(spark, data_dir, fresh_output):
    root = _small(data_dir)
    first = warehouse.warehouse_build(spark, root)
    products = f"{warehouse.warehouse_database(root)}.dim_product"
    keys = sorted(spark.table(products).select("product_id", "product_sk").collect())
    rows = sorted(map(repr, first.collect()))
    # another source: a few lines of the last year only, and half of the products
    other = str(fresh_output / "other")
    for name in ("accounts", "account_updates"):
        read_table(spark, root, name).write.parquet(f"{other}/{name}.parquet")
    lines = read_table(spark, root, "order_lines").where("order_ts >= '2024-06-01'")
    lines.write.parquet(f"{other}/order_lines.parquet")
    read_table(spark, root, "catalog").where("product_id % 2 = 0").write.parquet(f"{other}/catalog.parquet")
    assert warehouse.warehouse_build(spark, other).count() == lines.select("order_id", "line_no").distinct().count()
    # as in a new session, whose catalog knows nothing yet
    spark.sql(f"DROP DATABASE {warehouse.warehouse_database(root)} CASCADE")
    again = warehouse.warehouse_build(spark, root)
    assert sorted(spark.table(products).select("product_id", "product_sk").collect()) == keys
    assert sorted(map(repr, first.collect())) == rows == sorted(map(repr, again.collect()))


def test_star_is_sound_and_agrees_with_the_raw_lines(spark, data_dir, fresh_output):
    root = _small(data_dir)
    months = warehouse.warehouse_audit_run(spark, root).collect()
    assert months and all(r.balanced for r in months)
    lines = read_table(spark, root, "order_lines")
    assert sum(r.source_rows for r in months) == lines.count()
    db = warehouse.warehouse_database(root)
    for view, report in (("vw_monthly_revenue", warehouse.monthly_revenue_ytd), ("vw_product_performance", warehouse.product_performance)):
        want = report(spark, root)
        assert sorted(map(repr, spark.table(f"{db}.{view}").select(want.columns).collect())) == sorted(map(repr, want.collect()))
    unknown = lines.select("order_id", "line_no", "customer_id").distinct().join(read_table(spark, root, "accounts"), "customer_id", "left_anti")
    broken = {(r.table_name, r.column_name, r.rule): r.violations for r in warehouse._checked(spark, root).collect()}
    assert len(broken) == 15 and broken.pop(("fact_sales", "customer_sk", "not_null")) >= unknown.count()
    assert not any(broken.values())


def test_broken_star_shows(spark):
    t = {name: spark.createDataFrame(rows, schema) for name, rows, schema in [
        ("dim_date", [(1,), (1,)], "date_key int"), ("dim_customer", [(5,), (None,)], "customer_sk long"),
        ("dim_product", [(1, 10), (2, 10)], "product_sk long, product_id long"), ("dim_geography", [(1,)], "geo_sk long"),
        ("dim_channel", [(1,)], "channel_sk long"),
        ("fact_sales", [("a", 1, 5, None, 1, 9), ("a", None, 6, 1, None, 9), ("b", 2, 6, 3, 1, 1)],
         "order_line_id string, date_key int, customer_sk long, product_sk long, geo_sk long, channel_sk long")]}
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in wh.star_constraints(t).collect() if r.violations}
    assert got == {("dim_date", "date_key", "unique"): 1, ("dim_customer", "customer_sk", "unique"): 1,
                   ("dim_product", "product_id", "unique"): 1, ("fact_sales", "order_line_id", "unique"): 1,
                   ("fact_sales", "date_key", "not_null"): 1, ("fact_sales", "product_sk", "not_null"): 1,
                   ("fact_sales", "date_key", "foreign_key"): 1, ("fact_sales", "customer_sk", "foreign_key"): 2,
                   ("fact_sales", "product_sk", "foreign_key"): 1, ("fact_sales", "channel_sk", "foreign_key"): 2}


def test_streams_read_tables_of_several_files(spark, data_dir, fresh_output):
    root = str(fresh_output / "source")
    lines = read_table(spark, _small(data_dir), "order_lines")
    lines.repartition(2).write.parquet(f"{root}/order_lines.parquet")
    got = streams.stream_order_lines_upsert(spark, root)
    assert got.count() == lines.select("order_id", "line_no").distinct().count()


@pytest.mark.parametrize("job, table, state", [
    (streams.stream_order_lines_upsert, "order_lines", "order_fact"),
    (streams.stream_customer_changes, "account_updates", "customer_dimension"),
    (streams.stream_curate_events, "order_events", "curated_events"),
    (streams.stream_daily_sessions, "web_sessions", "daily_sessions"),
])
def test_files_that_wait_are_merged_at_once(spark, data_dir, fresh_output, job, table, state):
    root = str(fresh_output / "source")
    read_table(spark, _small(data_dir), "accounts").write.parquet(f"{root}/accounts.parquet")
    rows = read_table(spark, _small(data_dir), table)
    rows.repartition(3).write.parquet(f"{root}/{table}.parquet")
    want = job(spark, _small(data_dir))
    assert sorted(map(repr, job(spark, root).collect())) == sorted(map(repr, want.collect()))
    progress = Path(streams._dirs(spark, root, state)[1]) / "commits"
    assert [p.name for p in progress.iterdir() if p.name.isdigit()] == ["0"]


def test_merge_finishes_a_replacement_that_was_stopped(spark, tmp_path):
    path = str(tmp_path / "t")

    def batch(*rows):
        return spark.createDataFrame(rows, "k long, at long, day string")

    merge.merge_first(batch((1, 5, "a"), (2, 5, "b")), path, ["k"], "at", "day")
    # as if the job had stopped after noting new rows for day b and before replacing it
    batch((2, 3, "b"), (3, 3, "b")).write.parquet(f"{path}-replaced/x")
    merge._note(spark, path, f"{path}-replaced/x", False)
    for _ in range(2):
        merge.merge_first(batch((1, 4, "c")), path, ["k"], "at", "day")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "at", "day").collect()) == \
        [(1, 4, "c"), (2, 3, "b"), (3, 3, "b")]


def test_snapshot_replaces_only_the_months_it_holds(spark, data_dir, fresh_output):
    root = str(fresh_output / "source")
    small = _small(data_dir)
    read_table(spark, small, "accounts").write.parquet(f"{root}/accounts.parquet")
    lines = read_table(spark, small, "order_lines")
    lines.write.parquet(f"{root}/order_lines.parquet")
    every = warehouse.monthly_sales_snapshot(spark, root).count()
    last = lines.agg(F.date_trunc("month", F.max("order_ts")).alias("m")).first()["m"]
    lines.where(F.col("order_ts") >= F.lit(last)).write.mode("overwrite").parquet(f"{root}/order_lines.parquet")
    part = warehouse.monthly_sales_snapshot(spark, root)
    assert {(r["year"], r["month"]) for r in part.collect()} == {(last.year, last.month)}
    assert spark.read.parquet(source_path(spark, root, "warehouse", "monthly_sales")).count() == every
