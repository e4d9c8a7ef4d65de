"""Written tables: layout, catalog comments, partition expiry, text round trip, incremental refresh."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import dimension, retention, staging
from cohortflow.plans import publishing
from cohortflow.plans.marts import stage_all, store_fact
from cohortflow.schemas import RAW_ACTIVITY
from cohortflow.sources import new_run_dir, read_source, sinks
from cohortflow.sources.catalog import table_stats
from cohortflow.sources.delimited import write_delimited
from cohortflow.sources.sinks import publish_table, write_clustered


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_clustered_write_partitions_and_sorts(spark):
    run = new_run_dir(spark, "test_layout")
    rows = [(date(2024, m, 1), c, i) for m in (1, 2, 3) for c in ("b", "a", None) for i in range(5)]
    df = spark.createDataFrame(rows, "month date, seg string, i long")
    for writers in (None, 4):
        stored = write_clustered(df, f"{run}/t{writers}", "month", ("seg",), writers=writers)
        folders = sorted(d for d in os.listdir(_local(stored.path)) if d.startswith("month="))
        assert folders == ["month=2024-01-01", "month=2024-02-01", "month=2024-03-01"]
        back = stored.read(spark)
        assert back.columns == ["month", "seg", "i"]
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_large_months_are_stored_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    df = spark.range(25).selectExpr("DATE '2024-01-01' AS month", "id")
    stored = write_clustered(df, f"{new_run_dir(spark, 'files')}/t", "month", ("id",), writers=1)
    per_file = stored.read(spark).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in per_file) == [5, 10, 10]


def test_publish_table_keeps_comments(spark):
    run = new_run_dir(spark, "test_publish")
    df = spark.createDataFrame([(date(2024, 1, 1), 1)], "m date, n long")
    publish_table(
        spark, df, "t_documented", f"{run}/t", partition_by=("m",),
        column_comments={"m": "month", "n": "count"}, table_comment="a table",
    )
    cols = {c.name: c.description for c in spark.catalog.listColumns("t_documented")}
    assert cols == {"m": "month", "n": "count"}
    assert spark.catalog.getTable("t_documented").description == "a table"


def test_published_table_shows_the_latest_complete_write(spark):
    run = new_run_dir(spark, "test_republish")
    for i in (1, 2):
        df = spark.createDataFrame([(date(2024, i, 1), i)], "m date, n long")
        publish_table(spark, df, "t_republished", f"{run}/{i}", partition_by=("m",))
        assert [tuple(r) for r in spark.table("t_republished").select("n").collect()] == [(i,)]
    broken = spark.createDataFrame([(date(2024, 3, 1), 3)], "m date, n long").selectExpr("m", "CAST(raise_error('stop') AS LONG) AS n")
    with pytest.raises(Exception, match="stop"):
        publish_table(spark, broken, "t_republished", f"{run}/3", partition_by=("m",))
    assert spark.table("t_republished").first().n == 2


def test_tables_that_own_their_files_are_not_replaced(spark):
    run = new_run_dir(spark, "test_owned")
    name = "t_owned_" + run.rsplit("-", 1)[-1]
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="owns its files"):
        publish_table(spark, spark.range(1), name, f"{run}/t")
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")


def test_catalog_counts_bytes_of_files_without_rows(spark):
    path = new_run_dir(spark, "test_sizes")
    spark.range(0).coalesce(1).write.parquet(path)
    row = table_stats(spark, "t", path).first()
    assert row.row_count == 0 and row.size_bytes > 0


def test_exported_timestamps_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    path = new_run_dir(spark, "test_utc")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    try:
        write_delimited(spark.sql("SELECT timestamp_seconds(1719835200) AS t"), path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.read.text(path).where("value != 't'").first()[0] == "2024-07-01T12:00:00.000000Z"


def test_expire_partitions_removes_only_old_months(spark):
    run = new_run_dir(spark, "test_expire")
    months = [date(1900, 1, 1), date(1970, 9, 1), date(1970, 10, 1), date(2024, 1, 1), date(2099, 12, 1)]
    df = spark.createDataFrame([(m, 1) for m in months], "activity_month date, n long")
    stored = write_clustered(df, f"{run}/t", "activity_month", (), writers=2)
    removed = publishing.expire_partitions(spark, stored, 20000, "2025-07-01")
    assert sorted(removed) == ["1900-01-01", "1970-09-01"]
    kept = sorted(r.activity_month for r in stored.read(spark).collect())
    assert kept == months[2:]
    want = sorted(r.activity_month for r in publishing.expire_rows(df, "activity_month", 20000, "2025-07-01").collect())
    assert kept == want


def test_delimited_round_trip_keeps_nulls_and_types(spark):
    run = new_run_dir(spark, "test_csv")
    # Made-up periods, one with missing values.
    rows = [
        (1, 10, date(2024, 1, 31), date(2024, 2, 1), datetime(2024, 2, 2, 3, 4, 5, 123456)),
        (None, 11, None, None, datetime(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, RAW_ACTIVITY)
    path = write_delimited(df, f"{run}/csv")
    back = publishing.ingest_delimited(spark, path, f"{run}/typed").read(spark)
    assert back.schema == RAW_ACTIVITY
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_incremental_refresh_equals_full_rebuild(spark, sf0001):
    cutoff = publishing.INCREMENT_SINCE
    run = new_run_dir(spark, "test_incremental")
    raw = read_source(spark, sf0001, "raw_activity")
    st = stage_all(spark, sf0001)
    dim = dimension.dim_customers(st.customers, st.acq_orders)
    early = staging.stage_activity(raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp")))
    stored = store_fact(spark, retention.customer_retention_fact(early, dim), run)
    merged = publishing.apply_activity_increment(spark, sf0001, stored, cutoff, run + "-merged")
    full = retention.customer_retention_fact(st.activity, dim)
    got = sorted(map(repr, merged["fct_customer_retention"].read(spark).collect()))
    assert got == sorted(map(repr, full.collect()))
