"""CSV and Parquet round trips, folder loads, type coercion and stored-table reuse."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlake.sources import files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_values(spark, odd_dir, tmp_path):
    diners = spark.read.parquet(os.path.join(odd_dir, "diners.parquet"))
    back = files.csv_round_trip(diners, str(tmp_path / "diners"))
    assert back.schema == diners.schema
    empty_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in diners.dtypes]
    assert _rows(back) == _rows(diners.select(*empty_to_null))


def test_csv_round_trip_awkward_text(spark, tmp_path):
    # Made-up text with quotes, commas, line breaks, padding and accents.
    df = spark.createDataFrame([(1, 'say "hi", ok', "  padded  "), (2, "line\nbreak", "Zoë O'Brien"), (3, None, "")],
                               "id long, a string, b string")
    back = files.csv_round_trip(df, str(tmp_path / "t"))
    assert _rows(back) == [(1, 'say "hi", ok', "  padded  "), (2, "line\nbreak", "Zoë O'Brien"), (3, None, None)]


def test_load_csv_folder(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    zones = spark.read.parquet(os.path.join(small_dir, "zones.parquet"))
    files.write_csv(zones, f"{landing}/zones.csv")
    files.write_csv(zones.limit(3), f"{landing}/summary.csv")
    # A made-up broken file: a header, then rows with the wrong number of fields only.
    with open(os.path.join(landing, "broken.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b,c\n1,2\n1,2,3,4\n")
    with open(os.path.join(landing, "extra.csv"), "w", encoding="utf-8") as fh:
        fh.write('id,name\n1,"x, y"\n2,z,9\n3,w\n')
    spark.sql(f"CREATE DATABASE loadtest LOCATION '{tmp_path}/wh'")
    report = {r["table"]: (r["rows"], r["status"]) for r in files.load_csv_folder(spark, landing, "loadtest").collect()}
    assert "summary" not in report
    assert report["zones"] == (zones.count(), "loaded")
    assert report["extra"] == (2, "loaded")
    assert report["broken"][0] == 0
    # Loading again replaces the tables instead of appending.
    files.load_csv_folder(spark, landing, "loadtest")
    assert spark.table("loadtest.zones").count() == zones.count()


def test_coerce_temporal(spark):
    df = spark.createDataFrame([("1", "2024-01-02 03:04:05", "2024-01-01", "2024-02-03"),
                                ("2", "oops", "x", "bad")], "id string, started_at string, status string, order_date string")
    out = files.coerce_temporal(df)
    assert out.dtypes == [("id", "string"), ("started_at", "timestamp_ntz"), ("status", "string"), ("order_date", "date")]
    rows = out.collect()
    assert rows[1]["started_at"] is None and rows[1]["order_date"] is None and rows[1]["status"] == "x"


def test_export_parquet_reports_rows_and_bytes(spark, odd_dir, tmp_path):
    orders = spark.read.parquet(os.path.join(odd_dir, "food_orders.parquet"))
    for _ in range(2):
        report = files.export_parquet(spark, {"food_orders": orders}, str(tmp_path / "out")).collect()
        assert report[0]["rows"] == orders.count() and report[0]["bytes"] > 0
    assert _rows(spark.read.parquet(str(tmp_path / "out" / "food_orders"))) == _rows(orders)


def test_materialize_once_reuses_finished_copy_only(spark, tmp_path):
    path = str(tmp_path / "stored")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    # An interrupted write: data files without the completion marker.
    spark.range(2).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    assert files.materialize_once(spark, path, build).count() == 5
    assert files.materialize_once(spark, path, build).count() == 5
    assert len(calls) == 1


def test_many_tasks_share_a_csv_file_unless_values_hold_line_breaks(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.concat(F.lit('say "hi", '), "id").alias("text")).coalesce(1)
    broken = rows.withColumn("text", F.when(F.col("id") == 7, 'two\nlines "and", a comma').otherwise(F.col("text")))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for df, shared in ((rows, True), (broken, False)):
            files.write_csv(df, f"{tmp_path}/{shared}.csv")
            back = files.read_csv(spark, f"{tmp_path}/{shared}.csv")
            assert (back.select(F.spark_partition_id()).distinct().count() > 1) == shared
            assert back.exceptAll(df).count() == 0 and back.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
