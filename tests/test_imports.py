"""Importing CSV exports: damaged rows set aside, keys checked, earlier output replaced."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marketlake.sources.imports import QUARANTINE, Key, import_folder

PEOPLE = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("friend", LongType()), StructField("since", TimestampNTZType())])
ORDERS = StructType([StructField("order_id", LongType()), StructField("person", LongType()), StructField("note", StringType())])


def test_import_folder(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    # Made-up exports: line breaks and quotes inside values, a short row, a long one, and a value of the wrong type.
    (landing / "people.csv").write_text('"id","name","friend","since"\n1,"Ann, ""A""\nsecond line",2,2024-01-02 03:04:05\n2,"Zoë","",2024-01-02 03:04:05.123456\n'
                                        '2,"Zoë",""\n3,"x",9,2024-01-01 00:00:00\n4,"too","many",1,2\nfour,"x",1,2024-01-01 00:00:00\n')
    (landing / "orders.csv").write_text("order_id,person,note\n1,1,\n2,7,late\n2,7,late\n3,,\n4\n")
    (landing / "other.csv").write_text("a\n1\n")
    keys = [Key("people", "friend", "people", "id"), Key("orders", "person", "people", "id")]
    schemas = {"people": PEOPLE, "orders": ORDERS}
    for _ in range(2):
        report = {r["table"]: tuple(r)[1:] for r in import_folder(spark, str(landing), out, schemas, keys).collect()}
        assert report == {"people": (3, 3, 1), "orders": (4, 1, 2)}
        people = spark.read.parquet(f"{out}/people")
        assert people.dtypes == [("id", "bigint"), ("name", "string"), ("friend", "bigint"), ("since", "timestamp_ntz")]
        assert [(r.id, r.name, r.friend) for r in people.orderBy("id").collect()] == [(1, 'Ann, "A"\nsecond line', 2), (2, "Zoë", None), (3, "x", 9)]
        damaged = sorted(map(tuple, spark.read.parquet(f"{out}/{QUARANTINE}").collect()))
        assert damaged == [("orders", "orders.csv", "4"), ("people", "people.csv", '2,"Zoë",""'), ("people", "people.csv", '4,"too","many",1,2'),
                           ("people", "people.csv", 'four,"x",1,2024-01-01 00:00:00')]


def test_nothing_to_import(spark, tmp_path):
    assert import_folder(spark, str(tmp_path), str(tmp_path / "out"), {"people": PEOPLE}).collect() == []
