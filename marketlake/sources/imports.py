"""Importing a folder of CSV exports as typed, checked and compressed tables.

Every file is parsed once. Rows that don't fit their table's columns are set aside with
the name of their file and their text, so that they can be mended and sent again; they
never reach a table. Keys are checked on the written tables: a row whose parent is missing
stays, and the report counts it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import stored
from marketlake.sources.files import csv_options, list_entries
from marketlake.sources.tables import union_batches

#: The table of damaged rows, beside the imported ones.
QUARANTINE = "quarantine"
_RAW = "_damaged"


class Key(NamedTuple):
    """A column whose values must be in a column of another table."""

    table: str
    column: str
    parent: str
    parent_column: str


def import_folder(spark: SparkSession, folder: str, out_dir: str, schemas: dict[str, T.StructType],
                  keys: list[Key] = (), parallel: int = 4) -> DataFrame:
    """Import ``<table>.csv`` files (or folders of part files) into ``out_dir/<table>``.

    ``schemas`` names the tables to import and their columns; a row with another number of
    fields, or with a value that is not of its column's type, is damaged. Tables and the
    table ``quarantine`` (table, file, text) replace those of an earlier run. Returns one row
    per file: table, rows, quarantined, and orphans, the rows with at least one key that is
    not null and missing in its parent table.
    """
    out_dir = out_dir.rstrip("/")
    names = [path.rsplit("/", 1)[-1].removesuffix(".csv") for path in list_entries(spark, folder, ".csv")]
    names = [n for n in names if n in schemas]

    def load(name: str) -> tuple[str, int, DataFrame]:
        parsed = stored(_parsed(spark, f"{folder.rstrip('/')}/{name}.csv", schemas[name]), "csv_import")
        path = f"{out_dir}/{name}"
        parsed.filter(F.col(_RAW).isNull()).select(*schemas[name].names).write.mode("overwrite").option("compression", "zstd").parquet(path)
        return name, spark.read.parquet(path).count(), parsed.filter(F.col(_RAW).isNotNull()).select(F.lit(name).alias("table"), "file", F.col(_RAW).alias("text"))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        loaded = list(pool.map(load, names))
        damaged = {}
        if loaded:
            union_batches([d for _, _, d in loaded]).write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/{QUARANTINE}")
            damaged = {r.table: r["count"] for r in spark.read.parquet(f"{out_dir}/{QUARANTINE}").groupBy("table").count().collect()}
        orphans = list(pool.map(lambda name: _orphans(spark, out_dir, name, [k for k in keys if k.table == name and k.parent in names]), names))
    report = [(name, rows, damaged.get(name, 0), lost) for (name, rows, _), lost in zip(loaded, orphans)]
    return spark.createDataFrame(report, "table string, rows bigint, quarantined bigint, orphans bigint")


def _parsed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a file, with the text of a damaged one in a column of its own."""
    rows = (spark.read.options(**csv_options(spark, path)).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RAW).option("columnPruning", "false")
            .schema(T.StructType([*schema.fields, T.StructField(_RAW, T.StringType())])).csv(path))
    return rows.select(*rows.columns, F.col("_metadata.file_name").alias("file"))


def _orphans(spark: SparkSession, out_dir: str, name: str, keys: list[Key]) -> int:
    """Rows of a table with a key that its parent lacks; equal keys are counted before they are looked up."""
    if not keys:
        return 0
    rows = spark.read.parquet(f"{out_dir}/{name}").groupBy(*{k.column for k in keys}).agg(F.count(F.lit(1)).alias("_rows"))
    missing = F.lit(False)
    for i, key in enumerate(keys):
        parents = spark.read.parquet(f"{out_dir}/{key.parent}").select(F.col(key.parent_column).alias(f"_key{i}")).distinct()
        rows = rows.join(parents, F.col(key.column) == F.col(f"_key{i}"), "left")
        missing = missing | F.col(key.column).isNotNull() & F.col(f"_key{i}").isNull()
    return rows.filter(missing).agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
