"""CSV and Parquet import and export, type coercion by column name, and stored results.

These are the data set's load and publish steps: CSV exports become typed tables,
tables are published as compressed Parquet, and a derived table computed once is
reused by later runs. File listing and size figures use Hadoop's file system API,
so every path may name any file system the cluster can reach.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names typed as timestamps or dates when they hold text.
TIMESTAMP_NAMES = ("created_at", "updated_at", "started_at", "ended_at", "event_timestamp", "received_at",
                   "valid_from", "valid_until", "fetched_at", "assigned_at", "picked_up_at", "delivered_at",
                   "resolved_at", "sent_at", "opened_at", "converted_at", "attributed_at", "used_at")
DATE_NAMES = ("order_date", "date", "month", "start_date", "end_date", "hire_date", "termination_date",
              "issued_date", "due_date", "paid_date", "shift_date")

# The text layout of timestamps in CSV files: seconds, with microseconds only when present.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd"}

# A line whose fields are quoted as a whole or hold no quote, so that no record goes on after it.
_CLOSED_LINE = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+),)*+(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)$'


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_entries(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Full paths of the entries directly in ``folder`` whose name ends with ``suffix``, sorted.

    Entries are files or folders: Spark writes a dataset as a folder of part files.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().endswith(suffix))


def coerce_temporal(df: DataFrame, timestamp_names=TIMESTAMP_NAMES, date_names=DATE_NAMES) -> DataFrame:
    """Type text columns by name: listed timestamp names become ``timestamp_ntz``, date
    names ``date``. A value that does not parse becomes null. Columns that are not
    text, or whose name is not listed, are left as they are."""
    ts, ds = set(timestamp_names), set(date_names)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and field.name in ts:
            c = c.try_cast("timestamp_ntz")
        elif isinstance(field.dataType, T.StringType) and field.name in ds:
            c = c.try_cast("date")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header: values in double quotes, embedded quotes doubled, nulls
    as empty fields, surrounding spaces kept, timestamps as 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    (df.write.mode(mode)
       .option("header", "true").option("quote", '"').option("escape", '"').option("quoteAll", "true")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def csv_options(spark: SparkSession, path: str) -> dict[str, str]:
    """The options to read CSV at ``path`` with.

    A file in which values hold line breaks can only be read from its start, by one task.
    If every line is a record of its own, which one pass over the text tells, many tasks
    share a large file.
    """
    closed = spark.read.text(path).agg(F.bool_and(F.col("value").rlike(_CLOSED_LINE))).first()[0]
    return CSV_OPTIONS | {"multiLine": "false" if closed else "true"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             drop_malformed: bool = True) -> DataFrame:
    """Read CSV written with a header and double-quote quoting.

    With a ``schema`` the columns get those types; without one they are inferred
    from the text. Rows whose field count does not match the header are dropped
    when ``drop_malformed`` is set (count the stored result, not this reader: a
    bare count skips parsing).
    """
    reader = spark.read.options(**csv_options(spark, path)).option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to a new folder and read it back with the original types."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema=df.schema, drop_malformed=False)


def _load_one(spark: SparkSession, path: str, table: str) -> tuple[int, str]:
    try:
        read_csv(spark, path).write.mode("overwrite").saveAsTable(table)
        return spark.table(table).count(), "loaded"
    except Exception:  # one unreadable file is reported as failed, the rest still load
        return 0, "failed"


def load_csv_folder(spark: SparkSession, folder: str, database: str,
                    skip: tuple[str, ...] = ("summary.csv",), parallel: int = 4) -> DataFrame:
    """Load every ``*.csv`` file (or folder of CSV part files) of ``folder`` as a table of
    ``database`` named after it.

    Types are inferred from the text; rows with the wrong number of fields are
    dropped; an existing table of the same name is replaced. A file that fails
    does not stop the others. Files load as independent Spark jobs, ``parallel``
    at a time, so small files do not wait for each other. Returns one row per
    attempted file: table, rows (rows stored, counted from the stored table) and
    status.
    """
    names = []
    for path in list_entries(spark, folder, ".csv"):
        fname = path.rsplit("/", 1)[-1]
        if fname not in skip:
            names.append((path, fname[: -len(".csv")]))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(lambda pn: _load_one(spark, pn[0], f"{database}.{pn[1]}"), names))
    report = [(name, rows, status) for (_, name), (rows, status) in zip(names, results)]
    return spark.createDataFrame(report, "table string, rows bigint, status string")


def file_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files of a Parquet table, from the scan's file metadata."""
    df = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    return int(df.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0])


def export_parquet(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                   compression: str = "zstd", parallel: int = 4) -> DataFrame:
    """Write each table whole to ``out_dir/<name>`` as compressed Parquet, replacing that
    table's previous copy, and report (table, rows, bytes) for each.

    Tables are written as independent Spark jobs, ``parallel`` at a time. Rows are
    counted from the written files (a metadata-only count), so the report states
    what was stored.
    """
    def write(item):
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", compression).parquet(path)
        return name, spark.read.parquet(path).count(), file_bytes(spark, path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(write, tables.items()))
    return spark.createDataFrame(report, "table string, rows bigint, bytes bigint")


def materialize_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the table stored at ``path`` if a finished copy is there; otherwise build,
    store and return it.

    A copy counts as finished only when its ``_SUCCESS`` marker exists: Spark's
    file committer writes it after every data file is in place, so a write that
    was interrupted midway is rebuilt (its leftovers replaced by the overwrite).
    """
    marker = f"{path.rstrip('/')}/_SUCCESS"
    if not path_exists(spark, marker):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
