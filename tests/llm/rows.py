"""Small tables of documents made up for the tests."""

from __future__ import annotations


def documents(spark, rows, **extra):
    """Documents from (doc_id, text, source, n_chars) rows, with columns of null by the names and types in ``extra``."""
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    for name, kind in extra.items():
        df = df.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    return df
