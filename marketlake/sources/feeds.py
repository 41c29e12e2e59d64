"""Landed JSON feed documents flattened into tables.

Feed responses are landed as text, one document per row (``doc_id``, ``source``,
``page``, ``body``). Parsing happens inside Spark's JSON readers, row by row on
the executors, so the number and size of documents only sets the scan's width.
A body that does not parse gives no rows instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.versions import latest_version

# A model entry of the model catalog, as far as the flat table uses it.
MODEL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("reasoning", T.BooleanType()),
    T.StructField("tool_call", T.BooleanType()),
    T.StructField("open_weights", T.BooleanType()),
    T.StructField("modalities", T.StructType([
        T.StructField("input", T.ArrayType(T.StringType())),
        T.StructField("output", T.ArrayType(T.StringType())),
    ])),
    T.StructField("limit", T.StructType([
        T.StructField("context", T.LongType()),
        T.StructField("output", T.LongType()),
    ])),
    T.StructField("cost", T.StructType([
        T.StructField("input", T.DoubleType()),
        T.StructField("output", T.DoubleType()),
        T.StructField("cache_read", T.DoubleType()),
        T.StructField("cache_write", T.DoubleType()),
    ])),
    T.StructField("knowledge", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("last_updated", T.StringType()),
])

# The whole catalog document: provider key -> provider entry with its models.
CATALOG_SCHEMA = T.MapType(T.StringType(), T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("models", T.MapType(T.StringType(), MODEL_SCHEMA)),
]))


def flatten_model_catalog(docs: DataFrame, source: str | None = "model_catalog") -> DataFrame:
    """One row per document, provider and model of model-catalog feed documents.

    The provider name falls back to its key; missing flags read as false;
    modality lists are joined with ','. A provider without models, or a body that
    is not a JSON object, gives no rows.
    """
    if source is not None:
        docs = docs.filter(F.col("source") == source)
    parsed = docs.select("doc_id", F.from_json("body", CATALOG_SCHEMA).alias("_catalog"))
    providers = parsed.select("doc_id", F.explode("_catalog").alias("_pkey", "_p"))
    models = providers.select("doc_id", F.coalesce(F.col("_p.name"), F.col("_pkey")).alias("provider"),
                              F.explode("_p.models").alias("model_key", "_m"))
    m = F.col("_m")
    return models.select(
        "doc_id", "provider", "model_key",
        m["id"].alias("model_id"), m["name"].alias("model_name"), m["family"].alias("family"),
        F.coalesce(m["reasoning"], F.lit(False)).alias("reasoning"),
        F.coalesce(m["tool_call"], F.lit(False)).alias("tool_call"),
        F.coalesce(m["open_weights"], F.lit(False)).alias("open_weights"),
        F.array_join(m["modalities"]["input"], ",").alias("input_modalities"),
        F.array_join(m["modalities"]["output"], ",").alias("output_modalities"),
        m["limit"]["context"].alias("context_limit"), m["limit"]["output"].alias("output_limit"),
        m["cost"]["input"].alias("cost_input"), m["cost"]["output"].alias("cost_output"),
        m["cost"]["cache_read"].alias("cost_cache_read"), m["cost"]["cache_write"].alias("cost_cache_write"),
        m["knowledge"].alias("knowledge"), m["release_date"].alias("release_date"),
        m["last_updated"].alias("last_updated"))


def model_price_history(docs: DataFrame, source: str | None = "model_catalog") -> DataFrame:
    """One row per model and period of unchanged prices.

    Documents count in order of fetched_at, then doc_id; a body that is not a JSON object
    is skipped. A model is known by its provider's key and its own. Whenever its prices
    (input, output; null if absent) differ from those of its last sighting, a new version
    begins, also when they return to old values. A document without the model says nothing
    about it. ``sightings`` counts the documents that confirm a version.
    """
    if source is not None:
        docs = docs.filter(F.col("source") == source)
    providers = docs.select("fetched_at", "doc_id", F.explode(F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")).alias("provider_key", "entry"))
    models = providers.select("fetched_at", "doc_id", "provider_key", F.explode(F.try_variant_get("entry", "$.models", "map<string,variant>")).alias("model_key", "model"))
    seen = models.select("provider_key", "model_key", "fetched_at", "doc_id", F.try_variant_get("model", "$.cost.input", "double").alias("cost_input"),
                         F.try_variant_get("model", "$.cost.output", "double").alias("cost_output"))

    in_order = Window.partitionBy("provider_key", "model_key").orderBy("fetched_at", "doc_id")
    before = F.lag(F.struct("cost_input", "cost_output")).over(in_order)
    changed = before.isNull() | ~before.eqNullSafe(F.struct("cost_input", "cost_output"))
    versions = (seen.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order).cast("int"))
                .groupBy("provider_key", "model_key", "version", "cost_input", "cost_output")
                .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings")))
    following = F.lead("valid_from").over(Window.partitionBy("provider_key", "model_key").orderBy("version"))
    return versions.select("provider_key", "model_key", "version", "cost_input", "cost_output", "valid_from", following.alias("valid_to"), "sightings")


# The attributes that port-transit pages are known to have, in the order of the flat table.
PORT_ATTRIBUTES = ("portname", "year", "vessel_count_tanker", "vessel_count_cargo", "capacity_tanker_dwt", "vessel_count_container")

_INTEGER_TYPE = re.compile(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\((\d+),0\))$")
_NUMBER_TYPE = re.compile(r"^(FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$")


def column_type(value_types: list[str]) -> str:
    """The column type for an attribute from the types its JSON values took.

    Integers (that fit 64 bits) give bigint, other numbers double, anything else
    string. JSON nulls do not vote.
    """
    seen = [t for t in value_types if t != "VOID"]
    if not seen:
        return "string"
    ints = [_INTEGER_TYPE.match(t) for t in seen]
    if all(ints) and all(m.group(2) is None or int(m.group(2)) <= 18 for m in ints):
        return "bigint"
    if all(_INTEGER_TYPE.match(t) or _NUMBER_TYPE.match(t) for t in seen):
        return "double"
    return "string"


def flatten_feature_pages(pages: DataFrame, source: str | None = "port_transits", first: tuple[str, ...] = PORT_ATTRIBUTES) -> DataFrame:
    """One row per ``features[]`` element of feature-collection pages.

    Columns are ``doc_id``, ``page``, ``feature_index`` and one column per
    attribute name found in any page, matched by name whatever each page's key
    order. The attribute names and their value types are discovered with two
    grouped aggregations over all features (their result is bounded by the number
    of distinct attribute names, not by the data); the columns then come from the
    parsed values. Those named in ``first`` lead, in that order; others follow by
    first appearance (page, document, feature, key position).
    """
    if source is not None:
        pages = pages.filter(F.col("source") == source)
    parsed = pages.select("doc_id", F.col("page").cast("int").alias("page"),
                          F.try_parse_json("body").alias("_v"), "body")
    features = parsed.select(
        "doc_id", "page", "body",
        F.posexplode(F.try_variant_get("_v", "$.features", "array<variant>")).alias("feature_index", "_f"))
    features = features.withColumn("_a", F.try_variant_get("_f", "$.attributes", "map<string,variant>"))

    kinds = (features.select(F.explode("_a").alias("_k", "_val"))
             .groupBy("_k").agg(F.collect_set(F.schema_of_variant("_val")).alias("_types")))
    # Key order as written: the JSON text parsed as maps keeps each object's key order.
    ordered = F.from_json("body", "struct<features: array<struct<attributes: map<string,string>>>>")
    first_seen = (parsed.select("doc_id", "page", F.posexplode(ordered["features"]).alias("_fi", "_fe"))
                  .select("doc_id", "page", "_fi", F.posexplode(F.map_keys("_fe.attributes")).alias("_kp", "_k"))
                  .groupBy("_k").agg(F.min(F.struct("page", "doc_id", "_fi", "_kp")).alias("_first")))
    schema_rows = kinds.join(first_seen, "_k", "left").orderBy("_first", "_k").collect()
    schema_rows.sort(key=lambda r: first.index(r["_k"]) if r["_k"] in first else len(first))

    attrs = []
    for row in schema_rows:
        name = row["_k"]
        typ = column_type(row["_types"])
        value = F.col("_a").getItem(name)
        attrs.append(F.try_variant_get(value, "$", typ).alias(name))
    return features.select("doc_id", "page", F.col("feature_index").cast("int"), *attrs)


def port_traffic(docs: DataFrame, source: str | None = "port_transits") -> DataFrame:
    """Ships and cargo capacity per port, year and vessel type, from the newest usable fetch of each page.

    A fetch is usable if its body is a JSON object with features; of a page's usable ones
    the latest counts, then the highest ``doc_id``. The vessel types are those that the
    attributes name (``vessel_count_<type>``, with an optional ``capacity_<type>_dwt``). A
    feature without a count for a type says nothing about that type. ``share`` is a type's
    part of all vessels of its port and year, null if there are none.
    """
    if source is not None:
        docs = docs.filter(F.col("source") == source)
    features = F.try_variant_get(F.try_parse_json("body"), "$.features", "array<variant>")
    usable = docs.select("page", "fetched_at", "doc_id", features.alias("features")).filter(F.size("features") > 0)
    newest = latest_version(usable, "page", "fetched_at", ["doc_id"])
    attributes = (newest.select(F.explode("features").alias("feature"))
                  .select(F.try_variant_get("feature", "$.attributes", "map<string,variant>").alias("a")))

    def value(key: Column, kind: str) -> Column:
        return F.try_variant_get(F.try_element_at("a", key), "$", kind)

    named = attributes.select(value(F.lit("portname"), "string").alias("portname"), value(F.lit("year"), "bigint").alias("year"), "a", F.explode(F.map_keys("a")).alias("key"))
    counts = (named.withColumn("vessel_type", F.regexp_extract("key", "^vessel_count_(.+)$", 1)).filter(F.col("vessel_type") != "")
              .select("portname", "year", "vessel_type", value(F.col("key"), "bigint").alias("vessels"),
                      value(F.concat(F.lit("capacity_"), F.col("vessel_type"), F.lit("_dwt")), "double").alias("capacity"))
              .filter(F.col("vessels").isNotNull()))
    per_type = (counts.groupBy("portname", "year", "vessel_type")
                .agg(F.count(F.lit(1)).alias("reports"), F.sum("vessels").alias("vessels"), F.sum("capacity").alias("capacity_dwt")))
    all_types = F.sum("vessels").over(Window.partitionBy("portname", "year"))
    return per_type.withColumn("share", F.try_divide(F.col("vessels").cast("double"), all_types.cast("double")))
