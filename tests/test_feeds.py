"""Feed flattening against a plain-Python reading of the same documents."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from marketlake.sources import feeds


def _docs(folder):
    return pq.read_table(os.path.join(folder, "feed_docs.parquet")).to_pylist()


def _loads(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _expected_models(docs):
    out = set()
    for d in docs:
        if d["source"] != "model_catalog":
            continue
        body = _loads(d["body"])
        if not isinstance(body, dict):
            continue
        for pkey, p in body.items():
            for mkey, m in (p.get("models") or {}).items():
                mods = m.get("modalities") or {}
                limit, cost = m.get("limit") or {}, m.get("cost") or {}
                out.add((d["doc_id"], p.get("name") or pkey, mkey, m.get("id"), m.get("name"), m.get("family"),
                         bool(m.get("reasoning", False)), bool(m.get("tool_call", False)),
                         bool(m.get("open_weights", False)),
                         ",".join(mods["input"]) if mods.get("input") is not None else None,
                         ",".join(mods["output"]) if mods.get("output") is not None else None,
                         limit.get("context"), limit.get("output"), cost.get("input"), cost.get("output"),
                         cost.get("cache_read"), cost.get("cache_write"), m.get("knowledge"),
                         m.get("release_date"), m.get("last_updated")))
    return out


def _expected_features(docs):
    rows = []
    for d in docs:
        if d["source"] != "port_transits":
            continue
        body = _loads(d["body"])
        feats = body.get("features") if isinstance(body, dict) else None
        for i, f in enumerate(feats or []):
            rows.append((d["doc_id"], d["page"], i, f.get("attributes") or {}))
    return rows


def test_model_catalog_matches_python(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = _docs(folder)
        got = feeds.flatten_model_catalog(spark.read.parquet(os.path.join(folder, "feed_docs.parquet")))
        assert {tuple(r) for r in got.collect()} == _expected_models(docs)


def test_feature_pages_match_python(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        expected = _expected_features(_docs(folder))
        got = feeds.flatten_feature_pages(spark.read.parquet(os.path.join(folder, "feed_docs.parquet")))
        names = got.columns[3:]
        assert set(names) == {k for *_, a in expected for k in a}
        want = {(doc, page, i, *[a.get(n) for n in names]) for doc, page, i, a in expected}
        assert {tuple(r) for r in got.collect()} == want


def test_feature_pages_union_by_name(spark):
    # Made-up pages: the same attributes in different key orders, one missing key, one
    # page without features, one error object and one truncated body.
    docs = spark.createDataFrame([
        (1, "port_transits", 2020, '{"features": [{"attributes": {"a": 1, "b": "x"}}, {"attributes": {"b": "y"}}]}'),
        (2, "port_transits", 2021, '{"features": [{"attributes": {"b": "z", "a": 2.5, "c": 7}}]}'),
        (3, "port_transits", 2022, '{"features": []}'),
        (4, "port_transits", 2023, '{"error": {"code": 400}}'),
        (5, "port_transits", 2024, '{"features": [{"attributes": {"a": 1'),
    ], "doc_id long, source string, page int, body string")
    got = feeds.flatten_feature_pages(docs)
    assert got.columns == ["doc_id", "page", "feature_index", "a", "b", "c"]
    assert dict((f.name, f.dataType.simpleString()) for f in got.schema.fields)["a"] == "double"
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2020, 0, 1.0, "x", None), (1, 2020, 1, None, "y", None), (2, 2021, 0, 2.5, "z", 7)]


def test_column_type_votes():
    assert feeds.column_type(["BIGINT", "VOID"]) == "bigint"
    assert feeds.column_type(["BIGINT", "DECIMAL(5,1)"]) == "double"
    assert feeds.column_type(["BIGINT", "STRING"]) == "string"
    assert feeds.column_type(["DECIMAL(23,0)"]) == "double"
    assert feeds.column_type(["VOID"]) == "string"


def _price_history(docs):
    """The same history from plain dictionaries."""
    seen = {}
    for doc in sorted(docs, key=lambda d: (d.fetched_at, d.doc_id)):
        try:
            body = json.loads(doc.body)
        except ValueError:
            continue
        for provider, entry in body.items() if isinstance(body, dict) else ():
            for model, value in ((entry.get("models") or {}) if isinstance(entry, dict) else {}).items():
                cost = value.get("cost") or {}
                versions = seen.setdefault((provider, model), [])
                if not versions or versions[-1][0] != (cost.get("input"), cost.get("output")):
                    if versions:
                        versions[-1][2] = doc.fetched_at
                    versions.append([(cost.get("input"), cost.get("output")), doc.fetched_at, None, 0])
                versions[-1][3] += 1
    return sorted(((*key, i, *v[0], *v[1:]) for key, versions in seen.items() for i, v in enumerate(versions, 1)), key=lambda r: r[:3])


def test_model_price_history(spark, odd_dir):
    def doc(i, day, models, source="model_catalog"):
        body = models if isinstance(models, str) else json.dumps({"p": {"models": models}, "none": {}, "q": {"name": "Q", "models": {"m": {"cost": {"input": 1.0}}}}})
        return (i, source, 0, dt.datetime(2025, 1, day), body)
    # Made-up fetches: a price that returns, one that turns null, two at the same time, one cut off, one without the model.
    rows = [doc(5, 1, {"m": {"cost": {"input": 1, "output": 2}}}), doc(4, 2, {"m": {"cost": {"input": 1.0, "output": 2.0}}}), doc(7, 3, {"m": {"cost": {"input": 3, "output": 2}}}),
            doc(6, 3, {"m": {}}), doc(8, 4, '{"p": {"models": {"m": {"cost"'), doc(9, 5, {"M": {}}), doc(10, 6, {"m": {"cost": {"input": 1, "output": 2}}}), doc(11, 7, {"m": {}}, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, page int, fetched_at timestamp_ntz, body string")
    got = sorted(map(tuple, feeds.model_price_history(docs).collect()), key=lambda r: r[:3])
    assert got == _price_history([r for r in docs.collect() if r.source == "model_catalog"])
    assert [r[3:5] for r in got if r[:2] == ("p", "m")] == [(1, 2), (None, None), (3, 2), (1, 2)]
    given = spark.read.parquet(f"{odd_dir}/feed_docs.parquet").filter("source = 'model_catalog' AND body IS NOT NULL AND fetched_at IS NOT NULL")
    assert sorted(map(tuple, feeds.model_price_history(given).collect()), key=lambda r: r[:3]) == _price_history(given.collect())


def test_port_columns_lead_in_their_known_order(spark, small_dir):
    flat = feeds.flatten_feature_pages(spark.read.parquet(f"{small_dir}/feed_docs.parquet"))
    known = [c for c in flat.columns if c in feeds.PORT_ATTRIBUTES]
    assert flat.columns[:3 + len(known)] == ["doc_id", "page", "feature_index", *[c for c in feeds.PORT_ATTRIBUTES if c in known]]
