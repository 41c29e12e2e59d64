"""Importance resampling, URL rules and licence scans against plain versions and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from marketlake.llm import importance_sampling, jobs, license_scan, url_rules
from tests.llm.rows import documents

LICENCES = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT", "All rights reserved.": "all-rights-reserved",
            "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}


def test_good_documents_are_sampled_by_labels_of_others(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    got = {r.doc_id: r for r in importance_sampling.resampled(docs, labels.filter("doc_id % 2 = 0")).collect()}
    held_out = labels.filter("doc_id % 2 = 1").collect()
    assert len(got) == docs.count()
    right = sum(got[r.doc_id].sampled == (r.quality == 1) for r in held_out)
    assert right >= 0.9 * len(held_out)


def test_sample_size_and_odd_rows(spark):
    rows = [(i, f"good words here {i}", "s", 1) for i in range(300)] + [(300 + i, f"bad stuff there {i}", "s", 1) for i in range(100)]
    docs = documents(spark, rows + [(None, None, None, None), (1000, "", "s", 0)], good="int", place="int", key="int")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)] + [(None, 1), (4, None), (4, 1)], "doc_id long, quality int")
    got = importance_sampling.resampled(docs, labels, share=0.5).collect()
    assert len(got) == 402 and sum(r.sampled for r in got) == 201
    assert not any(r.sampled for r in got if r.doc_id is None or r.doc_id >= 300)
    assert {r.log_weight for r in importance_sampling.resampled(docs, labels.limit(0)).collect()} == {0.0}
    assert importance_sampling.resampled(docs.limit(0), labels).count() == 0


def test_urls_and_explicit_rules(spark, sf_dir):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?a=b#c", "https://a.example.com/en/", "http://example.com", "x://b.net/es/?q", "x://bnet/es/",
            "x://net?/es/", "x://a.org/es/1", "x://a.net/en/2", "x://é.COM#/", "x://a://b/c"] * 2
    rows = [(i, u, "h", None) for i, u in enumerate(urls)] + [(None, urls[3], None, None)]
    rows += [(r.page_id, r.url, None, None) for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, tokens int")
    got = url_rules.judge(pages).collect()
    want = Counter()
    for i, url, *_ in rows:
        rest = url.partition("://")[2] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.encode().lower().decode()
        fit = [r for r, _ in url_rules.RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        want[i, host, path, max(fit, key=len, default=None)] += 1
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in got) == want
    assert all(r.verdict == dict(url_rules.RULES)[r.rule] for r in got if r.rule)
    assert {r.verdict for r in got if not r.rule} == {"allow", "block"}
    assert {r.verdict for r in got if r.host == ""} == {"allow"}
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_mined_rules_equal_a_plain_count(spark):
    rng = random.Random(5)
    urls = []
    for i in range(1500):
        host = rng.choice(["a.com", "b.com", "example.com", "net", "x.net", "c.org", "d.org"])
        start = rng.choice(["en/", "es/", "fr/", ""])
        urls.append(f"http://{host}/{start}" + "/".join(rng.choices(["shop", "news", "ads", "blog", "cheap"], k=rng.randrange(4))))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge(pages, min_support=0.02, min_confidence=0.8).collect()

    def parts(r):
        return sorted({f"host:{x}" for x in r.host.split(".")} | {f"path:{x}" for x in r.path.split("/") if x})

    judged = [(parts(r), r.verdict) for r in got if r.rule]
    held, blocked = Counter(), Counter()
    for tokens, verdict in judged:
        for n in (1, 2, 3):
            for some in combinations(tokens, n):
                held[some] += 1
                blocked[some] += verdict == "block"
    for r in got:
        if not r.rule:
            sure = [(max(b, n - b) / n, "block" if 2 * b > n else "allow") for k in (1, 2, 3) for some in combinations(parts(r), k)
                    for n, b in [(held[some], blocked[some])] if max(b, n - b) >= 0.02 * len(judged) and max(b, n - b) >= 0.8 * n]
            best = max((c for c, _ in sure), default=None)
            assert r.confidence == pytest.approx(best) if sure else r.confidence is None
            assert (r.confidence, r.verdict) in [(pytest.approx(c), v) for c, v in sure] if sure else r.verdict == "allow"


def test_long_urls_are_judged(spark):
    path = "/".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    urls = ([f"http://x{i}.com/{path}" for i in range(30)] + [f"http://a.net/es/{path}" for _ in range(30)] + [f"http://b.net/es/solo{path}"]
            + [f"http://c.org/{path}", f"http://c.org/es/{path}", "http://c.org/" + "a/b" * 50_000] + [f"http://y.com/{i}" for i in range(40)])
    got = {r.page_id: r.verdict for r in url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [got[i] for i in range(61, 64)] == ["allow", "block", "allow"]


def test_licences_of_the_sample_and_odd_rows(spark, sf_dir):
    want = Counter()
    for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect():
        want.update({(r.doc_id, name) for line, name in LICENCES.items() if line in r.text})
    got = Counter((r.doc_id, r.license) for r in jobs.document_licenses(spark, sf_dir).collect())
    assert got == want
    long = " ".join(f"w{i}" for i in range(100_000))
    docs = documents(spark, [(1, None, None, None), (2, "", "s", 0), (3, "reserved", "s", 0), (None, f"{long} ALL rights\n reserved. {long}", "s", 1),
                             (4, "all rights", "s", 1), (5, "reserved. x", "s", 1)], license="int")
    assert [(r.doc_id, r.license) for r in license_scan.licenses(docs).collect()] == [(None, "all-rights-reserved")]
    assert license_scan.licenses(docs.limit(0)).count() == 0


def test_licences_in_other_wordings(spark):
    texts = {
        "all-rights-reserved": ["© 2020 Someone, all rights reserved", "(All rights reserved)", "“All Rights Reserved”!"],
        "MIT": ["Licensed under the MIT License.", "Released under the MIT License, see below", "This project is MIT licensed", "# SPDX-License-Identifier: MIT"],
        "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
        "CC-BY-SA-4.0": ["Text is available under CC BY-SA 4.0; terms apply"],
        "Apache-2.0": ["// Licensed under the Apache License,\n// Version 2.0 (the \"License\")", "It is under the Apache 2.0 license"],
        "GPL-3.0": ["Distributed under the GNU General Public License version 3", "under the terms of version 3 of the GNU General Public License"],
        "MPL-2.0": ["subject to the Mozilla Public License, version 2.0"],
        "BSD-3-Clause": ["BSD 3-Clause License", "* Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:"],
        None: ["Licensed under the Apache License, Version 1.1", "the GNU General Public License, version 2", "the GNU Lesser General Public License, version 3",
               "Licensed under CC BY-NC 3.0", "He studied at MIT. Licensed drivers only? He worked under MIT professors with all rights"],
    }
    rows = [(name, f"Some words -- before. {text} and, after") for name, held in texts.items() for text in held]
    got = license_scan.licenses(documents(spark, [(i, text, "s", 1) for i, (_, text) in enumerate(rows)])).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(rows) if name]
    assert {r.first_word for r in got if r.doc_id == 1} == {4}


def test_whole_licence_texts_are_templates(spark):
    """A licence of 400 words is found with every twentieth word changed, not with every second one, and also within a very long text."""
    words = [f"term{i % 250}x{i % 7}" for i in range(400)]
    changed = {share: " ".join("other" if i % share == 0 else w for i, w in enumerate(words)) for share in (20, 2)}
    long = " ".join(f"w{i}" for i in range(300_000))
    texts = [" ".join(words), changed[20], changed[2], f"{long} {changed[20]} {long}", " ".join(words[:150])]
    docs = documents(spark, [(i, text, "s", 1) for i, text in enumerate(texts)])
    got = {r.doc_id: r for r in license_scan.licenses(docs, {"made-up": " ".join(words)}).collect()}
    assert set(got) == {0, 1, 3} and got[0].contained == 1.0
    assert 300_000 - 512 <= got[3].first_word <= 300_000


def test_every_notice_is_found_anywhere(spark):
    """Each notice at each of 40 places among other words, against a search for its words."""
    notices = [(name, line) for name, lines in license_scan.NOTICES.items() for line in lines.split("\n")]
    rows = [(i * 100 + k, " ".join(["x"] * k + [line] + [f"y{j}" for j in range(9)]), name) for i, (name, line) in enumerate(notices) for k in range(40)]
    got = {(r.doc_id, r.license) for r in license_scan.licenses(documents(spark, [(i, text, "s", 1) for i, text, _ in rows])).collect()}
    assert {(i, name) for i, _, name in rows} <= got
