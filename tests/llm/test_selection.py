"""Licenses, URL rules, boilerplate, mixing and toxicity on small made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.llm import licenses, line_dedup, mixing, toxicity, url_filter
from accesslens.llm.queries import URL_RULES
from accesslens.session import settings


def test_license_phrases_against_a_plain_search(spark, odd_docs, no_docs):
    random.seed(6)
    words = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "und", "ALL", "CC-BY", "é"]
    made = [" ".join(random.choices(words, k=random.randrange(60))) for _ in range(60)] + [None, "", "all rights reserved"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(made):
        own = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(j, label) for p, label in licenses.PHRASES.items() for j in range(len(own)) if own[j : j + len(p.split())] == p.split()]
        row = rows[i]
        assert (row["n_words"], row["n_places"]) == (len(own), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["phrase_labels"] == ",".join(sorted({x for _, x in places}))
        assert set(row["phrase_labels"].split(",")) <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1
    assert licenses.scan_licenses(no_docs).count() == 0
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.select("doc_id").distinct().count()


def test_changed_notice_is_found_on_neighbouring_diagonals(spark):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    docs = spark.createDataFrame([(1, "x y z " + notice), (2, "permission is hereby refused")], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[1]["labels"], rows[1]["phrase_labels"]) == ("mit", "")
    assert rows[2]["labels"] == "" and 0 < rows[2]["score"] < 0.5


def test_usual_wordings_and_one_changed_word(spark):
    wordings = {
        "Licensed under the MIT License.": "mit",
        "Released under an MIT License": "mit",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under the Foo License": "",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "Licensed under CC BY 4.0": "cc-by,cc-by-4.0",
        "Licensed under the GNU Affero General Public License, version 3": "agpl-3.0,gpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or later": "gpl,lgpl-2.1",
        "Released under CC0 1.0 Universal": "cc0-1.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
    }
    docs = spark.createDataFrame(list(enumerate(wordings)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert {w: rows[i] for i, w in enumerate(wordings)} == wordings


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "https://a.net/es/#f": ("a.net", "/es/", "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "https://com": ("com", "", None, "allow"),
        "x.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b.com/\nq://z": ("b.com", "/\nq://z", "com/", "allow"),
        "a://notcom/": ("notcom", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*urls, None])], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    rows = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert rows == dict(enumerate([*urls.values(), urls[None]]))
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.where("false"), default="block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


def test_filter_has_no_false_negatives(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key")
    other = spark.range(5000, 9000).selectExpr("xxhash64(id) AS key")
    table = url_filter.build_filter(keys)
    share = []
    for rows in (keys, other):
        p = rows.selectExpr("key", "xxhash64(key) AS hash").toPandas()
        share.append(url_filter.may_contain(table, p["key"].to_numpy(), p["hash"].to_numpy()).mean())
    assert share[0] == 1 and share[1] < 0.05


def test_boilerplate_lines(spark):
    page = "<html><nav>Home</nav><p>Text {0}</p><br/>\n<script>x</script><b>Terms</b> apply<div>Home</div></html>"
    rows = [(i, "http://A.org/1" if i < 9 else "http://b.org/", page.format(i), "x") for i in range(12)] + [(12, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, lines string")
    found = {r["page_id"]: r for r in line_dedup.drop_site_boilerplate(pages).collect()}
    assert (found[3]["host"], found[3]["host_pages"], found[3]["n_lines"], found[3]["n_dropped"], found[3]["text"]) == ("a.org", 9, 4, 3, "Text 3")
    assert (found[10]["host_pages"], found[10]["n_dropped"], found[10]["text"]) == (3, 3, "Text 10")
    assert (found[12]["host"], found[12]["n_lines"], found[12]["text"]) == ("", 0, "")
    assert line_dedup.drop_site_boilerplate(pages.where("false")).count() == 0
    single = line_dedup.drop_site_boilerplate(pages.where("page_id = 10")).first()
    assert single["text"] == "Home\nText 10\nTerms apply\nHome"  # one page repeats nothing


def test_water_fill():
    assert mixing.water_fill([100, 100, 100], [3, 1, 2], 300, 2) == [150, 50, 100]
    assert mixing.water_fill([10, 100, 100], [3, 1, 2], 300, 2) == [20, pytest.approx(280 / 3), pytest.approx(560 / 3)]
    assert mixing.water_fill([10, 10], [1, 1], 100, 2) == [20, 20]
    assert mixing.water_fill([], [], 0, 2) == []


def test_flow_repeats_as_little_as_the_quotas_allow():
    groups = [(frozenset("a"), 100), (frozenset("ab"), 100), (frozenset("b"), 10)]
    assert mixing.route_words(groups, {"a": 100, "b": 110}, 2) == [100, 100, 10]
    sent = mixing.route_words(groups, {"a": 150, "b": 130}, 2)
    assert sum(sent) == 280 and sent[2] <= 20 and max(sent[:2]) <= 200


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DRAW_ROWS", 50)
    random.seed(8)
    rows = [(i, random.randrange(200), [random.choice(["s1", "s2", "s2", "s2", None])], 7) for i in range(600)] + [(600, None, ["s1"], 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size bigint, sources array<string>, copies int")
    first, again = (sorted(map(tuple, mixing.mix_sources(d).collect()), key=str) for d in (docs, docs.repartition(7)))
    assert first == again and len(first) == 601
    for source in ("s1", "s2", None):
        own = [r for r in mixing.mix_sources(docs).collect() if r["sources"] == [source]]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 3
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_repeating_documents_by_row(spark):
    """Repeated and missing identifiers: every row is taken on its own, twice at most."""
    rows = [(i, f"t{i}", "s1") for i in range(40)] + [(7, "again", "s1")] * 3 + [(None, f"n{i}", "s2") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    mixed = mixing.repeat_documents(docs, F.lit(10), F.array("source"))
    assert mixed.columns == docs.columns
    taken, given = Counter(map(tuple, mixed.collect())), Counter(rows)
    assert all(n <= 2 * given[row] for row, n in taken.items())
    # One and a half times all words, shared 3 to 1.
    by_source = Counter(source for (_, _, source), n in taken.items() for _ in range(n))
    assert abs(by_source["s1"] - 1.5 * 73 * 3 / 4) <= 1 and abs(by_source["s2"] - 1.5 * 73 / 4) <= 1
    assert mixing.repeat_documents(docs.where("false"), F.lit(10), F.array("source")).count() == 0


def test_texts_stay_in_place_when_documents_are_repeated(spark):
    """Also if so many documents are taken that Spark would not send their numbers to every task by itself."""
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'s' AS source")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed = mixing.repeat_documents(docs, F.lit(10), F.array("source"))
        assert mixed.count() == 300
        assert "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    """Made-up words: a few stand for insults and appear in toxic texts only."""
    random.seed(13)
    plain, insults = [f"word{i}" for i in range(3000)], ["grobul", "fnarg", "snivot"]

    def text(toxic):
        words = random.choices(plain, k=random.randrange(5, 300))
        return " ".join(words + random.choices(insults, k=2) if toxic else words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, difference string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(10_000, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 600)
    assert right >= 0.97 * 300
    # A word's evidence shrinks when texts without a label use it in many places.
    more = spark.createDataFrame([(20_000 + i, f"word{i} grobul " * 2, "x") for i in range(3000)], docs.schema)
    grobul = spark.createDataFrame([(1, "grobul")], "doc_id bigint, text string")
    few, many = (toxicity.score_toxicity(grobul, m).first()["difference"] for m in (model, toxicity.train_toxicity(docs.union(more), labels)))
    assert many < few - 0.5
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(r["score"] < 0.7 for r in odd)
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    kept = toxicity.drop_toxic(docs.select("text", "doc_id"), model, 0.7)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.7} and kept.columns == ["text", "doc_id"]
    assert toxicity.drop_toxic(odd_docs, model, 0.7).count() == odd_docs.count()
    blank = toxicity.train_toxicity(docs, labels.where("false"))
    assert len({r["score"] for r in toxicity.score_toxicity(docs, blank).collect()}) == 1
