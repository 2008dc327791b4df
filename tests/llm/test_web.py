"""Web archives, URL rules and source mixing."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vectorframe.llm import mixing, url_filter, web_archive


def test_archives_give_every_page_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 2000)
    monkeypatch.setattr(web_archive, "LINES_PER_BLOCK", 3)
    page = "<p>é " + "x" * 100
    rows = [(k, f"https://a{k % 7}.example.org/{k % 3}?q=1", page if k % 5 == 0 else f"<p>{k}" * 30) for k in range(60)]
    rows += [(100, None, None), (101, "", ""), (102, "no scheme\r\nX: y", "short"), (103, "http://b.example", "short"), (104, "http://c%0A\n.example/%25", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    directory = web_archive.write_archives(pages, str(tmp_path))
    keys = pages.select(web_archive.capture_key(F.col("url")).alias("key")).distinct()
    found = {r.page_id: r for r in web_archive.look_up(keys, directory, str(tmp_path)).collect()}
    assert directory.select("archive").distinct().count() > 2 and len(found) == len(rows)
    for number, _, html in rows:
        payload, row = (html or "").encode(), found[number]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if html == page and number:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 0, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    one = keys.filter("key = 'org,example,a1)/1?q=1'")
    assert {r.page_id for r in web_archive.look_up(one, directory, str(tmp_path)).collect()} == {k for k in range(60) if k % 7 == 1 and k % 3 == 1}


def test_archive_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    directory = web_archive.write_archives(pages, str(tmp_path))
    assert web_archive.look_up(spark.createDataFrame([("x",)], "key string"), directory, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("https://WWW.Example.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/1#t", "example.org", "/en/1", "example.org/en/1", "block"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.com/de/://b.org/", "a.com", "/de/://b.org/", "com/de/", "block"),
        ("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
        ("http://a.org", "a.org", "", None, None),
        ("a.org/x", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    found = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (found.host, found.path, found.rule) == (host, path, rule) and verdict in (None, found.verdict)


def test_unruled_urls_follow_the_characters_of_ruled_ones(spark):
    rows = [(k, f"http://garden{k}.org/roses") for k in range(80)] + [(100 + k, f"http://casino{k}.com/de/win") for k in range(80)]
    rows += [(300, "http://garden5.net/roses"), (301, "http://casino5.net/de/win"), (302, "http://casino5.net/de/win")]
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (found[300], found[301], found[302]) == ("allow", "block", "block")


def _targets(sizes, weights=(5, 2, 1)):
    """Share 150 % of all words by weight; what exceeds twice a source's size is shared again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight, target, left = {s: weights[k % 3] for k, s in enumerate(names)}, {}, 1.5 * sum(sizes.values())
    while names:
        unit = left / sum(weight[s] for s in names)
        full = [s for s in names if weight[s] * unit >= 2 * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in names}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
            names.remove(s)
    return target


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (k % 90), [None, "b", "a", "é", "Z"][min(4, k % 11)]) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = mixing.mix_sources(docs)
    found = pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).collect()
    sizes, taken, source = defaultdict(int), defaultdict(int), {r[0]: r[2] for r in rows}
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    target = _targets(sizes)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - target[source[r.doc_id]]) < 1e-6 * r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in sizes)
    again = {(r.doc_id, r.slot): r.words for r in mixing.mix_sources(docs).collect()}
    assert again == {(r.doc_id, r.slot): r.words for r in pieces.collect()}


def test_sources_smaller_than_a_slot_meet_their_targets(spark):
    rows = [(k, "w " * 500, "large") for k in range(200)] + [(1000 + k, "w " * 7, f"small{k:02}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, block_words=2400).groupBy("source_size", "target", F.when(F.col("doc_id") >= 1000, F.col("doc_id")).alias("of")).agg(F.sum("words").alias("taken")).collect()
    assert len(found) == 41 and all(abs(r.taken - r.target) <= 0.5 for r in found)


def test_slots_follow_the_van_der_corput_points(spark):
    sizes = spark.createDataFrame([("a", 4000), ("b", 150), ("c", 1), ("d", 900), ("e", 0)], "source string, source_size long")
    for block_words in (8000, 100, 3):
        covers = mixing.with_slots(mixing.source_targets(sizes), block_words)
        turns = covers.withColumn("turn", F.explode(F.expr("sequence(0L, turns - 1)")))
        found = turns.select("source", "bits", "first_point", "end_point", "turn", mixing.slot_of_turn().alias("slot")).collect()
        by_source = defaultdict(list)
        for r in sorted(found, key=lambda r: r.turn):
            by_source[r.source, r.bits, r.first_point, r.end_point].append(r.slot)
        assert {key[0] for key in by_source} == set("abcd")
        for (_, bits, first, end), slots in by_source.items():
            point = lambda k: int(f"{k:0{bits}b}"[::-1], 2) if bits else 0
            assert slots == [k for k in range(2**bits) if first <= point(k) < end]


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    docs = spark.createDataFrame([(k, "w " * 50, "ab"[k % 2]) for k in range(400)], "doc_id long, text string, source string")
    slots = [r for r in mixing.mix_sources(docs, block_words=2).filter("words > 0").collect()]
    last, shares = max(r.slot for r in slots), []
    for k in range(10):
        part = [r for r in slots if k <= 10 * r.slot / (last + 1) < k + 1]
        shares.append(sum(r.words for r in part if r.doc_id % 2 == 0) / sum(r.words for r in part))
    assert max(shares) - min(shares) < 0.01


def test_mix_does_not_depend_on_splits_and_order(spark, odd_docs):
    more = spark.range(100, 400).selectExpr("id AS doc_id", "repeat('w ', int(id % 37)) AS text", "'en' AS lang", "concat('s', id % 4) AS source")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    taken, mixed = [], []
    for rows in (docs.coalesce(1), docs.repartition(7), docs.orderBy(F.desc("text"))):
        pieces = mixing.mix_sources(rows).groupBy("row", "doc_id", "size").agg(F.sum("words").alias("taken"))
        taken.append(sorted(map(str, pieces.drop("row").collect())))
        mixed.append(sorted(map(str, mixing.mixed_documents(rows).collect())))
    assert taken[0] == taken[1] == taken[2] and mixed[0] == mixed[1] == mixed[2]
    assert sum("doc_id=0," in row for row in mixed[0]) >= 3


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).select("row").distinct().count() == odd_docs.count()
    mixed = mixing.mixed_documents(odd_docs)
    assert set(odd_docs.columns) < set(mixed.columns) and mixed.filter("mix_words <= 0").count() == 0
    assert mixing.mix_sources(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0
