"""Near-copies and repeated passages against brute force over small texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from texts import prose
from vectorframe.llm import near_duplicates, substring_dedup
from vectorframe.llm.near_duplicates import link_texts, word_edits


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _edited(text, edits, seed):
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"changed{pick.random()}"
    return " ".join(words)


def _classes(texts, least=0.8):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(_words, texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_word_edits_is_the_edit_distance():
    pick = np.random.default_rng(0)
    for _ in range(200):
        a, b = pick.integers(0, 3, pick.integers(0, 12)), pick.integers(0, 3, pick.integers(0, 12))
        cost = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(cost[j - 1] + (x != y), cost[j] + 1, row[-1] + 1))
            cost = row
        assert word_edits(a, b, 99) == cost[-1]
        assert word_edits(a, b, cost[-1] - 1) is None


def test_chains_of_near_copies_are_one_class(spark, monkeypatch):
    texts = [prose(k, 150) for k in range(20)]
    for k in range(30):  # each copy changes the one before, so ends of a chain share little
        texts.append(_edited(texts[-1 if k % 10 else k // 10], 1, k))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _classes(texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    # Groups too large for one task are split, and all their parts meet.
    monkeypatch.setattr(near_duplicates, "GROUP_WORDS", 1000)
    split = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [split[i] for i in range(len(texts))] == expected


def test_variants_linked_only_through_their_original_are_one_class(spark, monkeypatch):
    texts = [prose(50, 200), prose(51, 200)]
    for k in range(80):  # four changes far apart leave 0.81 similarity to the original and about 0.66 among variants
        words = texts[k % 2].split(" ")
        for place in range(4):
            words[(k // 2 + 4 + 40 * place) % len(words)] = f"changed{k}x{place}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "GROUP_WORDS", 1000)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _classes(texts)


def test_link_texts_does_not_link_different_texts():
    a, b = (np.arange(k, k + 60, dtype=np.uint32) for k in (0, 1000))
    assert link_texts([a, b, a[:58]]).tolist() == [0, 1, 0]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates.near_duplicate_classes(odd_docs)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    named = {r.doc_id: r.class_id for r in rows}
    assert named[12] == named[13] == named[14] == 12 and named[None] == 3 and named[15] == 15
    kept = near_duplicates.one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in rows})
    assert near_duplicates.near_duplicate_classes(no_docs).count() == near_duplicates.one_per_class(no_docs).count() == 0


def _without_repeats(texts, size):
    words = list(map(_words, texts))
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        yield len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]


def test_repeated_passages_match_brute_force(spark):
    passage, pick = prose(500, 60), random.Random(1)
    texts = [prose(k, 120) for k in range(30)]
    texts += [prose(100 + k, pick.randrange(50)) + "\n" + passage + " " + prose(200 + k, pick.randrange(50)) for k in range(20)]
    texts += ["same " * 80, "same " * 36 + "other", passage + " " + passage, texts[0], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for i, (count, removed, kept) in enumerate(_without_repeats(texts, 35)):
        assert (got[i].dedup_words, got[i].dedup_removed, _words(got[i].text)) == (count, removed, kept)
        if not removed:
            assert got[i].text == texts[i]


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    rows = substring_dedup.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and rows[0].asDict().keys() >= set(odd_docs.columns)
    assert [r.text for r in rows if r.doc_id == 12] == [None] and [r.text for r in rows if r.doc_id == 14] == [" \n\t "]
    assert all(r.dedup_removed == r.dedup_words for r in rows if r.doc_id == 0)
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    spark.createDataFrame([(1, " a\n b ")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = substring_dedup.repeated_passages(spark, str(tmp_path)).first()
    assert (row.n_words, row.n_removed, row.kept_sha256) == (2, 0, hashlib.sha256(b"a b").hexdigest())
