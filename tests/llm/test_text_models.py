"""Text models and rules: exact base figures, held-out accuracy, and odd rows."""

from __future__ import annotations

import math
import pathlib
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import prose

from vectorframe import session
from vectorframe.llm import decontamination, exchange, hidden_markov, kneser_ney, quality_outliers, toxicity
from vectorframe.llm.words import find_words


def _tokens(text):
    return (text or "").encode().lower().split()


def test_forward_recursion_adds_up_all_paths():
    random_ = np.random.default_rng(3)
    start, moves = random_.dirichlet([1, 1]), random_.dirichlet([1, 1], 2)
    emits = random_.dirichlet(np.ones(4), 2).T
    model = hidden_markov.Model(np.arange(3, dtype=np.uint64), start, moves, emits)
    texts = [[0, 3, 1, 1], [2], [1, 0, 2, 3, 3]]
    got = hidden_markov.log_likelihood(model, np.concatenate(texts), np.array([0, 4, 5, 10]))
    for text, value in zip(texts, got):
        total = sum(
            start[p[0]] * emits[text[0], p[0]] * math.prod(moves[a, b] * emits[w, b] for a, b, w in zip(p, p[1:], text[1:]))
            for p in product(range(2), repeat=len(text))
        )
        assert math.isclose(10**value, total, rel_tol=1e-9)


def test_expected_counts_match_all_paths():
    random_ = np.random.default_rng(4)
    start, moves, emits = random_.dirichlet([1, 1]), random_.dirichlet([1, 1], 2), random_.dirichlet(np.ones(3), 2).T
    text = [0, 2, 1, 1]
    model = hidden_markov.Model(np.arange(2, dtype=np.uint64), start, moves, emits)
    starts, between, seen = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    chances = {}
    for p in product(range(2), repeat=4):
        chances[p] = start[p[0]] * emits[0, p[0]] * math.prod(moves[a, b] * emits[w, b] for a, b, w in zip(p, p[1:], text[1:]))
    for p, chance in chances.items():
        chance /= sum(chances.values())
        starts[p[0]] += chance
        for a, b in zip(p, p[1:]):
            between[a, b] += chance
        for w, s in zip(text, p):
            seen[w, s] += chance
    total = math.log10(sum(start[p[0]] * emits[0, p[0]] * math.prod(moves[a, b] * emits[w, b] for a, b, w in zip(p, p[1:], text[1:])) for p in chances))
    got = hidden_markov.expected_counts(model, np.array(text, np.int32), np.array([0, 4]))
    assert np.allclose(got, np.concatenate([starts, between.ravel(), seen.ravel(), [total]]))


def test_counts_of_stretches_equal_those_of_whole_texts(monkeypatch):
    random_ = np.random.default_rng(6)
    start, moves, emits = random_.dirichlet([1, 1, 1]), random_.dirichlet([3, 1, 1], 3), random_.dirichlet(np.ones(30), 3).T
    model = hidden_markov.Model(np.arange(29, dtype=np.uint64), start, moves, emits)
    classes, first = random_.integers(0, 30, 1000).astype(np.int32), np.array([0, 3, 3, 131, 700, 1000])
    cut = hidden_markov.expected_counts(model, classes, first)
    monkeypatch.setattr(hidden_markov, "STRETCH", 1000)
    whole = hidden_markov.expected_counts(model, classes, first)
    assert np.allclose(cut[:3], whole[:3], atol=1e-5) and math.isclose(cut[:3].sum(), 4, rel_tol=1e-5)
    assert np.allclose(cut, whole, rtol=1e-2, atol=1e-2) and math.isclose(cut[-1], whole[-1], rel_tol=1e-4)


def test_word_totals_pass_32_bits(spark):
    keys = np.array([5, 9], np.uint64)
    asks = [exchange.ask(block, 1, keys, np.array([2_000_000_000, 1])).to_pylist()[0] for block in (0, 1)]
    rows = spark.createDataFrame([tuple(r.values()) for r in asks], exchange.ASK)
    for answer in exchange.totals(rows).toArrow().to_batches():
        assert [x.tolist() for x in exchange.unpack(pa.Table.from_batches([answer.slice(0, 1)]))] == [[5, 9], [4_000_000_000, 2]]


def score_by_loops(model, tokens, rare):
    """log10 probability of the token hashes: the forward recursion for one text, a token at a time."""
    total, state = 0.0, model.start
    for t, token in enumerate(tokens):
        k = int(np.searchsorted(model.words, token))
        k = k if k < len(model.words) and model.words[k] == token else len(model.words)
        state = (state @ model.moves if t else state) * model.emits[k]
        total += math.log10(state.sum()) + (rare(token) if k == len(model.words) else 0)
        state = state / state.sum()
    return total


def test_scores_equal_a_recursion_by_hand(spark, monkeypatch):
    made, train = [], hidden_markov.train
    monkeypatch.setattr(hidden_markov, "train", lambda *a: made.append(train(*a)) or made[-1])
    docs = spark.createDataFrame([(k, prose(k, 60) + f" once{k}") for k in range(40)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in hidden_markov.score_texts(docs).collect()}
    taught = Counter()
    hashes = {}
    for k in range(40):
        words = find_words(pa.array([prose(k, 60) + f" once{k}"]), lower=True)
        hashes[k] = hidden_markov.tokens_of(words)[0].tolist()
        if zlib.crc32(str(k).encode()) % 7 != 2:
            taught.update(hashes[k])
    known = set(made[0].words.tolist())
    rare = {t: n for t, n in taught.items() if t not in known}
    share = lambda token: math.log10((rare.get(token, 0) + 1) / (sum(rare.values()) + len(rare) + 1))
    for k in range(40):
        assert math.isclose(found[k], score_by_loops(made[0], hashes[k], share), rel_tol=1e-6)


def test_scores_of_odd_rows(odd_docs, no_docs):
    rows, docs = hidden_markov.score_texts(odd_docs).collect(), odd_docs.collect()
    held = {r.doc_id: r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in docs}
    counts = Counter(t for r in docs if not held[r.doc_id] for t in [*_tokens(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted(
        (str(r.doc_id), len(_tokens(r.text)) + 1, sum(counts[t] > 0 for t in [*_tokens(r.text), None]),
         round(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in [*_tokens(r.text), None]), 4))
        for r in docs
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    assert {r.train_tokens for r in rows} == {total} and all(r.score < 0 for r in rows)
    assert hidden_markov.score_texts(no_docs).count() == 0


def test_every_training_round_reads_all_texts(spark, monkeypatch):
    read, summed = [], hidden_markov.summed

    def watched(rows, *rest, **more):
        read.append(rows.agg(F.sum(F.octet_length("classes"))).first()[0] // 4)
        return summed(rows, *rest, **more)

    monkeypatch.setattr(hidden_markov, "summed", watched)
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('word', id % 50, ' more') AS text")
    assert {hidden_markov.score_texts(docs).first().train_tokens} == set(read)


def test_chain_recursion_matches_a_loop():
    random_ = np.random.default_rng(5)
    a, b, c, d = random_.uniform(0.1, 2, (4, 3000))
    a[[0, 700, 701]] = c[[0, 700, 701]] = 0
    x, expected = 1.0, []
    for t in range(len(a)):
        x = (a[t] * x + b[t]) / (c[t] * x + d[t])
        expected.append(x)
    assert np.allclose(toxicity.recur(a, b, c, d), expected)


def test_toxic_words_are_found_in_unseen_texts(spark, odd_docs, no_docs):
    # "vile..." words are made up for the test and mark the toxic texts.
    pick, rows, labels = random.Random(1), [], []
    for k in range(300):
        words, toxic = prose(k, 90).split(" "), int(k % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), "vile" + pick.choice(["ton", "rag", "mup", "sek", "lor"]))
        rows.append((k, " ".join(words)))
        labels.append((k, toxic))
    docs, marked = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.toxic_documents(docs, marked).collect()
    unseen = [(r.predicted, dict(labels)[r.doc_id]) for r in found if r.held_out]
    assert len(unseen) > 30 and np.mean([p == t for p, t in unseen]) > 0.95
    spans = {dict(rows)[r.doc_id][a:b].split()[0][:4] for r in found if r.predicted for a, b in zip(r.starts, r.ends)}
    assert "vile" in spans
    assert {r.doc_id for r in toxicity.without_toxic(docs, marked).collect()} == {r.doc_id for r in found if not r.predicted}
    odd = toxicity.toxic_documents(odd_docs, marked.limit(0)).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score < 0.5 for r in odd)
    assert toxicity.toxic_documents(no_docs, marked).count() == 0


def test_perplexity_tells_foreign_words(spark, odd_docs, no_docs):
    rows = [(k, prose(k, 100), "en") for k in range(200)] + [(1000 + k, prose(-1 - k, 100), "en") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k in range(150)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in kneser_ney.judge_perplexity(docs, labels).collect()}
    assert not any(kept[1000 + k] for k in range(20)) and np.mean([kept[k] for k in range(200)]) > 0.95
    odd = kneser_ney.judge_perplexity(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and not any(r.kept for r in odd if r.n_words == 0)
    assert kneser_ney.judge_perplexity(no_docs, labels).count() == 0
    assert all(r.kept for r in kneser_ney.judge_perplexity(docs, labels.limit(0)).collect())


def test_half_of_all_trusted_texts_train_the_model(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 50_000)
    rows = [(k, prose(k, 6), "en") for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 quality")
    taught = docs.where("pmod(xxhash64(doc_id), 1048576) < 524288")
    assert 2800 < taught.count() < 3200
    model = kneser_ney.train(taught.select("text"))
    two, one, word, first = kneser_ney.trigrams(find_words(kneser_ney.pa.array([text for _, text, _ in rows]), lower=True))
    expected = np.exp(-np.add.reduceat(kneser_ney.log_probabilities(model, two, one, word), first[:-1]) / np.diff(first))
    found = {r.doc_id: r.perplexity for r in kneser_ney.judge_perplexity(docs, labels).collect()}
    assert np.allclose([found[k] for k in range(6000)], expected, rtol=1e-4)


def test_model_takes_less_room_than_its_texts(spark):
    pick = random.Random(5)
    # Words made up for the test: most runs of three are seen once.
    rows = [(k, " ".join(f"word{pick.randrange(3000)}" for _ in range(400)), "en") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    folder = pathlib.Path(session.checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())
    before = size()
    assert kneser_ney.judge_perplexity(docs, docs.selectExpr("doc_id", "1 quality")).count() == 300
    assert size() - before < sum(len(text) for _, text, _ in rows)


def test_probabilities_add_up_to_one(spark):
    words = "a b a c a b b c".split()
    model = kneser_ney.train(spark.createDataFrame([(" ".join(words),), ("b c a",)], "text string"))
    hashes = kneser_ney.find_words(kneser_ney.pa.array(["a b c unknown"])).hashes()
    every = np.append(hashes, kneser_ney.END)
    for two, one in ((hashes[0], hashes[1]), (hashes[1], hashes[0]), (hashes[3], hashes[3]), (kneser_ney.BEGIN, kneser_ney.BEGIN)):
        p = np.exp(kneser_ney.log_probabilities(model, np.repeat(two, 5), np.repeat(one, 5), every))
        assert math.isclose(p.sum(), 1, rel_tol=1e-5)


def test_each_ngram_of_a_text_is_looked_up_once(spark, monkeypatch):
    model = kneser_ney.train(spark.createDataFrame([("a b a c a b b c",), ("b c a",)], "text string"))
    grams = kneser_ney.trigrams(find_words(pa.array(["a b c a b", "", "b", None, "c a unknown b c"])))
    expected = kneser_ney.log_probabilities(model, *grams[:3])
    looked, find = [], kneser_ney.Places.find
    monkeypatch.setattr(kneser_ney.Places, "find", lambda places, keys: looked.append(len(keys)) or find(places, keys))
    assert np.allclose(kneser_ney.log_probabilities(model, *grams), expected, rtol=1e-12)
    # A word, a bigram and a trigram for each token, and the two contexts that begin all texts.
    assert sum(looked) == 3 * len(expected) + 2


def test_tallies_add_up_large_counts():
    random_ = np.random.default_rng(8)
    keys, kinds = random_.integers(0, 50, 2000).astype(np.uint64) << np.uint64(40), random_.integers(0, 6, 2000)
    counts = random_.choice([1, 2, 8191, 8192, 16382, 3_000_000], 2000)
    expected = np.zeros((6, 50), int)
    np.add.at(expected, (kinds, (keys >> np.uint64(40)).astype(int)), counts)
    found, sums = kneser_ney.added([kneser_ney.tallies(keys[:900], kinds[:900], counts[:900]), kneser_ney.tallies(keys[900:], kinds[900:], counts[900:])])
    assert np.array_equal(found, np.unique(keys)) and np.array_equal(sums, expected)
    unpacked = kneser_ney.unpacked(kneser_ney.packed(*sums), len(found), 6)
    assert np.array_equal(unpacked, expected)


@pytest.mark.parametrize("words", [1000, 1 << 21, 1 << 30])
def test_rows_of_numbers_are_sorted_for_any_number_of_words(words):
    numbers = np.random.default_rng(9).integers(words - 20, words, (3, 5000))
    assert np.array_equal(np.transpose(kneser_ney.in_order(words, *numbers)), sorted(map(tuple, numbers.T)))


def test_outliers_are_rejected_and_plain_texts_kept(spark, odd_docs, no_docs):
    rows = [(k, prose(k, 100), "en", "a") for k in range(200)]
    rows += [(900 + k, " ".join(w + "###" for w in prose(k, 100).split()), "en", "a") for k in range(5)] + [(990, "same words here " * 30, "en", "a")]
    found = {r.doc_id: r for r in quality_outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[k].kept for k in range(200)) and not any(found[900 + k].kept for k in range(5))
    assert found[990].base_failed and found[990].n_repeat_words == 90
    odd = quality_outliers.judge_quality(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.base_failed and not r.kept for r in odd if r.n_words < 50)
    assert quality_outliers.judge_quality(no_docs).count() == 0


@pytest.mark.parametrize("edits", [0, 5])
def test_benchmark_passages_are_found_with_a_few_edits(spark, edits):
    passage, pick = prose(50, 40), random.Random(2)
    letters = list(passage)
    for _ in range(edits):
        letters[pick.randrange(len(letters))] = "#"
    planted = prose(1, 50) + " " + "".join(letters).upper() + "\n" + prose(2, 50)
    docs = spark.createDataFrame([(1, planted), (2, prose(3, 300)), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, prose(60, 40)), (9, None), (10, "short")], "item_id long, text string")
    (row,) = decontamination.benchmark_passages(docs, items).collect()
    assert (row.doc_id, row.item_id) == (1, 7) and row.edits <= edits
    assert abs(row.start - 1 - len(prose(1, 50))) <= edits and abs(row.end - row.start - len(passage)) <= edits
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {2, 3, 4}
    assert decontamination.benchmark_passages(docs, items.limit(0)).count() == decontamination.benchmark_passages(docs.limit(0), items).count() == 0


def test_benchmark_passages_with_all_edits_they_allow_are_found(spark):
    passages, texts = [prose(70 + k, 60)[:n] for k, n in enumerate((200, 100, 67, 50, 35, 34, 20))], []
    for passage in passages:
        letters, edits = list(passage), int(0.06 * len(passage))
        for k in range(edits):
            letters[(k + 1) * len(letters) // (edits + 1)] = "#"
        texts.append(prose(1, 50) + " " + "".join(letters) + " " + prose(2, 50))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(docs, items).collect()}
    assert found >= {(k, k) for k in range(len(passages))}


def test_short_benchmark_passages_are_found_beside_long_ones(spark):
    passages = ["Why is 7 odd?", "6 x 7 =", "Who wrote Emma in 18", prose(80, 60)[:200]]
    docs = spark.createDataFrame([(k, f"{prose(1, 50)} {p} {prose(2, 50)}") for k, p in enumerate(passages)], "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(passages), (9, "")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(k, k, 0) for k in range(4)]


def test_alignment_matches_a_full_table():
    random_ = np.random.default_rng(1)
    for _ in range(100):
        item, text = (random_.integers(97, 100, n).astype(np.uint8) for n in (random_.integers(8, 30), random_.integers(0, 60)))
        cost = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            row = [i]
            for j, y in enumerate(text, 1):
                row.append(min(cost[j - 1] + (x != y), cost[j] + 1, row[-1] + 1))
            cost = row
        assert decontamination.align(item, text, -len(item), len(text), 99)[0] == min(cost)
