"""Chat formatting, structure repair and the trie of conversations against plain statements of their results."""

from __future__ import annotations

import random

import pytest
from plain_conversations import EMPTY, chat_digests, cheapest_by_rows, edit_sequences, repair_reports, trie

from vectorframe.llm import conversation_repair, conversation_trie
from vectorframe.llm.conversation_repair import Edits, Repair, comes_first, repair_report, repaired, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, position string, node string, range string"
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", " [/INST]", "[SYS] ", "[ROLE] x [/ROLE] ", "\\", "<", "[", "/", "s>", "INST]", "a", "\n", " ", "é"]


@pytest.fixture(scope="module")
def odd_turns():
    """Made-up chats with nulls in every column, blank, long, repeated and unnumbered turns, and turns that pretend to end others."""
    pick = random.Random(5)
    say = lambda: "".join(pick.choice(PIECES) for _ in range(pick.randrange(6))) + pick.choice(["", ".", "!", " ?\n"])
    role = lambda k: pick.choice(["user", "assistant", "system", "tool", "", None]) if pick.random() < 0.4 else ["user", "assistant"][k % 2]
    rows = [(i, k, role(k), say()) for i in range(40) for k in range(pick.randrange(1, 6))]
    rows += [(50, None, "user", "Hi."), (50, None, None, None), (50, 3, "assistant", "Yo."), (50, 3, "assistant", "Yo."), (50, 9, "tool", None)]
    rows += [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (51, 0, "user", "word " * 100_000 + ".")]
    return rows + rows[:3]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(3)


def brackets(messages):
    """A template that trims texts and ends the whole output with a mark."""
    return "^" + "".join(f"{{{m['role']}}}\n{m['content'].strip()}\n" for m in messages) + "$"


def test_repairs_equal_the_least_of_all_edit_sequences(spark, odd_turns):
    short = [r for r in odd_turns if r[0] is None or r[0] < 51]
    reports = repair_report(table(spark, short), table(spark, [(99, None, None, None)])).collect()
    assert {r[0]: tuple(r)[1:] for r in reports} == repair_reports(short, [99])
    assert [tuple(r)[1:] for r in reports if r[0] == 99] == [(0, 0, 0, 0, 0, 0, "", EMPTY)]
    assert repair_report(table(spark, [])).count() == 0


def test_best_edits_row_by_row_equal_the_least_of_all_edit_sequences():
    pick = random.Random(4)
    for _ in range(300):
        turns = [(pick.choice("uuaast"), pick.random() < 0.2, pick.randrange(2)) for _ in range(pick.randrange(5))]
        assert cheapest_by_rows(turns) == min(edit_sequences(turns))[:2]


def test_settling_early_changes_nothing(monkeypatch):
    pick = random.Random(2)
    rows = [(1, k, pick.choice(["user", "assistant", "assistant", "system", "tool"]), pick.choice("ab ") + f"{pick.randrange(40)}" + pick.choice(".!x")) for k in range(600)]
    expected = repair_reports(rows, cheapest=cheapest_by_rows)[1]
    for settle in (1, 7, 10_000):
        monkeypatch.setattr(conversation_repair, "SETTLE", settle)
        repair = Repair()
        list(repaired(rows, repair))
        assert (repair.cost, "".join(repair.audit)) == expected[5:7]


def test_sequences_compare_as_strings_even_if_all_hashes_collide(monkeypatch):
    pick = random.Random(3)
    for modulus in (conversation_repair.MODULUS, 1):
        monkeypatch.setattr(conversation_repair, "MODULUS", modulus)
        made = [(Edits(), "")]
        for _ in range(200):
            edits, text = pick.choice(made[-20:])
            edit = pick.choice("DIKR")
            made.append((Edits(edits, edit), text + edit))
        for _ in range(2000):
            (a, x), (b, y) = pick.choice(made), pick.choice(made)
            assert comes_first(a, b) == (x < y)


def test_repaired_turns_are_sound(spark, odd_turns):
    turns = {}
    for r in repaired_turns(table(spark, odd_turns)).orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append(r.role[0])
    assert turns and all("".join(t).removeprefix("s") == "ua" * (len(t) // 2) for t in turns.values())


@pytest.mark.parametrize("size", [100_000, 3])
def test_trie_equals_counting_all_beginnings(spark, monkeypatch, size):
    monkeypatch.setattr(conversation_trie, "RANGE", size)
    pick = random.Random(6)
    rows = [(i, k, "user", pick.choice(["a", "bé", ""])) for i in range(120) for k in range(pick.randrange(7))]
    rows += [(i, k, "user", "same") for i in range(200, 260) for k in range(3)]
    rows += [(None, 0, "user", "a"), (300, None, None, None), (300, 1, "user", "a"), (300, 1, "user", "a")]
    ids = [*range(120), 400]
    found = conversation_trie.conversation_trie(table(spark, rows), table(spark, [(i, None, None, None) for i in ids])).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == trie(rows, ids)


def test_trie_of_nothing(spark):
    assert conversation_trie.conversation_trie(table(spark, [])).count() == 0
