"""The conversation operators' results stated plainly, over lists of (conv_id, turn, role, text)."""

from __future__ import annotations

import hashlib
from collections import defaultdict

EMPTY = hashlib.sha256(b"").hexdigest()
SPACE = " \t\n\x0b\x0c\r"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
low = lambda x: (x is not None, x if x is not None else 0)


def by_conversation(rows: list[tuple], ids: list[int] = ()) -> dict[int, list[tuple]]:
    """(turn, role, text) of each conversation in order."""
    found = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn, role or "", text or ""))
    return {i: sorted(turns, key=lambda t: (low(t[0]), t[1], t[2])) for i, turns in found.items()}


def chat_digests(rows: list[tuple]) -> dict[int, tuple]:
    """n_turns, turns_sha256, loss_chars and loss_sha256 of each conversation."""
    out = {}
    for i, turns in by_conversation(rows).items():
        learned = "".join(text for _, role, text in turns if role == "assistant")
        out[i] = len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), sha(learned)
    return out


def edit_sequences(turns: list[tuple[str, bool, int]], inserts: int = 2):
    """(cost, edits, final roles) of every way to edit turns, given as (initial, must go, extra cost), with a sound end."""

    def go(k, roles, cost, edits, inserted):
        last = roles[-1:]
        if last in ("", "a"):
            if k == len(turns):
                yield cost, edits, roles
        fits = "a" if last == "u" else "u"
        if inserted < inserts:
            yield from go(k, roles + fits, cost + 2, edits + "I", inserted + 1)
        if k == len(turns):
            return
        initial, must_go, extra = turns[k]
        yield from go(k + 1, roles, cost + 3, edits + "D", 0)
        if not must_go:
            yield from go(k + 1, roles + fits, cost + 2 + extra, edits + "R", 0)
            if initial == fits or initial == "s" and not roles:
                yield from go(k + 1, roles + initial, cost + extra, edits + "K", 0)

    yield from go(0, "", 0, "", 0)


def repair_reports(rows: list[tuple], ids: list[int] = (), cheapest=None) -> dict[int, tuple]:
    """gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256 of each conversation."""
    out = {}
    for i, turns in by_conversation(rows, ids).items():
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        seen, faults, steps = set(), [], []
        for _, role, text in turns:
            said = text.rstrip(SPACE)
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
            seen.add((role, text))
            steps.append((role[:1], faults[-1] in ("blank", "duplicate"), int(faults[-1] == "truncated")))
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = (cheapest or (lambda s: min(edit_sequences(s))[:2]))(steps)
        kept, left, last = [], iter(turns), ""
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)[1:]
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                last = role[:1]
                kept.append(f"{role}:{text}")
        out[i] = gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha("\n".join(kept))
    return out


def cheapest_by_rows(turns: list[tuple[str, bool, int]]) -> tuple[int, str]:
    """The least of `edit_sequences` for longer conversations: the best edits, as whole strings, to each last role."""
    ways = {"": (0, "")}

    def take(ways, last, way):
        ways[last] = min(ways.get(last, way), way)

    def insert(ways):
        for last in ("", "s", "a", "u"):
            if last in ways:
                cost, edits = ways[last]
                take(ways, "a" if last == "u" else "u", (cost + 2, edits + "I"))

    insert(ways)
    for initial, must_go, extra in turns:
        after = {}
        for last, (cost, edits) in ways.items():
            fits = "a" if last == "u" else "u"
            take(after, last, (cost + 3, edits + "D"))
            if not must_go:
                take(after, fits, (cost + 2 + extra, edits + "R"))
                if initial == fits or initial == "s" and last == "":
                    take(after, initial, (cost + extra, edits + "K"))
        insert(after)
        ways = after
    return min(ways[last] for last in ("", "a") if last in ways)


def trie(rows: list[tuple], ids: list[int] = ()) -> set[tuple]:
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256 of each beginning."""
    paths = {i: tuple((role, text) for _, role, text in turns) for i, turns in by_conversation(rows, ids).items()}
    members = defaultdict(list)
    for i, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += len(node) > 0
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    name = lambda node: min((i for i in members[node] if i is not None), default=None)
    return {
        (name(n), len(n), name(n[:-1]) if n else None, len(ids), children[n], leaves[n], saved[n], sha(",".join(str(i) for i in sorted(i for i in ids if i is not None and paths[i] == n))))
        for n, ids in members.items()
    }
