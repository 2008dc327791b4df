"""Word arrays and consistent stretch names against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vectorframe.llm.recompression import rename
from vectorframe.llm.words import chunks, find_words

TEXTS = st.lists(st.none() | st.text(alphabet="aB \n\t\x0bé ", max_size=30), max_size=6)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_match_the_pattern(texts):
    found = find_words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert found.counts.tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert [bytes(found.data[a:b]).decode() for a, b in zip(found.start, found.end)] == flat
    hashes = found.hashes().tolist()
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


def test_chunks_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (0, 5, 50, 3, 0, 9)]})
    parts = list(chunks(iter([batch]), most_bytes=10))
    assert [t for p in parts for t in p.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert len(parts) > 2


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=12, max_size=12), *[st.lists(st.integers(1, 4), max_size=9)] * 4)
def test_equal_windows_have_equal_inner_symbols(shared, before, after, ahead, behind):
    inner = []
    for left, right in ((before, after), (ahead, behind)):
        words = np.array([*left, *shared, *right], np.uint64) * np.uint64(0x1234567DEADBEEF)
        found = rename(words, np.full(len(words), len(words)), np.array([len(left)]), len(shared))
        inner.append(found.names[found.low[0] : found.high[0]].tolist())
    assert inner[0] == inner[1]
