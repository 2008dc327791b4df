"""Small invented texts for the text operators, odd rows included."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, block string, score string, row string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts that are null, empty, blank, very long or repeated, null keys, and extra columns with names the operators use."""
    rows = [(i, prose(i, 80 + i), "en", "a", "x", "y", "z") for i in range(12)]
    rows += [
        (12, None, "en", "a", None, None, None),
        (13, "", None, None, "", "", ""),
        (14, " \n\t ", "de", "b", "", "", ""),
        (15, "one", "de", "b", "", "", ""),
        (16, prose(99, 30_000), "en", "a", "", "", ""),
        (None, prose(3, 83), "en", None, "", "", ""),
        rows[0],
        rows[0],
        (17, "été\x0b中文  x\r\n" * 20, "fr", "c", "", "", ""),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
