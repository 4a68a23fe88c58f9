"""Small made-up documents with odd rows among them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

FAMILIES = {
    "en": "the river was slow and the boats were waiting under old bridges while people talked about weather",
    "de": "der fluss war langsam und die boote lagen unter alten brücken während leute über das wetter sprachen",
}
COLUMNS = "doc_id long, text string, lang string, key string, score double, size long, label int"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark) -> DataFrame:
    """Two languages in rotating word order; then NULL, empty, blank, repeated, one-letter and very long texts.

    The columns after ``lang`` carry names that the operators use themselves.
    """
    rows = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        words = FAMILIES[lang].split()
        rows.append((i, " ".join(words[i % 7 :] + words[: i % 5]), lang))
    rows += [(100, None, "en"), (101, "", "en"), (102, " \n\t ", None), (103, "x", None), (104, rows[0][1], None), (104, rows[0][1], None)]
    rows += [(105, "over <|end|> and \\ out  ▁ é 漢字 🙂 \n", None), (106, FAMILIES["en"] * 400, "en"), (None, "no key here at all", None)]
    return spark.createDataFrame([(*r, "k", 0.5, 9, 1) for r in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return spark.createDataFrame([], COLUMNS)
