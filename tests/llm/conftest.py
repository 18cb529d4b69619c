"""Document fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.corpus import read_table
from tallyline.llm.queries import TOKENIZER_FILE
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
)


@pytest.fixture(scope="session")
def documents(build):
    """Return a document factory that adds columns colliding with the operators' column names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), F.lit("extra"))
    return lambda rows: build.table(DOCUMENTS_SCHEMA, rows).withColumns(extra_columns)


@pytest.fixture(scope="session")
def odd_docs(documents):
    return documents(EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_docs(documents):
    return documents([])


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    return read_table(spark, data_dir, "documents")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return dict(corpus.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a whole text directly, giving reference token IDs."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
