"""Fixtures for the corpus operators."""

import pytest

from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.piece_model import read_model
from tests.llm.odd_documents import odd_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds documents in three partitions from (id, text[, source]) rows."""

    def build(rows):
        full_rows = [
            (n, text, None, (*rest, None)[0], len(text or ""))
            for n, text, *rest in rows
        ]
        return frame(SCHEMAS["documents"], full_rows).coalesce(3)

    return build


@pytest.fixture(scope="session")
def odd_docs(documents):
    """Return ``odd_rows`` as documents, with extra columns whose names the operators also use."""
    return with_conflicting_columns(documents(odd_rows()))


@pytest.fixture(scope="session")
def model():
    return read_model()
