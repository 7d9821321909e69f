"""Fixtures for the text operator tests."""

import pytest

from churnmill.llm.pretokenizer import tokenizer_file
from tests.llm.texts import CLASHING_NAMES


@pytest.fixture
def documents(frame):
    """Return a factory for multi-partition document DataFrames whose extra columns collide with operator columns."""

    def create_documents(rows):
        schema = ", ".join(
            [
                "doc_id long",
                "text string",
                *(f"{name} string" for name in CLASHING_NAMES),
            ]
        )
        return frame(schema, [(*row, *CLASHING_NAMES) for row in rows]).repartition(3)

    return create_documents


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    return tokenizer_file(request.param)
