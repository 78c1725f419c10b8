from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_column, write_documents


@pytest.fixture(scope="session")
def texts(large_sample) -> list[str | None]:
    """Realistic texts plus two copies of each edge case."""
    return (
        read_column(str(Path(large_sample).with_name("sf0.01")), "documents", "text")
        + 2 * EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="session")
def corpus(texts, tmp_path_factory) -> str:
    """A dataset built from ``texts``, using each text's list index as its ``doc_id``."""
    return write_documents(tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="session")
def no_documents(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("no_documents"), [])
