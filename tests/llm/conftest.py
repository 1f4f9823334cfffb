"""Fixtures that write small corpora for end-to-end query tests."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), made_up.edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])
