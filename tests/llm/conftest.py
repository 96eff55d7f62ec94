import pytest

from tests.llm.support import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
