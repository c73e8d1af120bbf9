import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpus.write(
        tmp_path_factory.mktemp("corpus"), **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample_tables", "awkward_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
