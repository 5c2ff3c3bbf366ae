import pytest

from tests.llm.corpus import make_edge_case_documents


@pytest.fixture
def odd(spark):
    return make_edge_case_documents(spark)
