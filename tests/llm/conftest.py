import pytest

from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward(spark):
    return with_conflicting_columns(table(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [])
