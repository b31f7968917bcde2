import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, EDGE_CASE_DOC_ROWS


@pytest.fixture(scope="session")
def with_clashes():
    """Add columns that could collide with an operator's internal columns, each filled with its own name."""
    return lambda df: df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def odd_docs(table, with_clashes):
    return with_clashes(table(EDGE_CASE_DOC_ROWS, DOCS_SCHEMA))


@pytest.fixture(scope="session")
def docs_of(table):
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return lambda texts, source="a": table(
        [(key, text, "en", source) for key, text in enumerate(texts)], DOCS_SCHEMA
    )
