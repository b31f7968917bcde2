"""SQL identifier and literal helpers for building per-feature expressions.

Building these expressions as SQL strings takes a single JVM call, whereas the Column API takes one per node.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return col(quote(name))


def string_literal_sql(text: str) -> str:
    """Format a string as a SQL literal. Dollar signs are escaped because Spark substitutes ``${...}`` in SQL text."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_sql(values: Iterable, element_type: str) -> str:
    """Build SQL for a constant array, which Catalyst folds into a single literal. Pass structs as dicts."""
    return f"from_json({string_literal_sql(json.dumps(list(values)))}, 'array<{element_type}>', map('mode', 'FAILFAST'))"


def constant_array(values: Iterable, element_type: str) -> Column:
    return expr(array_sql(values, element_type))


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree so that Catalyst does not recurse one level per term."""
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})" if mid else terms[0]
