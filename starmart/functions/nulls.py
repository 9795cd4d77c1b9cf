"""A null filter that supports predicate pushdown."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed to the scan."""
    return reduce(operator.and_, map(isnotnull, columns))
