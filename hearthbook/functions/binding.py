"""Let-binding for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order function lambdas.
    """
    return transform(array(value), lambda x: body(x))[0]
