"""Literals and let bindings for column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal.

    The value is sent to the JVM as one JSON string and constant-folded by Catalyst; ``lit`` makes calls per element.
    """
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
