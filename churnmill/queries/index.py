"""Registry of all queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from churnmill.queries import (
    evaluation,
    explanation,
    features,
    monitoring,
    quality,
    release,
    scoring,
    streams,
    tables,
    training,
)

QUERY_MODULES = (
    tables,
    quality,
    features,
    training,
    release,
    scoring,
    evaluation,
    explanation,
    monitoring,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
