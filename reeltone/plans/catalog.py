"""Discovery of the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reeltone.plans import (
    classification,
    cleaning,
    corpus,
    embeddings,
    files,
    own_classes,
    scoring,
    streams,
    study,
    terms,
    tuning,
)

MODULES = (
    study,
    files,
    corpus,
    cleaning,
    terms,
    embeddings,
    classification,
    own_classes,
    tuning,
    scoring,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first two parameters are (spark, tables), keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }
