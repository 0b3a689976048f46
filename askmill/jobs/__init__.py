"""Registry of runnable jobs.

Every job is a function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of tables
or a :class:`~askmill.Source`. All other parameters have defaults and are exposed as CLI options. Jobs that write
data take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from askmill.jobs import (
    engagement,
    estimates,
    loading,
    network,
    questions,
    scores,
    streams,
    text,
    upkeep,
    users,
)

JOB_MODULES = (
    loading,
    upkeep,
    text,
    scores,
    engagement,
    users,
    questions,
    network,
    estimates,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
