"""Registry of all queries that run on a directory of raw exports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopreach.analytics import queries as analytics
from shopreach.learning import queries as learning
from shopreach.models import queries as models
from shopreach.plans import queries as plans
from shopreach.quality import queries as quality
from shopreach.social import queries as social

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (models, quality, analytics, social, learning, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
