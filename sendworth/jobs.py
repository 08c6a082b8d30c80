"""Registry of jobs by name. Each job is a function of (spark, data_dir) that returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sendworth.analytics import queries as analytics
from sendworth.enrichment import queries as enrichment
from sendworth.incremental import queries as incremental
from sendworth.learning import queries as learning
from sendworth.models import queries as models
from sendworth.plans import queries as plans
from sendworth.quality import queries as quality
from sendworth.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        enrichment,
        models,
        quality,
        analytics,
        incremental,
        streaming,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
