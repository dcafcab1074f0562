"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starload import streaming
from starload.plans import (
    dimensions,
    facts,
    landing,
    learning,
    matching,
    profiling,
    quality,
    reports,
    warehouse,
)

JOB_MODULES = (
    warehouse,
    landing,
    quality,
    dimensions,
    facts,
    profiling,
    reports,
    matching,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
