"""Registry of job entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortforge.plans.explorer import queries as explorer
from cohortforge.plans.extraction import queries as extraction
from cohortforge.plans.governance import queries as governance
from cohortforge.plans.ingest import queries as ingest
from cohortforge.plans.labs import queries as labs
from cohortforge.plans.learning import queries as learning
from cohortforge.plans.marts import queries as marts
from cohortforge.plans.research import queries as research
from cohortforge.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        streaming,
        extraction,
        marts,
        explorer,
        labs,
        governance,
        research,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
