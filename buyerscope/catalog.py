"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from buyerscope.plans import (
    customers,
    dashboards,
    estimates,
    incremental,
    ingestion,
    monitoring,
    purchasing,
    scoring,
    segmentation,
    training,
    warehouse,
)
from buyerscope.streaming import purchases, requests

_MODULES = (
    segmentation,
    ingestion,
    customers,
    purchasing,
    training,
    scoring,
    monitoring,
    warehouse,
    dashboards,
    estimates,
    incremental,
    purchases,
    requests,
)

# A job is any public function defined in these modules whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
