"""Registry of all datasets by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.plans import (
    customers,
    dashboard,
    gold,
    intake,
    loads,
    models,
    sales,
    streams,
)

DATASETS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (intake, loads, sales, customers, models, gold, dashboard, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
