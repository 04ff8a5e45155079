"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstream.plans import (
    abuse,
    behaviour,
    dashboard,
    devices,
    estimates,
    ingest,
    orders,
    predictions,
    purchases,
    sales,
    search,
)
from shopstream.plans.steps import alerts as alert_steps
from shopstream.plans.steps import devices as device_steps
from shopstream.plans.steps import ingest as ingest_steps
from shopstream.plans.steps import orders as order_steps
from shopstream.plans.steps import sales as sale_steps
from shopstream.plans.steps import search as search_steps

DOMAIN_MODULES = (
    ingest,
    devices,
    dashboard,
    orders,
    sales,
    search,
    purchases,
    abuse,
    behaviour,
    estimates,
    predictions,
)
STEP_MODULES = (
    ingest_steps,
    device_steps,
    order_steps,
    sale_steps,
    search_steps,
    alert_steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (*DOMAIN_MODULES, *STEP_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
