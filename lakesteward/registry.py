"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lakesteward.plans.access import jobs as access
from lakesteward.plans.assist import jobs as assist
from lakesteward.plans.audit import jobs as audit
from lakesteward.plans.catalog import jobs as catalog
from lakesteward.plans.factory import jobs as factory
from lakesteward.plans.lineage import jobs as lineage
from lakesteward.plans.orders import jobs as orders
from lakesteward.plans.quality import jobs as quality
from lakesteward.plans.sharing import jobs as sharing
from lakesteward.streaming import jobs as streaming

_MODULES = (
    orders,
    factory,
    quality,
    access,
    catalog,
    sharing,
    audit,
    lineage,
    assist,
    streaming,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


JOBS = discover_jobs(*_MODULES)
