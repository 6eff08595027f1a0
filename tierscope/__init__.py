"""Customer coverage by product quality and Census geography, on Spark."""

from tierscope.config import Folders, Outputs, RunConfig
from tierscope.domain import Standard, Standards
from tierscope.plans.run import run_coverage
from tierscope.sources.tables import Tables
from tierscope.storage.columnar import Staging

__all__ = [
    "Folders",
    "Outputs",
    "RunConfig",
    "Staging",
    "Standard",
    "Standards",
    "Tables",
    "run_coverage",
]
