"""Coverage run configuration and the paths derived from it."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tierscope.domain import (
    ALL_STATES,
    LEVELS,
    STANDARDS,
    Level,
    Standards,
    state_scope,
)
from tierscope.storage.columnar import Staging


@dataclass(frozen=True)
class Folders:
    """Directories for a run's CSV inputs, columnar tables and CSV reports."""

    customers: str
    products: str
    base: str
    staging: str
    output: str

    @classmethod
    def under(cls, root: str) -> Folders:
        """Return the default directory layout under ``root``."""
        return cls(
            f"{root}/customer",
            f"{root}/product",
            f"{root}/base",
            f"{root}/staging",
            f"{root}/output",
        )


@dataclass(frozen=True)
class Outputs:
    """Report output formats. Each can be enabled independently.

    Attributes:
        csv: Write one CSV with a header per level.
        by_state: Write the same CSV partitioned by state name.
        columnar: Write a typed table in the staging format.
        single_file: Write the CSV as a single file. If disabled, each task writes a part file,
            which suits base tables too large for one writer.
        replace_columnar: Allow overwriting a completed columnar report.
    """

    csv: bool = True
    by_state: bool = False
    columnar: bool = False
    single_file: bool = True
    replace_columnar: bool = False

    def __post_init__(self) -> None:
        if not (self.csv or self.by_state or self.columnar):
            raise ValueError(
                "switch on at least one of the csv, by_state and columnar outputs"
            )


@dataclass(frozen=True)
class RunConfig:
    """Input, aggregation and output settings for a coverage run.

    Attributes:
        state: 'All' or a single state code, with or without its leading zero.
        bronze_as_reach: Count customers as Bronze if they meet the Bronze standard, rather than
            if they fall below it. Bronze then equals Silver plus Gold.
        parallel_reports: Number of reports to write concurrently.
    """

    folders: Folders
    product_version: str = "p3"
    customer_version: str = "c5"
    state: str | int = ALL_STATES
    levels: tuple[Level, ...] = LEVELS
    standards: Standards = STANDARDS
    bronze_as_reach: bool = False
    staging: Staging = Staging()
    outputs: Outputs = Outputs()
    parallel_reports: int = len(LEVELS)

    def __post_init__(self) -> None:
        object.__setattr__(self, "state", state_scope(self.state))
        if not self.levels:
            raise ValueError("a run needs at least one level")
        for version in (self.product_version, self.customer_version):
            if not re.fullmatch(r"\w[\w.-]*", version):
                raise ValueError(
                    f"a version becomes part of file names and cannot be {version!r}"
                )

    # Input, staging and report paths. Upstream producers and downstream consumers depend on these names.

    def customer_csv(self) -> str:
        return f"{self.folders.customers}/{self.customer_version}/{self.customer_version}.csv"

    def product_csv_pattern(self) -> str:
        return f"{self.folders.products}/v{self.product_version}/product_*.csv"

    def base_csv(self, level: Level) -> str:
        return f"{self.folders.base}/{level.name}BaseData.csv"

    def staged_customers(self) -> str:
        return self._table(f"customerLocations{self.customer_version}")

    def staged_products(self) -> str:
        return self._table(f"product{self.product_version}")

    def staged_base(self, level: Level) -> str:
        return self._table(f"Base/{level.name}BaseData")

    def report_csv(self, level: Level) -> str:
        return f"{self.folders.output}/{self._report(level)}.csv"

    def report_by_state(self, level: Level) -> str:
        return f"{self.folders.output}/{self._report(level)}_ByState.csv"

    def report_table(self, level: Level) -> str:
        return self._table(self._report(level))

    def _report(self, level: Level) -> str:
        return f"{self.product_version}/CustomerProduct{self.product_version}{level.name}{self.state}"

    def _table(self, name: str) -> str:
        return f"{self.folders.staging}/{name}.{self.staging.table_format}"
