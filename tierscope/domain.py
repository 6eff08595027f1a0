"""Domain model for coverage reports: geography levels, standards, tiers, product models and states."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Level:
    """A Census geography level, keyed by the first ``digits`` characters of a block geoid."""

    name: str
    digits: int


# The Census levels from finest to coarsest. Each one nests in the next.
BLOCKS = Level("Blocks", 15)
BLOCK_GROUPS = Level("Block Groups", 12)
TRACTS = Level("Tracts", 11)
COUNTIES = Level("Counties", 5)
STATES = Level("States", 2)
LEVELS = (BLOCKS, BLOCK_GROUPS, TRACTS, COUNTIES, STATES)


def level_named(name: str) -> Level:
    """Look up a geography level by name, e.g. 'Block Groups'."""
    for level in LEVELS:
        if level.name == name:
            return level
    raise ValueError(
        f"unknown geography level {name!r}: use one of {[level.name for level in LEVELS]}"
    )


# Tiers are encoded as integer ranks, so a customer's tier is the maximum over their products.
BRONZE, SILVER, GOLD = 0, 1, 2
TIER_NAMES = {BRONZE: "Bronze", SILVER: "Silver", GOLD: "Gold"}


def tier_rank(tier: str) -> int:
    """Return the rank of 'Bronze', 'Silver' or 'Gold'."""
    for rank, name in TIER_NAMES.items():
        if name == tier:
            return rank
    raise ValueError(f"unknown tier {tier!r}: use one of {list(TIER_NAMES.values())}")


@dataclass(frozen=True)
class Standard:
    """Inclusive lower bounds on a product's maximum and minimum power."""

    max_power: int
    min_power: int


@dataclass(frozen=True)
class Standards:
    """The two standards used to classify customers into three tiers.

    A customer is Gold if they have a product with a warranty that meets ``gold``, Silver if their
    best such product meets only ``bronze``, and Bronze otherwise.
    """

    bronze: Standard = Standard(max_power=100, min_power=50)
    gold: Standard = Standard(max_power=1000, min_power=200)

    def __post_init__(self) -> None:
        if (
            self.gold.max_power < self.bronze.max_power
            or self.gold.min_power < self.bronze.min_power
        ):
            raise ValueError(
                f"the Gold standard {self.gold} must include the Bronze one, {self.bronze}"
            )

    def named(self, quality: str) -> Standard:
        """Look up a standard by name, either 'Bronze' or 'Gold'."""
        by_name = {"Bronze": self.bronze, "Gold": self.gold}
        if quality == "Silver":
            raise ValueError(
                "Silver has no limits of its own: it lies between 'Bronze' and 'Gold'"
            )
        if quality not in by_name:
            raise ValueError(
                f"unknown quality level {quality!r}: use 'Bronze' or 'Gold'"
            )
        return by_name[quality]


STANDARDS = Standards()


@dataclass(frozen=True)
class ModelScope:
    """The products used to compute a tier: either a single model code or all models."""

    name: str
    code: int | None

    def column(self, prefix: str) -> str:
        """Return this scope's column name, e.g. ``tier`` for all models or ``tier_a`` for model A."""
        return prefix if self.code is None else f"{prefix}_{self.name.lower()}"


# Product models and their codes, in report column order. A is the best model.
ANY_MODEL = ModelScope("All", None)
MODELS = (ModelScope("C", 4), ModelScope("B", 2), ModelScope("A", 1))
MODEL_SCOPES = (ANY_MODEL, *MODELS)
MODEL_CODES = tuple(model.code for model in MODELS)
OVERALL = (ANY_MODEL,)


def model_scope(model: str | int) -> ModelScope:
    """Return the scope for 'All', a model letter or a model code."""
    for scope in MODEL_SCOPES:
        if str(model) in (scope.name, str(scope.code)):
            return scope
    valid_models = ", ".join(f"{model.name!r} or {model.code}" for model in MODELS)
    raise ValueError(f"unknown product model {model!r}: use 'All', {valid_models}")


ALL_STATES = "All"


def state_scope(state: str | int) -> str:
    """Normalise a state scope to 'All' or a two-digit code; 6, '6' and '06' are the same state."""
    if state == ALL_STATES:
        return ALL_STATES
    if not re.fullmatch(r"0*[0-9]{1,2}", str(state)):
        raise ValueError(
            f"the state scope must be 'All' or a numeric state code, not {state!r}"
        )
    return f"{int(state):02d}"
