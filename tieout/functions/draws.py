"""Deterministic random values hashed from a seed and row key, independent of order, partitioning and retries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

DEFAULT_SEED = 42

_RESOLUTION = 2**40


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator for rows identified by ``key``. Different salts produce independent values."""

    seed: int = DEFAULT_SEED
    key: Sequence[str] = ("entry_id",)

    def below(self, salt: str, upper_bound: int) -> Column:
        """Return a uniformly distributed integer in ``[0, upper_bound)``."""
        return pmod(xxhash64(lit(f"{self.seed}:{salt}"), *self.key), lit(upper_bound))

    def chance(self, salt: str, rate: float) -> Column:
        """Return a boolean column that is true with probability ``rate``."""
        if not 0 <= rate <= 1:
            raise ValueError(f"The rate of {salt} must lie between 0 and 1, not {rate}")
        return self.below(salt, _RESOLUTION) < int(rate * _RESOLUTION)

    def one_of(self, salt: str, options: Sequence[Column]) -> Column:
        """Select one of the options uniformly at random."""
        return select_option(self.below(salt, len(options)) + 1, options)


def select_option(index: Column, options: Sequence[Column]) -> Column:
    """Return the option at the 1-based ``index`` without evaluating the others."""
    return coalesce(
        *(when(index == position, option) for position, option in enumerate(options, 1))
    )
