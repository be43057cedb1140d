"""Deterministic pseudorandom values derived from row keys.

``rand()`` depends on partitioning, so a task retry or a different cluster size could change the
data. Hashing the row key with the name of the draw keeps the results reproducible.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.functions.dates import format_iso_date


def date_seed(day: ColumnOrName, modulo: int = 100_000) -> Column:
    """Derive a seed from the first eight hex digits of the date's SHA-256, mod ``modulo``."""
    hex_prefix = F.substring(F.sha2(format_iso_date(day), 256), 1, 8)
    return F.conv(hex_prefix, 16, 10).cast("long") % modulo


class RandomColumnGenerator:
    """Generates independent random columns, each seeded by ``key_columns`` and a draw name."""

    def __init__(self, *key_columns: ColumnOrName):
        self._identity = key_columns

    def _bits(self, name: str) -> Column:
        return F.xxhash64(*self._identity, F.lit(name))

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self._bits(name), 12) + 0.5) / float(2**52)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return F.pmod(self._bits(name), F.lit(high - low + 1)) + low

    def choice(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.uniform(name) * sum(weights.values())
        *other_values, last_value = weights
        bounds = accumulate(weights.values())
        cases = [
            F.when(sample < bound, value) for value, bound in zip(other_values, bounds)
        ]
        return F.coalesce(*cases, F.lit(last_value))

    def gamma(self, name: str, shape: int, scale: float) -> Column:
        """Sample an integer-shape gamma distribution by summing ``shape`` exponential draws."""
        log_terms = (F.log(self.uniform(f"{name}/{term}")) for term in range(shape))
        return -scale * reduce(add, log_terms)
