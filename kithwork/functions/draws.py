"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, a label and a row key. Unlike ``F.rand``, it is independent of
partitioning and row order, so a retried task produces the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """Pseudorandom generator keyed by a row's ``key``. Different labels give independent values."""

    key: Column
    seed: int = 0

    def bits(self, label: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}/{label}"), self.key)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(label), F.lit(high - low + 1)) + low

    def coin(self, label: str) -> Column:
        """Return a random boolean that is true with probability 0.5."""
        return self.bits(label) < 0

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        index = self.integer(label, 0, len(options) - 1).cast("int")
        return F.get(F.lit(list(options)), index)

    def token(self, label: str, length: int) -> Column:
        """Return a random ASCII alphanumeric string of ``length`` characters, up to 50."""
        digest = F.base64(F.unhex(F.sha2(self.bits(label).cast("string"), 512)))
        alphanumeric = F.replace(F.replace(digest, F.lit("+")), F.lit("/"))
        return F.substring(alphanumeric, 1, length)

    def other_id(self, label: str, excluded_id: Column, n_ids: int) -> Column:
        """Return a random id from 1 to ``n_ids``, avoiding ``excluded_id`` by a modular offset."""
        return (excluded_id - 1 + self.integer(label, 1, n_ids - 1)) % n_ids + 1
