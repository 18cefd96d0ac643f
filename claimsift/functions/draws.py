"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Unlike ``rand(seed)``, the values are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudo-random bits. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def random_int(n: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer from 1 to ``n`` inclusive."""
    return pmod(random_bits(seed, salt, *keys), lit(n)) + 1
