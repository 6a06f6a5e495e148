"""Deterministic pseudo-random values hashed from row keys, independent of row order, partitioning and task retries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from matchform.functions.parsing import as_column

DEFAULT_SEED = 42


def shuffle_key(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``. Sorting by it gives a random order reproducible in other tools."""
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))


def fair_coin(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return true for half of all keys: those whose shuffle key has an even eighth hex digit."""
    return contains(lit("02468ace"), substring(shuffle_key(key, seed), 8, 1))


def uniform(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values inside executor tasks, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
