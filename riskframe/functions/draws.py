"""Deterministic pseudo-random values derived from a row's key.

``rand()`` depends on partitioning and row order, so a retried task can produce different values. A
seeded hash of the key is reproducible on any cluster, after any failure and as the table grows.
"""

from __future__ import annotations

from riskframe.functions.sql import literal, quote_identifier

SEED = 42


def seeded_hash(salt: str, *key_columns: str, seed: int = SEED) -> str:
    """Hash the key to a uniform 64-bit integer. Different salts give independent values.

    The hash is one-to-one on a single integer key, so distinct ids never collide.
    """
    return f"xxhash64({', '.join([literal(f'{seed}:{salt}'), *map(quote_identifier, key_columns)])})"


def seeded_uniform(salt: str, *key_columns: str, seed: int = SEED) -> str:
    """Hash the key to a uniform double in ``[0, 1)``."""
    return f"(shiftrightunsigned({seeded_hash(salt, *key_columns, seed=seed)}, 11) / {2**53}D)"
