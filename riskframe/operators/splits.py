"""Reproducible random splits, folds and samples.

Each row gets a seeded hash of its key. An exact fraction of a class is selected with a hash
threshold, which ``RankedValues`` finds without sorting. Row assignment is then a column expression:
the table is never shuffled, and no class is processed by a single task. Keys must be unique
integers and labels 0 or 1. Inputs are read several times, so pass a plain scan or a materialized
DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from riskframe.functions.draws import SEED, seeded_hash, seeded_uniform
from riskframe.functions.sql import array, case_when, literal
from riskframe.operators.frames import with_columns
from riskframe.operators.ranks import RankedValues
from riskframe.sources.schemas import KEY, LABEL

CLASSES = (0, 1)
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_VALIDATION = f"split = '{VALIDATION}'"
IS_TEST = f"split = '{TEST}'"
TEST_FRACTION = Fraction(1, 5)
N_FOLDS = 3
SAMPLE_SIZE = 1000
BACKGROUND_SIZE = 100


class StratifiedShuffle:
    """A seeded random ordering of the rows within each class."""

    def __init__(self, df: DataFrame, salt: str, key: str = KEY, seed: int = SEED):
        self._draw = seeded_hash(salt, key, seed=seed)
        self._ranked = RankedValues(
            df.selectExpr(f"{LABEL} AS series", f"{self._draw} AS value")
        )
        self.sizes = {target: self._ranked.counts(target).present for target in CLASSES}

    def part(self, boundaries: Mapping[int, Sequence[int]]) -> str:
        """Return SQL for a row's zero-based split index.

        ``boundaries`` maps each class to the ranks at which a new split starts.
        """
        ranks = {
            c: [rank for rank in boundaries[c] if rank < self.sizes[c]]
            for c in boundaries
        }
        thresholds = self._ranked.at(ranks)
        indicators = [
            f"int({LABEL} = {target} AND {self._draw} >= {thresholds[target][rank]})"
            for target in ranks
            for rank in ranks[target]
        ]
        return f"({' + '.join(['0', *indicators])})"


def stratified_split(
    df: DataFrame,
    test_share: Fraction = TEST_FRACTION,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning ``test_share`` of each class to 'test', to the nearest row."""
    strata = StratifiedShuffle(df, "split", key, seed)
    n_test = {c: [_round_half_up(n * test_share)] for c, n in strata.sizes.items()}
    return _with_split(df, f"{strata.part(n_test)} = 0")


def three_way_split(
    df: DataFrame, fraction: Fraction = TEST_FRACTION, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add a stratified train/validation/test ``split``.

    Test rows match ``stratified_split``. The same fraction of each class's remaining rows is
    assigned to 'validation'.
    """
    strata = StratifiedShuffle(df, "split", key, seed)
    boundaries = {}
    for target, n in strata.sizes.items():
        n_test = _round_half_up(n * fraction)
        boundaries[target] = [n_test, n_test + _round_half_up((n - n_test) * fraction)]
    split_names = array(map(literal, (TEST, VALIDATION, TRAIN)))
    return with_columns(df, {"split": f"{split_names}[{strata.part(boundaries)}]"})


def stable_split(
    df: DataFrame,
    test_share: Fraction = TEST_FRACTION,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` from the key's hash alone, so assignments are stable as the table grows."""
    return _with_split(
        df,
        f"{seeded_uniform('holdout', key, seed=seed)} < {literal(float(test_share))}",
    )


def stratified_folds(
    df: DataFrame, n_folds: int = N_FOLDS, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add ``fold``. Fold sizes differ by at most one row, within each class and in total."""
    strata = StratifiedShuffle(df, "fold", key, seed)
    boundaries, n_assigned = {}, 0
    for target, n in strata.sizes.items():
        # Assign remainder rows round-robin, continuing from where the previous class ended.
        sizes = [
            n // n_folds + ((fold - n_assigned) % n_folds < n % n_folds)
            for fold in range(n_folds)
        ]
        boundaries[target] = list(accumulate(sizes[:-1]))
        n_assigned += n
    return with_columns(df, {"fold": strata.part(boundaries)})


def sample_rows(
    df: DataFrame,
    size: int = SAMPLE_SIZE,
    background: int = BACKGROUND_SIZE,
    key: str = KEY,
    seed: int = SEED,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Uniformly sample up to ``size`` rows, flagging up to ``background`` as ``in_background``.

    Only the key column is read to find the smallest hashes; a filter then selects the rows.
    ``keys`` is an optional DataFrame with the same keys that is cheaper to scan.
    """
    hash_expr = seeded_hash("sample", key, seed=seed)
    hashes_df = (df if keys is None else keys).selectExpr(f"{hash_expr} AS ticket")
    smallest_hashes = hashes_df.orderBy("ticket").take(size)

    def build_sample_predicate(n: int) -> str:
        selected = smallest_hashes[:n]
        return f"{hash_expr} <= {selected[-1].ticket}" if selected else "false"

    return with_columns(
        df.where(build_sample_predicate(size)),
        {"in_background": build_sample_predicate(background)},
    )


def _round_half_up(n_rows: Fraction) -> int:
    return math.floor(n_rows + Fraction(1, 2))


def _with_split(df: DataFrame, test_predicate: str) -> DataFrame:
    return with_columns(df, {"split": case_when({test_predicate: TEST}, TRAIN)})
