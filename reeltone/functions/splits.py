"""Deterministic train/test splits and cross-validation folds.

Rows are assigned by hashing their key with a seed. The assignment is independent of partitioning, row order and other
rows, so a review stays in the same split when the corpus grows or a task is retried.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
HOLDOUT_TRAIN_FRACTION = 0.75
N_FOLDS = 5
SEED = 1


def _uniform_hash(key: Column, salt: str, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1). Uses MD5 so that other tools can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(1 << 32)


def assign_split(
    key: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign approximately `train_fraction` of all keys to 'train' and the rest to 'test'."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The train share must lie between 0 and 1, not {train_fraction}."
        )
    return F.when(_uniform_hash(key, "side", seed) < train_fraction, TRAIN).otherwise(
        TEST
    )


def assign_fold(
    key: Column, split: Column, n_folds: int = N_FOLDS, seed: int = SEED
) -> Column:
    """Assign each training row a zero-based cross-validation fold. Test rows get null."""
    return F.when(
        split == TRAIN, F.floor(_uniform_hash(key, "fold", seed) * n_folds).cast("int")
    )
