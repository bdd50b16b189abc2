"""Downsample a panel before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.functions.hashing import SEED, key_hash
from gridseer.schema import OBSERVATION_KEY


def sample_cell_hours(
    panel: DataFrame, probability: float, seed: int = SEED
) -> DataFrame:
    """Sample observation keys with the given probability, keeping all rows of each sampled key.

    Sampling depends only on the key and the seed, so a higher probability returns a superset.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"the probability must lie between 0 and 1, not {probability}")
    # Use the top 53 bits of the hash, which a double can represent exactly.
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), key_hash(OBSERVATION_KEY)), 11
    )
    return panel.filter(sample_hash < probability * 2.0**53)
