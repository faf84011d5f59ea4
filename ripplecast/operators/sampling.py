"""Author-level sampling for trial runs. Sampled authors keep their full history in both folds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

_HASH_RANGE = 2**32


def sample_by_author(
    posts: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample a fraction of the authors and return all of their posts.

    Selection depends only on ``uid`` and the seed, so it is consistent across tables and runs.
    """
    author_hash = pmod(xxhash64(lit(seed), "uid"), lit(_HASH_RANGE))
    return posts.filter(isnotnull("uid") & (author_hash < fraction * _HASH_RANGE))
