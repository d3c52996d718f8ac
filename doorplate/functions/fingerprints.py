"""Fixed-width hash fingerprints of row contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return the ``FINGERPRINT`` columns: two differently seeded 64-bit hashes of ``columns``.

    Equal rows have the same fingerprint; distinct rows match only on a 128-bit hash collision.
    Spark's hash skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {name: F.xxhash64(F.lit(name), *hash_inputs) for name in FINGERPRINT}
