"""Prime factorisation of 32-bit integer ranges using a segmented sieve.

Trial division tests thousands of primes against every integer. The sieve tests them once per chunk of a
range, enumerates their multiples within the chunk, and groups the results by integer.
A single shuffle distributes the chunks, and the aggregation reuses that partitioning.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import constant
from tallymill.operators.ranges import split_ranges, repartition_chunks

CHUNK_SIZE = 1024
_LARGEST_SIEVING_PRIME = math.isqrt(2**31 - 1)


def factorize_ranges(
    ranges_df: DataFrame, start_col: str = "first_n", end_col: str = "last_n"
) -> DataFrame:
    """Expand distinct rows of ``ranges_df`` to one row per integer, adding ``n`` and its ascending ``factors``.

    Primes are repeated according to their multiplicity. Integers below 2 have the single factor 1.
    """
    return _factorize_chunks(
        repartition_chunks(split_ranges(ranges_df, start_col, end_col, CHUNK_SIZE))
    )


def distinct_factors(
    ranges_df: DataFrame, start_col: str = "first_n", end_col: str = "last_n"
) -> DataFrame:
    """Return each distinct ``factor`` of the integers in the ranges. Chunks are deduplicated before sieving."""
    chunks_df = split_ranges(
        ranges_df.select(start_col, end_col).distinct(), start_col, end_col, CHUNK_SIZE
    ).select("low", "high")
    return (
        _factorize_chunks(repartition_chunks(chunks_df).distinct())
        .select(F.explode("factors").alias("factor"))
        .distinct()
    )


@cache
def _sieving_primes() -> list[int]:
    """Return the 4,792 primes that can be the smallest factor of a composite 32-bit integer."""
    limit = _LARGEST_SIEVING_PRIME + 1
    composites = {
        multiple
        for base in range(2, math.isqrt(limit) + 1)
        for multiple in range(base**2, limit, base)
    }
    return [number for number in range(2, limit) if number not in composites]


def _sieve_prime_factors(chunks_df: DataFrame) -> DataFrame:
    """Emit ``(n, prime)`` for each power of a sieving prime that divides ``n``, plus ``(n, 1)`` to retain every ``n``."""
    # There are fewer than 1.26 x / ln x primes below x (Rosser and Schoenfeld, 1962); here x = sqrt(high).
    num_candidates = F.expr(
        "int(2 + 2.52 * sqrt(greatest(high, 4)) / ln(greatest(high, 4)))"
    )
    candidates = F.slice(
        constant([1, *_sieving_primes()], "array<bigint>"), 1, num_candidates
    )
    # Round up to guard against an inexact logarithm; powers above the chunk's upper bound are filtered out below.
    exponents = "sequence(1, if(prime = 1, 1, ceil(log(prime, high))))"
    return (
        chunks_df.withColumn("prime", F.explode(candidates))
        .filter("prime = 1 OR (high % prime <= high - low AND prime * prime <= high)")
        .withColumn("exponent", F.explode(F.expr(exponents)))
        .withColumn("power", F.expr("bigint(pow(prime, exponent))"))
        .withColumn(
            "lowest",
            F.expr("if(prime = 1, low, greatest(low + pmod(-low, power), power))"),
        )
        .filter("lowest <= high")
        .withColumn("n", F.explode(F.sequence("lowest", "high", "power")))
    )


def _factorize_chunks(chunks_df: DataFrame) -> DataFrame:
    by_integer = _sieve_prime_factors(chunks_df).groupBy(*chunks_df.columns, "n")
    sieved_df = by_integer.agg(
        F.expr("sort_array(collect_list(nullif(int(prime), 1))) AS small"),
        F.when(F.col("n") > 1, F.col("n") / F.product("prime"))
        .otherwise(1)
        .cast("int")
        .alias("rest"),
    )
    # After dividing out the small primes, the cofactor is either 1 or a prime larger than all of them.
    factors = "if(rest > 1 OR n < 2, concat(small, array(rest)), small) AS factors"
    return sieved_df.select(
        *chunks_df.drop("low", "high").columns, F.col("n").cast("int"), F.expr(factors)
    )
