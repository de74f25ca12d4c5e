"""Bottom-k sketches: the k smallest hashes of a text's shingles stand for all of them.

Sketches of parts merge into the sketch of the whole, and two sketches tell how
alike their texts are, how much of one lies in the other, and how many different
shingles each has.  All but the hashing are column expressions.

With ``k`` hashes, the standard error of a resemblance r is about sqrt(r (1 - r) / k),
and that of a number of different shingles about 1 / sqrt(k - 2) of it: with 256, 0.03
for a resemblance of one half, and 6 %.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.llm.text_arrays import byte_sums, chunks, every, stretch, utf8

K = 256
SHINGLE_BYTES = 8
#: Texts are hashed by as many bytes at a time as leave the arrays over them in the processor's cache.
PART_BYTES = 64 << 10


def bottom_k(text: Column, k: int = K, shingle: int = SHINGLE_BYTES) -> Column:
    """The ``k`` smallest different 64-bit hashes, as signed numbers, of the text's stretches of ``shingle`` UTF-8 bytes, ascending.

    A shorter text is one shingle as a whole.  Null and empty texts have none.
    """

    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        data, bounds = utf8(texts)
        found = [_least(hashes, k) for hashes in _shingles(data, bounds, shingle)]
        offsets = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return sketch(text)


def _shingles(data: np.ndarray, bounds: np.ndarray, shingle: int):
    for a, b in chunks(bounds, PART_BYTES):
        own = (bounds[a : b + 1] - bounds[a]).tolist()
        sums = byte_sums(data[bounds[a] : bounds[b]])
        hashes = every(sums, shingle).view(np.int64)
        for s, e in zip(own, own[1:], strict=False):
            if e - s >= shingle:
                yield hashes[s : e - shingle + 1]
            else:
                yield stretch(sums, np.array([s]), np.array([e])).view(np.int64)[: e - s]


def _least(hashes: np.ndarray, k: int) -> np.ndarray:
    enough = 2 * k
    while enough < len(hashes):
        least = _distinct(np.partition(hashes, enough)[:enough])
        if len(least) > k:  # the largest may have equals that were left out, but none smaller was
            return least[:k]
        enough *= 4
    return _distinct(hashes)[:k]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which hashes integers first and takes several times as long."""
    ordered = np.sort(hashes)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new]


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merged_by(rows: DataFrame, group: str, sketch: str, k: int = K) -> DataFrame:
    """One row for each value of ``group``: the sketch of all its rows' shingles together.

    Every task first cuts its own rows of a group down to ``k`` hashes, so a group may
    hold any share of the table.  Null is a group like any other, and one whose
    sketches are all null or empty has an empty sketch.
    """
    hashes = rows.select(group, F.explode_outer(sketch).alias("__hash")).distinct()
    least = Window.partitionBy(group).orderBy(F.asc_nulls_last("__hash"))
    kept = hashes.withColumn("__place", F.row_number().over(least)).where(F.col("__place") <= k)
    return kept.groupBy(group).agg(F.sort_array(F.collect_list("__hash")).alias(sketch))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the two texts' shingles that both have; 1 if neither has any."""
    both = merged(a, b, k)
    n = F.size(both)
    # Added to both sides, not a case of its own: Spark works out what is repeated only once where no condition guards it.
    none = (n == 0).cast("int")
    return (F.size(F.array_intersect(both, F.array_intersect(a, b))) + none) / (n + none)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    largest = (F.array_max(a).cast("decimal(20,0)") + F.lit(Decimal(2**63 + 1))).cast("double")
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * F.lit(2.0**64) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    none = (F.size(a) == 0).cast("int")
    return F.least(F.lit(1.0), (shared + none) / (distinct_shingles(a, k) + none))
