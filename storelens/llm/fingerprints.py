"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``SIZE`` smallest distinct hashes of a
text's shingles. Two sketches estimate how alike their texts are, and the
sketch of a union is the bottom of the merged sketches. Everything here is a
column expression, so sketching runs inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128     # hashes kept; the error of a likeness is about 1 / (2 * sqrt(SIZE))
SHINGLE = 5    # words

_RANGE = float(1 << 64)


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text's word shingles.

    A text with fewer words than a shingle has one shingle of all its words.
    Null, empty and blank texts have an empty sketch. Long texts are read whole.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def hashes(a: Column) -> Column:
        return F.when(F.size(a) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(a) - (shingle - 1), F.lit(1))),
                        lambda i: F.xxhash64(*[F.get(a, i + (j - 1)) for j in range(shingle)])))

    # a one-element array binds the words to a name, so they are split once
    return F.slice(F.array_sort(F.array_distinct(
        F.flatten(F.transform(F.array(words), hashes)))), 1, size)


def merge_sketches(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of the union of both shingle sets."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_groups(df: DataFrame, keys: list[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One merged sketch per group of rows, for example per source or per day.

    Each task keeps only the smallest hashes of a group before the shuffle,
    so a group of any size reaches its final task as few rows. Groups whose
    sketches are all empty or null are left out.
    """
    hashes = df.select(*keys, F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    return (hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
            .groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias(column)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    largest = (F.element_at(a, -1).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike."""
    union = merge_sketches(a, b, size)
    return F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 for an empty a."""
    alike = resemblance(a, b, size)
    common = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def encode(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
