"""Document fingerprints that add up, from built-in DataFrame functions only.

A text is cut into paragraphs, and long paragraphs after every few words. Each
piece hashes to a wide vector of bits; a fingerprint is the sum of these vectors,
each lane modulo 2^30. Sums don't depend on order, so texts of the same pieces
have the same fingerprint, and a paragraph can be added or taken away without
reading the rest. Read as sums of plus and minus ones, two fingerprints' lanes
also tell how much the texts share: their cosine estimates that of the pieces'
counts.

A fingerprint is an array of longs: two lanes in each, 31 bits apart so that a
free bit takes the carry, and at the end the number of pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_WORDS = 5
SEEDS = (1, 2)
_SHIFTS = 31
_FIRST_BITS = 1 | 1 << 31
_LANES = _FIRST_BITS * (2**30 - 1)
_PIECE = rf"(?:[^\s]++[^\S\n]*+){{1,{PIECE_WORDS}}}+\n*+|\s++"


def fingerprints(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """The columns of ``key`` and ``fingerprint``, one row for each distinct key.

    Null texts count as empty, which have no pieces: all their lanes are 0. Rows
    that share a key, null keys too, count as parts of one text. Other columns are
    left out. Pieces are summed where they are cut, so only sums are shuffled.
    """
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate(key)]
    pieces = texts.select(
        *keys, F.explode_outer(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))).alias("piece")
    )
    hashes = [
        F.when(F.col("piece").isNotNull(), F.xxhash64("piece", F.lit(seed))).alias(f"hash{seed}")
        for seed in SEEDS
    ]
    sums = {
        f"sum{seed}_{i}": F.sum(F.shiftrightunsigned(f"hash{seed}", i).bitwiseAND(F.lit(_FIRST_BITS)))
        for seed in SEEDS
        for i in range(_SHIFTS)
    } | {"pieces": F.count("piece")}
    groups = pieces.select("*", *hashes).groupBy(*[f"key{i}" for i in range(len(key))])
    lanes = [F.coalesce(F.col(name), F.lit(0)).bitwiseAND(F.lit(_LANES)) for name in sums]
    return groups.agg(*[total.alias(name) for name, total in sums.items()]).select(
        *[F.col(f"key{i}").alias(c) for i, c in enumerate(key)], F.array(*lanes).alias("fingerprint")
    )


def added(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of both texts' pieces together."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(_LANES)))


def removed(whole: Column | str, part: Column | str) -> Column:
    """The fingerprint of a text after the pieces of ``part`` are taken out."""
    guards = F.lit(_FIRST_BITS << 30)
    return F.zip_with(
        whole, part, lambda a, b: (a.bitwiseOR(guards) - b).bitwiseAND(F.lit(_LANES))
    )


def to_text(print_: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def signed_lanes(print_: Column | str) -> Column:
    """The lanes as sums of plus and minus ones, for :func:`likeness`."""
    count = F.element_at(print_, -1)
    lanes = F.transform(
        F.slice(print_, 1, _SHIFTS * len(SEEDS)),
        lambda v: F.array(*[
            (F.shiftright(v, at).bitwiseAND(F.lit(2**30 - 1)) * 2 - count).cast("double")
            for at in (0, 31)
        ]),
    )
    return F.flatten(lanes)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How much two texts share, from 0 to 1, by their :func:`signed_lanes`.

    Equal fingerprints give 1; a text without pieces is like no other text.
    """
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    size = F.sqrt(dot(one, one) * dot(other, other))
    return F.when(one == other, 1.0).when(size == 0, 0.0).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(one, other) / size))
    )
