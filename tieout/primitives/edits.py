"""Find strings at edit distance 1 without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_xor,
    col,
    concat,
    explode,
    lag,
    length,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from tieout.functions.text import fingerprint
from tieout.primitives.keyed import spread


def with_wildcard_variants(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Explode distinct rows into one row per variant of ``column`` with a single wildcard substituted or inserted.

    Two different strings are one insertion, deletion or substitution apart if and only if they share a variant:
    ``cat`` and ``cart`` share ``ca_t``. ``FINGERPRINT_COLUMNS`` hold a hash of the variant and the ``within``
    columns. ``hidden`` is the character the wildcard replaces, or empty for an insertion. ``starts_run`` is false
    when that character repeats the previous one, since ``1_00`` and ``10_0`` both match ``1000`` to ``100``.

    A variant's hash is the XOR of its character hashes, each including the offset from the start (before the
    wildcard) or from the end (after it). A cumulative XOR hashes all variants in one pass, for any string length.
    """
    text = col(column)
    row_key = dict(
        zip(("_text_high", "_text_low"), fingerprint(*map(col, df.columns)).values())
    )
    chars = concat(array_remove(split(text, ""), ""), array(lit("")))
    texts_df = spread(
        df.withColumns({**row_key, "_length": length(text)}), list(row_key)
    )
    chars_df = texts_df.select("*", posexplode(chars).alias("_place", "_character"))

    window = Window.partitionBy(*row_key).orderBy("_place")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = window.rowsBetween(Window.unboundedPreceding, 0)
    pos = col("_place")
    char = col("_character")

    def hash_variants(seed: int) -> tuple[Column, Column]:
        """Return one half of the hash for each of the substitution and insertion variants at this position."""
        prefix, suffix = (
            xxhash64(lit(seed), offset, char)
            for offset in (pos, pos - col("_length") - 1)
        )
        base_hash = (
            bit_xor(prefix.bitwiseXOR(suffix))
            .over(prefix_window)
            .bitwiseXOR(bit_xor(suffix).over(full_window))
        )
        return base_hash.bitwiseXOR(prefix), base_hash.bitwiseXOR(prefix).bitwiseXOR(
            suffix
        )

    substitution_hashes, insertion_hashes = zip(hash_variants(1), hash_variants(2))
    starts_run = ~char.eqNullSafe(lag(char).over(window))
    variants_df = chars_df.select(
        *df.columns,
        char,
        starts_run.alias("starts_run"),
        *(
            hash_part.alias(f"_hash_{i}")
            for i, hash_part in enumerate([*substitution_hashes, *insertion_hashes])
        ),
    ).withColumn("hidden", explode(array_distinct(array(lit(""), char))))
    is_substitution = col("hidden") != ""
    hash_parts = (
        when(is_substitution, col(f"_hash_{i}")).otherwise(col(f"_hash_{i + 2}"))
        for i in (0, 1)
    )
    variant_key = fingerprint(*map(col, within), *hash_parts)
    return variants_df.withColumns(
        {**variant_key, "starts_run": is_substitution & col("starts_run")}
    ).select(*dict.fromkeys([*df.columns, "hidden", *variant_key, "starts_run"]))
