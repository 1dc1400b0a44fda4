"""Column expressions for normalizing identifiers and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    expr,
    get,
    initcap,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

# Every character with the Unicode White_Space property, in code-point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and export tools use for missing values, in addition to the empty string.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_MISSING_TOKENS_SQL = f"array{('', *NULL_TOKENS)}"

FINGERPRINT_COLUMNS = ("_high", "_low")

_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def is_missing(text: Column) -> Column:
    """Return whether the value is null, empty or an exact match for a null token."""
    return isnull(null_if_missing(text))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and null tokens with null."""
    exceeds_token_length = octet_length(text) > max(map(len, NULL_TOKENS))
    return when(
        exceeds_token_length | ~array_contains(expr(_MISSING_TOKENS_SQL), text), text
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def title_case(text: Column) -> Column:
    """Capitalise each run of letters, as in ``O'Neil-Smith 3M``; ``initcap`` starts words only at spaces."""
    segments = regexp_extract_all(
        text, lit(f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"), 0
    )
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def normalize_name(name: Column) -> Column:
    """Normalize a name for output by collapsing whitespace and applying title case."""
    return title_case(collapse_whitespace(name))


def normalize_alphanumeric(text: Column) -> Column:
    """Remove everything except ASCII letters and digits, and convert to uppercase."""
    return upper(regexp_replace(text, "[^A-Za-z0-9]+", ""))


def words(text: Column) -> Column:
    """Extract the distinct lowercase words in any script. Null input returns an empty array."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)
    )


def nominal_code(account: Column) -> Column:
    """Extract the account segment before the first hyphen, which is shared across business units."""
    return substring_index(account, "-", 1)


def business_unit(account: Column) -> Column:
    """Extract the account segment after the first hyphen, or null if there is no hyphen."""
    return get(split(account, "-", 2), 1)


def fingerprint(*columns: Column) -> dict[str, Column]:
    """Return a null-safe 128-bit hash of the inputs as the two columns named in ``FINGERPRINT_COLUMNS``.

    Use it as a compact surrogate for a wide key. The collision probability for ten trillion keys is below 1 in 10**12.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*(column.isNull() for column in columns), *columns]
    return {
        name: xxhash64(lit(seed), *hash_inputs)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
