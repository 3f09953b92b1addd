"""A distributed Bloom filter, stored as a table so that it need not fit on one machine.

All bits for a value fall in one 64-bit word, so building takes one aggregation and probing one join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These settings give a false positive rate of about 0.2%.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 7


def build_filter(df: DataFrame, col_name: str) -> DataFrame:
    """Build a Bloom filter on ``col_name``, sized by its approximate distinct count."""
    n_distinct = df.agg(F.approx_count_distinct(col_name)).first()[0]
    n_words = n_distinct // VALUES_PER_WORD + 16
    words = df.groupBy(_word_index(col_name, n_words)).agg(
        F.bit_or(_mask(col_name)).alias("bits")
    )
    return words.withColumn("n_words", F.lit(n_words).cast("bigint"))


def probe_filter(
    df: DataFrame, col_name: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col``, which is false only for values not in the filter."""
    first_word = bloom_filter.first()
    indexed = df.select(
        "*", _word_index(col_name, first_word.n_words if first_word else 1)
    )
    missing_bits = _mask(col_name).bitwiseAND(
        F.bitwise_not(F.coalesce("bits", F.lit(0)))
    )
    return indexed.join(bloom_filter, "word_no", "left").select(
        *df.columns, (missing_bits == 0).alias(output_col)
    )


def _word_index(col_name: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(col_name), F.lit(n_words)).alias("word_no")


def _mask(col_name: str) -> Column:
    one = F.lit(1).cast("bigint")
    hashed = F.xxhash64(F.lit("bits"), col_name)
    mask = F.lit(0).cast("bigint")
    for index in range(BITS_PER_VALUE):
        bit_position = F.shiftright(hashed, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return mask
