"""Filter a wide table by id without shuffling it.

The requested ids are packed into a bitmap of 64 ids per word, which keeps a range of 250 million
ids small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Each bitmap row is two 64-bit integers, so this caps the broadcast at 64 MB of values.
MAX_BROADCAST_WORDS = 4_000_000


def id_extent(ids: Column) -> Column:
    """Aggregate ids into a struct of ``lowest``, ``highest`` and the maximum bitmap size, ``most_words``."""
    min_id, max_id = F.min(ids), F.max(ids)
    max_words = F.least(F.count(ids), _word_index(max_id) - _word_index(min_id) + 1)
    return F.struct(
        min_id.alias("lowest"), max_id.alias("highest"), max_words.alias("most_words")
    )


def filter_by_ids(
    df: DataFrame,
    ids_df: DataFrame,
    id_column: str,
    extent: Row,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Select ``columns`` from exactly those rows of ``df`` whose integer id occurs in ``ids_df``.

    ``extent`` is the ``id_extent`` of the requested ids; files outside that range are skipped. If the
    bitmap is guaranteed to be small, it is broadcast and the columns are computed for matching rows
    only. Otherwise they are computed at the scan, so only the projected columns are shuffled.
    """
    ids = F.col(id_column)
    in_range = df.filter(ids.between(extent.lowest, extent.highest))
    if extent.most_words > MAX_BROADCAST_WORDS:
        return in_range.select(*columns).join(
            ids_df.select(ids).hint("shuffle_hash"), id_column, "left_semi"
        )
    word_index = _word_index(ids).alias("id_word")
    bit_position = ids.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    bitmap = ids_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("id_bits"))
    candidates = in_range.select("*", word_index).join(F.broadcast(bitmap), "id_word")
    return (
        candidates.filter(F.getbit("id_bits", bit_position) == 1)
        .drop("id_word", "id_bits")
        .select(*columns)
    )


def _word_index(ids: Column) -> Column:
    return F.shiftright(ids, 6)
