"""Fuzzy match each text to the most frequent text within two edits, without comparing all pairs.

Texts are matched within a block (``scope``) on their remainder (``rest``), initially the whole text.
Short remainders are matched by wildcard patterns. Long ones use three quarters of their segments as
a blocking key. Blocks with few candidates are compared pairwise; larger blocks repeat the process
on the remaining quarter. This keeps the work linear no matter how many texts share a prefix.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.operators.groups import repartition_by_keys
from firmscope.sources.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2

# Maximum remainder length for wildcard matching; the pattern count is quadratic in the length.
PATTERN_LENGTH = 12
# A text is compared with at most this many candidates per blocking key.
FEW_CANDIDATES = 8
_NUM_SEGMENTS = 8
# Whitespace that cannot occur in normalized text: the wildcard, and one separator per round to delimit
# the two parts of a remainder. Every round quarters the remainders, so these suffice for any text.
_WILDCARD = "\n"
_SEPARATORS = "\t\v\f\r\x1c\x1d\x1e\x1f" + "".join(map(chr, range(0x2000, 0x200B)))


def canonicalize_spellings(
    counts: DataFrame, pattern_length: int = PATTERN_LENGTH
) -> DataFrame:
    """Add ``unified`` and ``distance`` to distinct whitespace-normalized ``text`` values and their ``n_rows``.

    ``unified`` is the most frequent text within two edits, including the text itself. Ties are broken
    by edit distance, then lexicographically. No candidate is missed. ``counts`` is read several
    times, so it should be materialized.
    """
    matches = generate_candidates(counts, pattern_length).filter(
        F.col("offer.distance") >= 0
    )
    best_matches = matches.groupBy("text").agg(F.min("offer").alias("offer"))
    return counts.join(best_matches, "text").select(
        "text", "n_rows", "offer.unified", "offer.distance"
    )


def generate_candidates(
    counts: DataFrame, pattern_length: int = PATTERN_LENGTH
) -> DataFrame:
    """Pair each ``text`` with its candidates (``offer``). Those beyond ``MAX_EDITS`` have distance -1."""
    self_matches = counts.select(
        "text", _candidate_struct(F.col("n_rows"), F.lit(0), F.col("text"))
    )
    return reduce(
        DataFrame.union, _iter_candidate_rounds(counts, pattern_length), self_matches
    )


def _iter_candidate_rounds(
    counts: DataFrame, pattern_length: int
) -> Iterator[DataFrame]:
    length = F.length("rest")
    texts = counts.select(
        "text",
        "n_rows",
        F.lit(0).cast("bigint").alias("scope"),
        F.col("text").alias("rest"),
    )
    # Every text is its own closest match, so one that occurs only once is never the best for another.
    candidates = texts.filter(F.col("n_rows") > 1)
    for separator in _SEPARATORS:
        yield _match_by_pattern(
            texts.filter(length <= pattern_length),
            candidates.filter(length <= pattern_length + MAX_EDITS),
        )
        texts = _block_by_segments(
            texts.filter(length > pattern_length), [-1, 0, 1], separator
        )
        candidates = _block_by_segments(
            candidates.filter(length > pattern_length - MAX_EDITS), [0], separator
        )
        large_blocks, metrics = materialize_with_metrics(
            candidates.groupBy("scope").count().filter(F.col("count") > FEW_CANDIDATES),
            n_scopes=F.count("*"),
        )
        if not metrics["n_scopes"]:
            yield _match_by_edit_distance(texts, candidates)
            return
        yield _match_by_edit_distance(
            texts, candidates.join(large_blocks, "scope", "left_anti")
        )
        texts, candidates = (
            materialize(df.join(large_blocks, "scope", "left_semi"))
            for df in (texts, candidates)
        )


def _candidate_struct(
    n_rows: Column, distance: Column, candidate_text: Column
) -> Column:
    """Build the ``offer`` struct, with fields ordered so that the minimum is the best candidate."""
    fields = (
        (-n_rows).alias("rarity"),
        distance.alias("distance"),
        candidate_text.alias("unified"),
    )
    return F.struct(*fields).alias("offer")


def _match_by_pattern(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best candidate for each wildcard pattern of each text.

    Two remainders are within k edits if and only if they share a pattern with k wildcards. Keeping
    only the best candidate per pattern is therefore enough, and avoids pairwise comparison.
    """
    candidate = _candidate_struct(F.col("n_rows"), F.col("wildcards"), F.col("text"))
    keys = ["scope", "rest", "wildcards"]
    best_per_pattern = (
        _generate_patterns(candidates)
        .groupBy(*keys)
        .agg(F.min(candidate).alias("offer"))
    )
    return (
        _generate_patterns(texts)
        .join(best_per_pattern.hint("merge"), keys)
        .select("text", "offer")
    )


def _generate_patterns(texts: DataFrame) -> DataFrame:
    """Generate every pattern formed by inserting or substituting one or two wildcards in ``rest``."""

    def add_wildcard(df: DataFrame) -> DataFrame:
        remainder = F.col("rest")
        position = F.col("at")
        n_replaced = F.col("covers")
        exploded = (
            df.withColumn("at", F.explode(F.sequence("start", F.length(remainder))))
            .withColumn("covers", F.explode(F.lit([0, 1])))
            .filter(position + n_replaced <= F.length(remainder))
        )
        pattern = F.overlay(remainder, F.lit(_WILDCARD), position + 1, n_replaced)
        return exploded.withColumns(
            {
                "rest": pattern,
                "wildcards": F.col("wildcards") + 1,
                "start": position + 1,
            }
        )

    one_wildcard = add_wildcard(
        repartition_by_keys(texts, "text").withColumns(
            {"wildcards": F.lit(0), "start": F.lit(0)}
        )
    )
    return one_wildcard.unionByName(add_wildcard(one_wildcard))


def _match_by_edit_distance(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_texts = candidates.select("scope", "n_rows", F.col("text").alias("known"))
    pairs = texts.select("scope", "text").join(candidate_texts.hint("merge"), "scope")
    return pairs.select(
        "text",
        _candidate_struct(
            F.col("n_rows"), F.levenshtein("text", "known", MAX_EDITS), F.col("known")
        ),
    )


def _block_by_segments(
    texts: DataFrame, length_deltas: list[int], separator: str
) -> DataFrame:
    """Emit a row per segment pair and length deltas, with the pair as ``rest`` and the others hashed into ``scope``.

    Two edits leave six of a candidate's eight segments intact and shift them by at most one position
    per edit. Non-adjacent segments are joined by three separators, which two edits cannot bridge.
    """
    layouts = [
        f"named_struct('one', {i}, 'two', {j}, 'grown_one', {delta_i}, 'grown_both', {delta_i + delta_j})"
        for (i, j), delta_i, delta_j in product(
            combinations(range(_NUM_SEGMENTS), 2), length_deltas, length_deltas
        )
        if j > i + 1 or delta_i - delta_j in (0, 1)
    ]
    i, j, first_delta, total_delta = map(
        F.col, ("one", "two", "grown_one", "grown_both")
    )
    base_length = F.length("rest") - total_delta

    def get_offset(segment_index: Column, shift: Column | int) -> Column:
        return (
            F.floor(segment_index * (base_length / _NUM_SEGMENTS)).cast("int") + shift
        )

    offsets = [
        F.lit(0),
        get_offset(i, 0),
        get_offset(i + 1, first_delta),
        get_offset(j, first_delta),
        get_offset(j + 1, total_delta),
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substr("rest", start + 1, end - start)
        for start, end in zip(offsets, [*offsets[1:], F.length("rest")])
    )
    exploded = repartition_by_keys(texts, "text").select(
        "*", F.inline(F.expr(f"array({', '.join(layouts)})"))
    )
    return exploded.select(
        "text",
        "n_rows",
        F.xxhash64("scope", base_length, i, j, prefix, middle, suffix).alias("scope"),
        F.concat(
            first_segment,
            F.when(j > i + 1, separator * (MAX_EDITS + 1)).otherwise(""),
            second_segment,
        ).alias("rest"),
    )
