"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

Normalization reverses common obfuscations, so ``1d10t`` and ``idiot`` with Cyrillic vowels both match
``idiot``. Match weights, excluding matches inside an exception phrase, are summed and divided by the
square root of the text's word count. This keeps a single word from flagging a long text, without
letting the text's length mask an abusive passage.

A lexicon can be written by hand or learned from labelled documents with ``learn_lexicon``.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.arrays import slices_by_bytes
from firmscope.llm.frames import (
    limit_arrow_batches,
    releasing_shuffles,
    text_or_empty,
    with_fields,
)
from firmscope.sources.scratch import materialize_with_metrics

# Maps each Latin letter to the Cyrillic and Greek letters, digits and symbols that resemble it.
# The digit 1 can represent either i or l, so both letters normalize to i.
HOMOGLYPHS = {
    "a": "аαɑ4@",
    "b": "вβь8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3€",
    "g": "ɡ9",
    "h": "нһ",
    "i": "lіιıӏ1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοσ0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}
_HOMOGLYPH_TO_LATIN = {
    char: letter for letter, chars in HOMOGLYPHS.items() for char in chars
}
# Digits with no adjacent letter are treated as a number rather than an obfuscated word.
_NUMBER = re.compile(r"[0-9](?<![\w@$][0-9])[0-9]*+(?![\w@$])")
_STEM_LENGTHS = range(3, 9)
# Minimum likelihood ratio (association with toxicity versus chance) required to learn a term.
_MIN_LIKELIHOOD_RATIO = 5_000
# To learn a stem, at least this fraction of its toxic count must fall outside its dominant continuation.
_MIN_BRANCHING = 0.2
_WORD_COUNT_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exceptions and the decision threshold for toxicity scoring.

    Attributes:
        weights: Positive weights by word or phrase. A stem such as ``idiot*`` matches every word with
            that prefix. If several entries match starting at the same word, the highest weight is used.
        exceptions: Words, stems or phrases within which matches are ignored.
        threshold: The match density at which the score is 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = ()
    threshold: float = 0.1


# Common English insults, and harmless phrases that contain them.
INSULTS = Lexicon(
    weights={
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "moron": 1.0,
        "morons": 1.0,
        "scumbag*": 1.0,
        "stupid": 0.7,
    },
    exceptions=(
        "idiot proof",
        "idiot savant",
        "keep it simple stupid",
        "no stupid questions",
    ),
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(code)).lower()
        self[code] = "".join(map(self._fold, normalized))
        return self[code]

    @staticmethod
    def _fold(char: str) -> str:
        if unicodedata.category(char) in ("Cf", "Mn", "Mc", "Me"):
            return ""
        return _HOMOGLYPH_TO_LATIN.get(char) or (char if char.isalnum() else " ")

    def words(self, text: str) -> list[str]:
        """Tokenize text into lowercase, deobfuscated words. Every number becomes the token ``2``."""
        return (
            _NUMBER.sub("2", unicodedata.normalize("NFC", text)).translate(self).split()
        )


class _Matcher:
    """Matches a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self.folding = _NormalizationTable()
        self.automaton = ahocorasick.Automaton()
        sorted_entries = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_entries,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if phrase := " ".join(self.folding.words(term)):
                pattern = f" {phrase}" if term.endswith("*") else f" {phrase} "
                self.automaton.add_word(pattern, (len(pattern), weight))
        self.automaton.make_automaton()

    def measure(self, text: str) -> tuple[int, float]:
        """Return the match count and weighted match density, ignoring matches inside exceptions."""
        words = self.folding.words(text)
        if not words or not len(self.automaton):
            return 0, 0.0
        matches = [
            (end - length, -end, weight or 0.0)
            for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} ")
        ]
        weights, exception_end = {}, -1
        for start, negated_end, weight in sorted(matches):
            if not weight:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                weights[start] = max(weight, weights.get(start, 0.0))
        return len(weights), sum(weights.values()) / math.sqrt(len(words))


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add ``n_matches``, ``density`` and a ``score`` from 0 to 1, where 0.5 or higher is toxic.

    Texts are scanned in full, in linear time. Null, empty and wordless texts score 0, duplicate
    rows get the same score, and empty input produces empty output.
    """

    @F.arrow_udf("n_matches bigint, density double")
    def match_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(lexicon)
        result_type = pa.struct([("n_matches", pa.int64()), ("density", pa.float64())])
        for texts in batches:
            yield pa.array(
                [matcher.measure(text.as_py()) for text in texts], result_type
            )

    limit_arrow_batches(docs.sparkSession)
    match_stats = with_fields(docs, match_lexicon(_valid_utf8_text(text_column)))
    return match_stats.withColumn(
        "score", 1 - lexicon.threshold / (F.col("density") + lexicon.threshold)
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below 0.5, preserving the input schema."""
    wrapped = docs.select(F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped, lexicon, f"row.{text_column}")
        .filter(F.col("score") < 0.5)
        .select("row.*")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = INSULTS,
    max_labelled_rows: int = 50_000,
    min_precision: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Extend the seed lexicon ``start`` with words and stems that predict toxicity, and fit its threshold.

    Args:
        labels: The id column and ``toxic`` (0 or 1). Rows with a null in either are ignored, and
            conflicting labels resolve to toxic. Duplicate ids in ``docs`` are counted once. If
            either class is missing, ``start`` is returned unchanged.
        max_labelled_rows: Maximum number of labels randomly sampled for training. Bounds the amount
            of data that is broadcast and collected.
        min_precision: Minimum fraction of the documents containing a term that must be toxic.
    """
    doc_id, toxic = F.col(id_column), F.col("toxic")
    valid_labels = labels.filter(doc_id.isNotNull() & toxic.isNotNull())
    deduped_labels = valid_labels.groupBy(doc_id).agg(F.max(toxic == 1).alias("toxic"))
    sample = deduped_labels.orderBy(F.xxhash64(doc_id)).limit(max_labelled_rows)
    texts = docs.select(doc_id, _valid_utf8_text(text_column).alias("text"))
    limit_arrow_batches(docs.sparkSession)
    with releasing_shuffles(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            texts.join(F.broadcast(sample), id_column)
            .groupBy(doc_id, toxic)
            .agg(F.max("text").alias("text")),
            n_toxic=F.count_if(toxic),
            n_all=F.count("*"),
        )
        if metrics["n_toxic"] in (0, metrics["n_all"]):
            return start
        learned_weights = _select_discriminative_terms(
            examples, metrics["n_toxic"] / metrics["n_all"], min_precision
        )
        lexicon = replace(start, weights=learned_weights | dict(start.weights))
        scored = score_toxicity(examples, lexicon).select("density", "toxic").toArrow()
    threshold = _best_threshold(
        scored["density"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(lexicon, threshold=threshold or start.threshold)


def _valid_utf8_text(text_column: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_column))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's total and toxic document counts, processing a few megabytes at a time."""
    normalizer = _NormalizationTable()
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], _WORD_COUNT_CHUNK_BYTES):
            doc_counts, toxic_counts = Counter(), Counter()
            for example in batch[chunk].to_pylist():
                words = set(normalizer.words(example["text"]))
                doc_counts.update(words)
                toxic_counts.update(words if example["toxic"] else ())
            if doc_counts:
                n_toxic = [toxic_counts[word] for word in doc_counts]
                yield pa.record_batch(
                    {
                        "word": list(doc_counts),
                        "n_all": list(doc_counts.values()),
                        "n_toxic": n_toxic,
                    }
                )


def _select_discriminative_terms(
    examples: DataFrame, base_rate: float, min_precision: float
) -> dict[str, float]:
    """Return the terms significantly associated with toxic documents, weighted by smoothed precision.

    A stem's counts are summed over all words with that prefix. It is selected only if it has several
    continuations and the less common ones are also toxic: ``disgusting`` and ``disgusted`` support
    ``disgust*`` but not ``dis*``, even if no example contains ``distance``.
    """
    word = F.col("word")
    n_all = F.col("n_all")
    n_toxic = F.col("n_toxic")
    sums = F.sum(n_all).alias("n_all"), F.sum(n_toxic).alias("n_toxic")
    words = (
        examples.mapInArrow(_count_words, "word string, n_all bigint, n_toxic bigint")
        .groupBy(word)
        .agg(*sums)
    )
    branches = (
        words.select(n_all, n_toxic, F.inline(_word_and_stems(word)))
        .groupBy("term", "next_letter")
        .agg(*sums)
    )
    terms = branches.groupBy("term").agg(
        F.max(F.struct(n_toxic, n_all)).alias("main"), *sums
    )
    n_other_toxic = n_toxic - F.col("main.n_toxic")
    n_other_all = n_all - F.col("main.n_all")
    has_toxic_branches = n_other_toxic >= F.greatest(
        _MIN_BRANCHING * n_toxic, min_precision * n_other_all
    )
    terms = terms.filter(~F.col("term").endswith("*") | has_toxic_branches)
    precision = n_toxic / n_all
    # Log-likelihood ratio of the term's toxic rate against the overall base rate.
    log_likelihood_ratio = n_toxic * F.log(precision / base_rate) + F.coalesce(
        (n_all - n_toxic) * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    significant_terms = terms.filter(
        (precision >= max(min_precision, base_rate))
        & (log_likelihood_ratio >= math.log(_MIN_LIKELIHOOD_RATIO))
    )
    return dict(significant_terms.select("term", n_toxic / (n_all + 4)).collect())


def _word_and_stems(word: Column) -> Column:
    """Return the word and its stems as structs of ``term`` and the ``next_letter`` of the word, if any."""

    def make_entry(term: Column, next_letter: Column) -> Column:
        return F.struct(term.alias("term"), next_letter.alias("next_letter"))

    stems = [
        F.when(
            F.length(word) >= n,
            make_entry(
                F.concat(F.substring(word, 1, n), F.lit("*")),
                F.substring(word, n + 1, 1),
            ),
        )
        for n in _STEM_LENGTHS
    ]
    return F.array_compact(F.array(make_entry(word, F.lit("")), *stems))


def _best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint between adjacent densities that minimizes misclassifications, or None if none differ."""
    unique_densities, inverse = np.unique(densities, return_inverse=True)
    if len(unique_densities) < 2:
        return None
    error_deltas = np.cumsum(np.bincount(inverse, np.where(is_toxic, 1, -1)))[:-1]
    best_split = int(np.argmin(error_deltas))
    return float(unique_densities[best_split] + unique_densities[best_split + 1]) / 2
