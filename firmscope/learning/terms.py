"""Term features for the site models. Each public function returns an array-of-strings column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words() -> Column:
    """Tokenize ``site_text`` into lowercase words of Unicode letters."""
    return F.regexp_extract_all(F.lower("site_text"), F.lit(r"\p{L}+"), 0)


def domain_ngrams() -> Column:
    """Return the character 4-grams of ``domain``, which capture substrings such as ``mail``."""
    ngrams = F.regexp_extract_all(F.lower("domain"), F.lit("(?=(.{4}))"), 1)
    return F.transform(ngrams, lambda ngram: F.concat(F.lit("name:"), ngram))


def number_bigrams() -> Column:
    """Return bigrams pairing each number's order of magnitude with the previous word and with the next word."""

    def extract_bigrams(pattern: str) -> Column:
        return F.transform(
            F.regexp_extract_all("site_text", F.lit(pattern), 0),
            _replace_number_with_magnitude,
        )

    return F.concat(
        extract_bigrams(r" \p{L}++ [0-9]++"),
        extract_bigrams(r"(?<![0-9])[0-9]++ \p{L}++"),
    )


def length_bucket_terms() -> Column:
    """Return one term per log-scale bucket up to the length of ``site_text``, with four buckets per doubling."""
    buckets = F.sequence(F.lit(0), F.floor(4 * F.log2(F.length("site_text") + 1)))
    return F.transform(buckets, lambda bucket: F.concat(F.lit("length:"), bucket))


def _replace_number_with_magnitude(phrase: Column) -> Column:
    number = F.regexp_extract(phrase, "[0-9]+", 0)
    magnitude = F.floor(F.log2(number.cast("double") + 1))
    return F.replace(F.lower(phrase), number, F.concat(F.lit("#"), magnitude))
