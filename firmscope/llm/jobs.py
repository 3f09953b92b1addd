"""Jobs that run the corpus operators on a data directory's tables, returning one row per input row.

Large outputs, such as texts or token ids, are reported as digests so that runs can be compared and
audited cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.byte_bpe import Vocabulary, encode_texts
from firmscope.llm.embedding_dedup import (
    SortedNeighbourhoodConfig,
    find_near_duplicate_vectors,
)
from firmscope.llm.exact_dedup import find_exact_duplicates
from firmscope.llm.frames import text_or_empty
from firmscope.llm.jaccard_join import JaccardJoinConfig, find_similar_documents
from firmscope.llm.mixing import Mixer, MixPlan, round_robin_weights
from firmscope.llm.pii import fit_span_classifier
from firmscope.llm.pii_labelers import PII_KINDS, find_candidate_spans
from firmscope.llm.sharding import assign_shards, record_size
from firmscope.llm.suffix_dedup import remove_repeated_passages
from firmscope.llm.tables import read_corpus_table
from firmscope.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from firmscope.llm.url_filter import BLOCKLIST_RULES, classify_urls, site_rule
from firmscope.sources.scratch import materialize
from firmscope.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 40
SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(_read_documents(spark, data_dir), labels)


def standard_mix(docs: DataFrame) -> tuple[Mixer, MixPlan]:
    """Plan a corpus-sized mix weighted by ``SOURCE_WEIGHTS``, with at most three epochs per source."""
    mixer = Mixer(docs)
    return mixer, mixer.plan(
        round_robin_weights(mixer.sources, SOURCE_WEIGHTS), budgets=[1.0], max_epochs=3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    candidates = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", find_candidate_spans(text_or_empty("text")).alias("all")
        )
    )
    detected = candidates.select(
        "doc_id",
        fit_span_classifier(candidates, F.col("all"))
        .spans(F.col("all"))
        .alias("spans"),
    )
    return detected.select(
        "doc_id",
        *[count_spans(kind.name) for kind in PII_KINDS if kind.certain],
        F.sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated passages of at least 200 bytes."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 90% over three-word shingles."""
    components = find_similar_documents(
        _read_documents(spark, data_dir), JaccardJoinConfig(n_words=3, min_percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, including repeats."""
    mixer, plan = standard_mix(_read_documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixer.report(plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page by a ``rule`` from ``SITE_RULES``, falling back to a ``blocklist_glob``."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + BLOCKLIST_RULES
    )
    matched_rule = F.col("rule")
    is_site_rule = matched_rule.isin([rule.name for rule in SITE_RULES])
    rule = F.when(is_site_rule, matched_rule).alias("rule")
    glob = F.when(~is_site_rule, matched_rule).alias("blocklist_glob")
    return classified.select("page_id", "host", "path", rule, "verdict", glob)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its duplicate group and whether it is kept."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        SortedNeighbourhoodConfig(min_cosine=0.95),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``N_SHARDS`` shards of roughly equal byte size, colocating identical texts.

    Balancing by size gives no guarantee about assignments when a shard is added, so ``grown_shard`` is null.
    """
    text = text_or_empty("text")
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    assignments = assign_shards(
        materialize(doc_stats), N_SHARDS, F.col("size"), F.col("group"), F.col("doc_id")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(spark, RANK_FILE, tokenizer_dir)
    return encode_texts(
        _read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
