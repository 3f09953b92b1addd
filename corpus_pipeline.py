"""Pipeline that turns raw documents into token ids for a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
previous stage's full output. All stages but the last preserve their input columns, including extras.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.byte_bpe import Vocabulary, encode_texts
from firmscope.llm.exact_dedup import drop_exact_duplicates
from firmscope.llm.frames import releasing_shuffles
from firmscope.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from firmscope.llm.jobs import RANK_FILE, standard_mix, train_toxicity_lexicon
from firmscope.llm.tables import read_corpus_table
from firmscope.llm.toxicity import drop_toxic
from firmscope.sources.scratch import save, scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``. Empty documents are kept."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Those with no words are kept.
    """
    return drop_near_duplicates(docs, JaccardJoinConfig(n_words=5, min_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times based on its source's weight. Null counts as its own source."""
    mixer, plan = standard_mix(docs)
    return mixer.apply(plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, token ``ids``, token count and round-trip decoding check."""
    encoded = encode_texts(docs, Vocabulary.read(spark, RANK_FILE), round_trip=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("bigint")
    return encoded.select(
        "doc_id",
        "source",
        "ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with releasing_shuffles(spark), scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), path)
    return docs
