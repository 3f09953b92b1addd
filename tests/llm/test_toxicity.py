"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math
import os
import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from firmscope.llm import jobs
from firmscope.llm.tables import read_corpus_table
from firmscope.llm.toxicity import (
    INSULTS,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    random_words,
    make_text_df,
)
from tests.support import records, make_df, collect_tuples

LEXICON = Lexicon(
    {"idiot*": 1.0, "idiotic": 0.5, "loser": 2.0, "ass": 1.0, "shut up": 0.25},
    exceptions=["idiot proof", "biggest loser show*"],
    threshold=0.2,
)


def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    expected = {
        "you IDIOT!": 1,
        "1d10t": 1,
        "іdіоt": 1,
        "ｉｄｉｏｔ and 𝐢𝐝𝐢𝐨𝐭": 2,
        "id\u200biot": 1,
        "1o$er, l0s3r;loser": 3,
        "idiots": 1,
        "idiotic": 1,
        "a55": 1,
        "room 455": 0,
        "closer to the class, assets": 0,
        "shut,\n  up": 1,
        "an idiot-proof plan": 0,
        "idiot proof, idiot": 1,
        "the Biggest Loser shows a loser": 1,
        "?!": 0,
        "": 0,
        None: 0,
    }
    actual = collect_tuples(
        score_toxicity(documents(spark, expected), LEXICON), "doc_id", "n_matches"
    )
    assert dict(zip(expected, (n_matches for _, n_matches in actual))) == expected


def test_scores_match_weighted_word_count_reference(spark):
    rng = random.Random(1)
    weights = {"loser": 2.0, "idiot": 1.0, "idiotic": 1.0, "fine": 0.0, "closer": 0.0}
    texts = [
        rng.choices(list(weights), [1, 1, 1, 30, 30], k=rng.randint(1, 300))
        for _ in range(200)
    ]
    texts.append(["fine"] * 400_000 + ["loser"])
    densities = [
        sum(map(weights.get, words)) / math.sqrt(len(words)) for words in texts
    ]
    actual = collect_tuples(
        score_toxicity(documents(spark, map(" ".join, texts)), LEXICON),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(
        [density / (density + 0.2) for density in densities]
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = add_conflicting_columns(
        make_text_df(spark, [(1, "loser"), (2, "fine"), (2, "fine"), (None, None)])
    )
    clean_df = drop_toxic(docs, LEXICON)
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id", "score") == [
        (None, "own"),
        (2, "own"),
        (2, "own"),
    ]
    assert (
        collect_tuples(score_toxicity(docs, Lexicon()), "score", "size")
        == [(0.0, "own")] * 4
    )
    assert collect_tuples(score_toxicity(documents(spark, []), LEXICON)) == []


def test_learns_lexicon_from_noisy_labels(spark):
    rng = random.Random(2)
    vocabulary = random_words(rng, 150)
    texts = [
        " ".join(rng.choices(vocabulary, k=60) + ["zorvex"] * 2 * (n % 8 == 0))
        for n in range(240)
    ]
    docs = add_conflicting_columns(documents(spark, [*texts, None]))
    labels = [(n, int(n % 8 == 0)) for n in range(240)] + [
        (0, 0),
        (None, 1),
        (5, None),
        (240, 0),
        (999, 1),
    ]
    labels = make_df(spark, labels, "doc_id bigint, toxic int")
    lexicon = learn_lexicon(docs, labels)
    assert {term for term in lexicon.weights if term not in INSULTS.weights} == {
        "zorvex"
    }
    assert collect_tuples(drop_toxic(docs, lexicon), "doc_id") == [
        (n,) for n in range(241) if n % 8 or n == 240
    ]
    assert learn_lexicon(docs, labels.filter(F.col("toxic") == 0)) == INSULTS
    assert learn_lexicon(documents(spark, []), labels.limit(0)) == INSULTS


def test_learns_only_longest_common_prefix_of_toxic_variants_as_stem(spark):
    rng = random.Random(3)
    vocabulary = random_words(rng, 150)
    variants = ["zorvex", "zorvexed", "zorvexing", "zorvexy"]
    texts = [
        " ".join(
            rng.choices(vocabulary, k=60) + rng.choices(variants, k=2 * (n % 8 == 0))
        )
        for n in range(240)
    ]
    labels = make_df(
        spark, [(n, int(n % 8 == 0)) for n in range(240)], "doc_id bigint, toxic int"
    )
    lexicon = learn_lexicon(documents(spark, texts), labels, start=Lexicon())
    assert {term for term in lexicon.weights if term.endswith("*")} == {"zorvex*"}
    assert collect_tuples(
        drop_toxic(documents(spark, ["such zorvexers", "zorro in zorvia"]), lexicon),
        "doc_id",
    ) == [(1,)]


def test_benign_words_sharing_a_prefix_with_insults_are_not_flagged(spark, sample_dir):
    texts = [
        "More words on the distribution of work: the morning train is worth the path.",
        "Worthless trash!",
    ]
    assert collect_tuples(
        drop_toxic(
            documents(spark, texts), jobs.train_toxicity_lexicon(spark, sample_dir)
        ),
        "doc_id",
    ) == [(0,)]


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = jobs.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_rows = records(predictions_df.filter("held_out"))
    toxic_rows = [row for row in held_out_rows if row["toxic"]]
    assert mean(row["toxic"] for row in held_out_rows if row["predicted"]) >= 0.95
    assert mean(row["predicted"] for row in toxic_rows if row["quality"]) >= 0.95
    # Allow lower overall recall: some low-quality documents are labelled toxic but no longer contain any abusive terms.
    assert mean(row["predicted"] for row in toxic_rows) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_corpus_table(spark, sample_dir, "labels")
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert jobs.train_toxicity_lexicon(
        spark, str(tmp_path)
    ) == jobs.train_toxicity_lexicon(spark, sample_dir)
