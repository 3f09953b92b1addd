"""End-to-end tests for the corpus pipeline. The toxic terms are synthetic."""

import random

import corpus_pipeline
from firmscope.sources.scratch import materialize
from tests.llm.support import (
    add_conflicting_columns,
    replace_random_words,
    random_words,
)
from tests.support import records, make_df, collect_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id int, quality int, toxic bigint",
}


def write_data_dir(spark, data_dir, document_rows, label_rows):
    for name, rows in (("documents", document_rows), ("labels", label_rows)):
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    clean_docs = {n: random_words(rng, 200) for n in range(90)}
    texts = {n: " ".join(words) for n, words in clean_docs.items()}
    texts |= {
        n: " ".join(random_words(rng, 50) + ["zorvex"] * 3) for n in range(100, 112)
    }
    texts |= {
        200: texts[1],
        201: texts[2].replace(" ", "", 3),
        300: " ".join(replace_random_words(rng, clean_docs[3], 2)),
    }
    texts |= {400: None, 401: "", None: " ".join(random_words(rng, 50_000))}
    rows = [
        (n, text, None, ["a", "a", "a", "b", None][(n or 0) % 5], None)
        for n, text in texts.items()
    ]
    labels = [(n, None, int(n >= 100)) for n in [*range(60), *range(100, 110)]]
    data_dir = write_data_dir(spark, tmp_path, [*rows, rows[0]], labels)

    docs = add_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    input_columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])
    assert ids_by_stage[0] == [None, 0, *clean_docs, 200, 201, 300, 400, 401]
    assert ids_by_stage[1] == [None, *clean_docs, 300, 400]
    assert ids_by_stage[2] == [None, *clean_docs, 400]
    assert (ids_by_stage[3].count(3), ids_by_stage[3].count(4)) == (3, 3) and set(
        ids_by_stage[3]
    ) < set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"])
        for row in records(docs)
    )
    assert collect_tuples(corpus_pipeline.run(spark, data_dir)) == collect_tuples(docs)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
        )
        == []
    )
