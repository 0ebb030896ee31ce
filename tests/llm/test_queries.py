"""End-to-end tests for the named corpus queries and the corpus pipeline."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from beatbook.llm import queries
from beatbook.llm.steps import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_repeats import reference_remove_repeats
from tests.support import plain
from tests.support.city import write_parquet
from tests.support.compare import collect_rows
from tests.test_executor_loss import simulate_executor_loss

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "Printed on page {} of the weekly"


def table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_corpus(data_dir, docs):
    write_parquet(docs, DOCUMENT_SCHEMA, data_dir / "documents.parquet")
    write_parquet(
        docs, "doc_id bigint, quality int, toxic int", data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_on_the_sample_corpus(
    spark, sample_dir, query, column, accuracy
):
    predictions = plain.index_by_key(collect_rows(query(spark, sample_dir)), "doc_id")
    held_out = [
        label
        for label in table(sample_dir, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(table(sample_dir, "documents"))
    assert sum(
        predictions[label["doc_id"]]["predicted"] == label[column] for label in held_out
    ) >= accuracy * len(held_out)


@pytest.mark.usefixtures("as_if_large")
def test_repeated_passages_match_brute_force_after_executor_loss(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_remove_repeats(rows, 200)
        )
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == sorted(expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The toxic terms are nonsense placeholders.
    rng = random.Random(1)
    clean = [generate_text(rng, rng.randint(30, 200)) for _ in range(120)]
    toxic = [f"{generate_text(rng, 40)} zorblax quaggish" for _ in range(30)]
    long_text = generate_text(rng, 20_000)
    texts_with_footer = [
        f"{text}\n{FOOTER.format(page)}" for page, text in enumerate(clean + clean[:9])
    ]
    texts = [
        *texts_with_footer,
        *toxic,
        long_text,
        f"{long_text} More.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rng.choice(["a", "a", "b", None]),
            "toxic": int(text in toxic),
        }
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[0], {"text": "This one has no id."}])

    docs = with_colliding_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    stage_outputs = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir), name)
        stage_outputs.append(collect_rows(docs))
    non_toxic, without_boilerplate, deduplicated, mixed, encoded = stage_outputs

    unique_texts = [
        *clean,
        long_text,
        None,
        *EDGE_CASE_TEXTS[3:],
        "This one has no id.",
    ]
    assert len(non_toxic) == len(without_boilerplate) == len(texts) + 2 - len(toxic)
    assert Counter(row["text"] for row in deduplicated) == Counter(unique_texts)
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in without_boilerplate
    )
    words_before, words_mixed = (
        sum(len((row["text"] or "").split()) for row in output)
        for output in (deduplicated, mixed)
    )
    assert abs(words_mixed - 1.5 * words_before) <= 10_200 and len(deduplicated) < len(
        mixed
    ) < 2 * len(deduplicated)
    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded
    )
    assert_colliding_columns_preserved(encoded)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.source_mix,
        queries.token_round_trip,
        queries.quality_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
