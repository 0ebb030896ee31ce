"""Corpus pipeline: toxicity filtering, boilerplate removal, near-deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the full output of the
previous stage. All but the last preserve the input columns. Null and empty texts pass the filters, are near-duplicates
of each other, contribute no words to the mixture and encode to no tokens. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm import bpe, line_templates, mixing, simhash, toxicity
from beatbook.llm.documents import read_table
from beatbook.llm.queries import DEFAULT_MIXTURE, train_toxicity_model
from beatbook.llm.steps import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates from each document and recompute ``n_chars``."""
    cleaned_df = line_templates.drop_template_lines(docs, count_as=None)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking three-word-shingle SimHashes within Hamming distance 3."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, ring=simhash.HammingSearchConfig(max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default source mixture. Each appears zero, one or two times."""
    return mixing.mix(docs, DEFAULT_MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    round_trip = bpe.Tokenizer.load(spark).round_trip()
    token_columns = {
        "token_ids": round_trip["token_ids"],
        "n_tokens": F.size(round_trip["token_ids"]).cast("bigint"),
        "round_trips": round_trip["decoded"] == F.coalesce("text", F.lit("")),
    }
    return docs.withColumns(token_columns).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
