"""Named queries over the corpus tables in a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries apply one operator to a whole table and report digests instead of texts, so runs are cheap to compare.
Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB query for the tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm import bpe, mixing, quality, toxicity, warc
from beatbook.llm.documents import read_table, row_key
from beatbook.llm.embeddings import cluster_embeddings
from beatbook.llm.labels import get_training_labels, verdicts
from beatbook.llm.line_templates import drop_template_lines
from beatbook.llm.repeats import remove_duplicate_substrings
from beatbook.llm.simhash import cluster_by_simhash
from beatbook.llm.steps import stored
from beatbook.storage.scratch import new_scratch_path

DEFAULT_MIXTURE = mixing.MixtureConfig(weights=(3, 1, 2), total=1.5, max_epochs=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=200
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the default mixture, with its source's size and target."""
    sampling_cols = {
        "size": mixing.word_count(),
        "quality": mixing.heuristic_quality_weight(),
        "identity": row_key(),
    }
    docs = read_table(spark, data_dir, "documents").withColumns(sampling_cols)
    doc_metrics = stored(docs.select("doc_id", "source", *sampling_cols), "measures")
    allocated = mixing.allocate(
        doc_metrics, DEFAULT_MIXTURE, **{name: F.col(name) for name in sampling_cols}
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    round_trip = bpe.Tokenizer.load(spark).round_trip(packed=True)
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(round_trip["token_ids"]) / 4).cast("bigint").alias("n_tokens"),
        F.sha2(round_trip["token_ids"], 256).alias("ids_sha256"),
        F.sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity 0.93; return link counts, components and keep flags."""
    clustered = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read back and verify the records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), referred AS (
    SELECT *, CASE WHEN strlen(payload) >= 100 AND page_id IS DISTINCT FROM original THEN original END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across the corpus, and count the lines dropped from each document."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good-quality prose, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    features = stored(
        docs.select("doc_id", quality.text_statistics().alias("statistics")),
        "statistics",
    )
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    model = quality.fit_quality(features.join(labels, "doc_id"))
    return verdicts(features, model.score(F.col("statistics")), quality.THRESHOLD)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster at a Hamming distance of at most 3."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, using a model fitted on the training split."""
    model = train_toxicity_model(spark, data_dir)
    return verdicts(
        read_table(spark, data_dir, "documents"), model.score(), toxicity.THRESHOLD
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the default toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)
