"""Toxicity scoring with a linear model over character n-grams, scaled by their naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) reduces the regularisation penalty on n-grams that are far more common in toxic
texts. Character n-grams generalise to inflected and compound words in any language. They are extracted within words,
padded with a space on each side, and only those strongly associated with toxicity are selected. This keeps the model
small and interpretable, and means that adding benign text does not cancel out toxic content.

Training scans the corpus once to fetch a bounded sample of labelled texts. Scoring is one more pass, with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED, uniform
from beatbook.functions.sums import sum_columns
from beatbook.llm.batches import from_byte_buffers, to_byte_buffers, iter_chunks
from beatbook.llm.documents import whole_text
from beatbook.llm.labels import sigmoid
from beatbook.llm.logistic import fit_logistic
from beatbook.llm.steps import stored
from beatbook.storage.scratch import scratch_scope

THRESHOLD = 0.5

# Counts are normalised per thousand characters. A constant is added to the length to smooth rates in very short texts.
_PER_CHARACTERS, _ADDED_CHARACTERS = 1000, 200
_EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    ``max_examples`` limits the labelled ids sampled per class, and ``max_grams`` limits the vocabulary size.
    An n-gram is selected if its log-count ratio reaches ``min_ratio`` and its G statistic reaches ``min_evidence``
    (6.6 is the 1% significance level). ``smoothing`` is a pseudocount, split between the classes by their sizes.
    """

    gram_sizes: Sequence[int] = (4, 5, 6, 7, 8)
    max_examples: int = 10_000
    max_grams: int = 50_000
    min_ratio: float = 2.0
    min_evidence: float = 6.6
    smoothing: float = 2.0
    l2: float = 0.003
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``intercept`` is the baseline log odds; ``weights`` are coefficients times log-count ratios."""

    intercept: float
    grams: Sequence[str] = ()
    weights: Sequence[float] = ()

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts get the baseline probability."""

        @F.arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_frequencies = _make_frequency_counter(self.grams)
            weights = np.array(self.weights)
            for chunk in iter_chunks(texts):
                weighted_sums = [
                    weights[indices] @ values
                    for indices, values in map(count_frequencies, chunk.to_pylist())
                ]
                yield pa.array(sigmoid(self.intercept + np.array(weighted_sums)))

        return toxicity(_normalise_text(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents with a ``label`` of 0 or 1 in ``labels``, which must have one row per ``doc_id``.

    Texts are deduplicated per label, and the classes are weighted equally. Every text scores 0 if no example is toxic,
    and 1 if all are. If no n-gram separates the classes, every text scores the proportion of toxic examples.
    """
    with scratch_scope():
        examples = stored(_sample_examples(docs, labels, settings), "examples")
        class_counts = Counter(dict(examples.groupBy("label").count().collect()))
        if not class_counts[0] or not class_counts[1]:
            return ToxicityModel(math.inf if class_counts[1] else -math.inf)
        selected = _select_ngrams(examples, settings)
        if not selected:
            return ToxicityModel(math.log(class_counts[1] / class_counts[0]))

        ngrams = [row.gram for row in selected]
        ratios = np.array([row.ratio for row in selected])
        *coefficients, intercept = _fit_coefficients(
            examples, ngrams, ratios, settings.l2
        )
    return ToxicityModel(intercept, ngrams, (coefficients * ratios).tolist())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score() < threshold)


def _normalise_text(text: Column | str) -> Column:
    return F.regexp_replace(F.lower(whole_text(text)), r"[\t-\r]", " ")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample texts for up to ``max_examples`` ids per class, broadcasting the ids to avoid shuffling the corpus."""
    randomised = labels.select("doc_id", "label").withColumn(
        "draw", uniform("doc_id", "examples", settings.seed)
    )
    clean, toxic = (
        randomised.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(settings.max_examples)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic).drop("draw")), "doc_id"
    )
    return sample.select("label", _normalise_text("text").alias("text")).distinct()


def _select_ngrams(examples: DataFrame, settings: ToxicitySettings) -> list[Row]:
    """Return each selected ``gram`` and its ``ratio``. Counts documents per word first, to split each word only once."""
    words = examples.select(
        "label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    )
    count_by_class = [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(("clean", "toxic"))
    ]
    word_counts = words.groupBy(
        F.concat(F.lit(" "), "word", F.lit(" ")).alias("word")
    ).agg(*count_by_class)

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extract_char_ngrams(batch, settings.gram_sizes)

    # Repartition because Spark sizes tasks by their input, and each word expands to about thirty n-grams.
    repartitioned = word_counts.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    ngrams = repartitioned.mapInArrow(
        extract_ngrams, "gram string, clean bigint, toxic bigint"
    )
    counts = stored(ngrams.groupBy("gram").agg(*sum_columns("clean", "toxic")), "grams")
    totals = counts.agg(*sum_columns("clean", "toxic")).first().asDict()
    if not all(totals.values()):
        return []
    scaled = {
        name: F.col(name) * (sum(totals.values()) / total)
        for name, total in totals.items()
    }
    ratio = F.log(
        (scaled["toxic"] + settings.smoothing) / (scaled["clean"] + settings.smoothing)
    )
    combined_count = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(count / combined_count))
        for name, count in scaled.items()
    )
    selected = counts.filter(
        (ratio >= settings.min_ratio) & (g_statistic >= settings.min_evidence)
    )
    return (
        selected.orderBy(g_statistic.desc(), "gram")
        .select("gram", ratio.alias("ratio"))
        .take(settings.max_grams)
    )


def _extract_char_ngrams(
    words: pa.RecordBatch, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield every n-gram with its word's counts. Each shift splits the bytes every n characters, giving 1/n of them."""
    data, offsets = to_byte_buffers(words["word"])
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_indices = np.searchsorted(offsets, char_offsets[:-1], side="right") - 1
    for size in sizes:
        for shift in range(min(size, len(word_indices))):
            starts = np.arange(shift, len(word_indices) - size + 1, size)
            within_word = word_indices[starts] == word_indices[starts + size - 1]
            ngrams = (
                from_byte_buffers(data, char_offsets[shift::size])
                .filter(within_word)
                .cast(pa.string())
            )
            yield words.drop_columns("word").take(
                word_indices[starts[within_word]]
            ).add_column(0, "gram", ngrams)


def _fit_coefficients(
    examples: DataFrame, ngrams: Sequence[str], ratios: np.ndarray, l2: float
) -> list[float]:
    """Build sparse feature vectors in parallel, then fit the model in a single task, since the sample is bounded."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_frequencies = _make_frequency_counter(ngrams)
        for batch in filter(len, batches):
            features, rates = zip(
                *(count_frequencies(text.as_py()) for text in batch["text"])
            )
            values = [rate * ratios[indices] for indices, rate in zip(features, rates)]
            columns = [
                batch["place"],
                batch["label"],
                pa.array(features),
                pa.array(values),
            ]
            yield pa.record_batch(columns, ["place", "label", "features", "values"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"fitted": [fit_logistic(pa.concat_batches(batches), len(ngrams), l2)]}
        )

    with_sort_key = examples.select(
        F.xxhash64("label", "text").alias("place"), F.col("label").cast("int"), "text"
    )
    vectors = with_sort_key.mapInArrow(
        vectorise,
        "place bigint, label int, features array<bigint>, values array<double>",
    )
    return (
        vectors.repartition(1)
        .sortWithinPartitions("place")
        .mapInArrow(fit, "fitted array<double>")
        .first()
        .fitted
    )


def _make_frequency_counter(
    ngrams: Sequence[str],
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the sorted indices of a text's n-grams and the square roots of their rates."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, ngram in enumerate(ngrams):
        automaton.add_word(ngram, index)
    automaton.make_automaton()

    def count_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = Counter(
            map(itemgetter(1), automaton.iter(f" {text} ") if ngrams else ())
        )
        indices, occurrences = (
            np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
        )
        return indices, np.sqrt(
            occurrences * (_PER_CHARACTERS / (len(text) + _ADDED_CHARACTERS))
        )

    return count_frequencies
