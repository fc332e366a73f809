"""Score texts for toxicity after deobfuscating them.

Every word and character n-gram of the deobfuscated text is weighted by its log-odds in the labelled
examples. That signal would dilute a single insult in a long text, so the text is also searched for
cues: words or word prefixes, in any language, that the examples show to be toxic on their own. A
logistic regression combines both kinds of features and the text length into a probability.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import log
from statistics import median
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.batches import WorkerSingleton, map_text_slices
from tillworks.llm.deobfuscation import Deobfuscator, fit_language_model
from tillworks.llm.gram_odds import count_ngrams, ngram_features, log_ratios
from tillworks.llm.logistic import fit_logistic, sigmoid
from tillworks.sources.workspace import materialize_with_metrics, delete_scratch_tables

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
# Word prefixes of these lengths are candidate cues, so that unseen inflections also match.
STEM_CHARS = range(4, 9)
# Minimum odds ratio for a cue. This excludes words that merely indicate a language.
MIN_ODDS_RATIO = 3
# The best of a million non-toxic words reaches about this log-likelihood ratio by chance.
MIN_LOG_LIKELIHOOD_RATIO = 14
# Number of three-word shingles in the bottom-k MinHash sketch used to detect near-duplicates.
SKETCH_SIZE = 15
TYPICAL_WORDS = 200
REGULARISATION = 0.3
# Bytes of text to deobfuscate at a time, so that the words and arrays fit in the CPU cache.
CHUNK_BYTES = 2**17


class ToxicityModel(NamedTuple):
    """A language model, the log-odds of each cue and hashed n-gram, and the regression weights.

    A cue starts with a space, and also ends with one if it is a whole word.
    """

    language_model: np.ndarray
    cues: dict[str, float]
    gram_ratios: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a language model on all texts and a classifier on ``labels`` (``doc_id``, ``toxic`` 0/1).

    The classifier is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash
    of their id. Null labels and ids are ignored. Examples are deduplicated by id and by
    deobfuscated text, and conflicting labels resolve to toxic. Without toxic examples the model
    rejects nothing.
    """
    spark = docs.sparkSession
    language_model = fit_language_model(docs)
    examples, metrics = materialize_with_metrics(
        _training_examples(
            docs, labels, max_training_rows, restored_text(spark, language_model)
        ),
        n_clean=F.count_if(~F.col("toxic")),
    )
    toxic_ids, sample_weights = _toxic_example_weights(examples)
    cues = _select_cues(examples, toxic_ids, sample_weights, metrics["n_clean"])
    weighted_examples = _with_folds_and_weights(examples, toxic_ids, sample_weights)
    counts_by_fold = count_ngrams(weighted_examples)
    weights = _fit_weights(
        weighted_examples, cues, [log_ratios(counts) for counts in counts_by_fold]
    )
    delete_scratch_tables(examples)
    return ToxicityModel(
        language_model, cues, sum(map(log_ratios, counts_by_fold)) / 2, weights
    )


def restored_text(spark: SparkSession, language_model: np.ndarray) -> Column:
    """Return the most likely deobfuscation of the ``text`` column, as lowercase words."""
    deobfuscator = WorkerSingleton(spark, Deobfuscator, language_model)

    def deobfuscate(texts: pa.Array) -> pa.Array:
        return pa.array(deobfuscator.get().restore_all(texts.to_pylist()))

    return map_text_slices(
        deobfuscate, F.make_valid_utf8("text"), "STRING", CHUNK_BYTES
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text. Null gets the empty text's low score."""
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


class _CueFinder:
    def __init__(self, cues: Mapping[str, float]):
        self._cues = cues
        self._automaton = ahocorasick.Automaton()
        for cue in cues:
            self._automaton.add_word(cue, cue)
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterable[tuple[int, str]]:
        return self._automaton.iter(f" {text} ") if self._cues else ()

    def features(self, text: str) -> list[float]:
        # When several cues start at the same word, the longest matches last and takes precedence.
        log_odds = {
            end - len(cue): self._cues[cue] for end, cue in self.find(text)
        }.values()
        if not log_odds:
            return [1, 0, 0, 0, 0]
        # Discount for text length only to the extent that the cues also occur in clean texts.
        length_discount = sigmoid(-max(log_odds)) * log(
            (text.count(" ") + 1) / TYPICAL_WORDS
        )
        return [1, 1, max(log_odds), log(len(log_odds)), length_discount]


def _build_features(finder: _CueFinder, ratios: np.ndarray, text: str) -> list[float]:
    return [*finder.features(text), *ngram_features(ratios, text)]


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    deobfuscator = WorkerSingleton(spark, Deobfuscator, model.language_model)
    finder = WorkerSingleton(spark, _CueFinder, model.cues)
    weights = model.weights
    ratios = spark.sparkContext.broadcast(model.gram_ratios)

    def score_batch(texts: pa.Array) -> pa.Array:
        deobfuscated = deobfuscator.get().restore_all(texts.to_pylist())
        logits = [
            weights @ _build_features(finder.get(), ratios.value, text)
            for text in deobfuscated
        ]
        return pa.array(sigmoid(np.array(logits)))

    return map_text_slices(
        score_batch, F.make_valid_utf8("text"), "DOUBLE", CHUNK_BYTES
    )


def _training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, words: Column
) -> DataFrame:
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic") == 1).alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)),
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "toxic", words.alias("words"))
        .groupBy("words")
        .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("example_id"))
    )


def _select_cues(
    examples: DataFrame, toxic_ids: np.ndarray, sample_weights: np.ndarray, n_clean: int
) -> dict[str, float]:
    """Greedily select cues, strongest first, that cover texts not yet explained by earlier cues.

    Each selected cue halves the residual weight of the toxic texts that contain it. This rejects
    the harmless words of a heavily duplicated text, however predictive they appear.
    """
    n_toxic = len(toxic_ids)
    selected = {}
    indices_by_cue = {}
    residuals = np.ones(n_toxic)
    n_distinct = float(sample_weights.sum())
    for cue, example_ids, clean_count in _iter_candidate_cues(
        examples, n_distinct, n_clean
    ):
        indices = toxic_ids.searchsorted(np.sort(example_ids))
        standalone_llr = _log_likelihood_ratio(
            [sample_weights[indices].sum(), clean_count], [n_distinct, n_clean]
        )
        residual_llr = _log_likelihood_ratio(
            [residuals[indices].sum(), clean_count], [residuals.sum(), n_clean]
        )
        if residual_llr < max(
            log(n_toxic + n_clean) / 2, MIN_LOG_LIKELIHOOD_RATIO - standalone_llr
        ):
            continue
        log_odds = log((len(indices) + 0.5) / (clean_count + 0.5))
        is_redundant = any(
            (
                log_odds <= other_log_odds
                if cue.startswith(other)
                else np.array_equal(indices_by_cue[other], indices)
            )
            for other, other_log_odds in selected.items()
        )
        if not is_redundant:
            selected[cue], indices_by_cue[cue] = log_odds, indices
            residuals[indices] /= 2
    return selected


def _toxic_example_weights(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted toxic example ids and their weights, 1 / estimated near-duplicate count.

    Without downweighting, any word of a heavily duplicated text would look significant, and the
    insults in all other texts would look weak.
    """
    shingles = F.regexp_extract_all("words", F.lit(r"(?<!\S)(?=(\S*(?: \S+){0,2}))"))
    hashes = F.array_distinct(
        F.transform(shingles, lambda shingle: F.xxhash64(shingle))
    )
    sketch = F.slice(F.sort_array(hashes), 1, SKETCH_SIZE).alias("sketch")
    table = (
        examples.filter("toxic")
        .select("example_id", sketch)
        .toArrow()
        .sort_by("example_id")
    )
    sketches = table["sketch"].to_pylist()
    doc_freq = Counter(shingle_hash for sketch in sketches for shingle_hash in sketch)
    duplicate_counts = [median(map(doc_freq.get, sketch)) for sketch in sketches]
    return table["example_id"].to_numpy(), 1 / np.array(duplicate_counts)


def _log_likelihood_ratio(observed: list[float], totals: list[float]) -> float:
    """Return the log-likelihood ratio of a cue's toxic and clean counts.

    The result is 0 unless the cue is overrepresented in toxic texts.
    """
    expected = sum(observed) * np.add(totals, 1) / (sum(totals) + 2)
    lift = np.maximum(observed, 1e-9) / expected
    return observed @ np.log(lift) if lift[0] > 1 else 0.0


def _iter_candidate_cues(
    examples: DataFrame, n_toxic: float, n_clean: int
) -> Iterator[Row]:
    """Iterate over significant cues, strongest first, with their toxic example ids and clean count.

    Rows are fetched one partition at a time, so they need not all fit in driver memory.
    """

    def generate_cues(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        return F.array(
            padded, *(F.left(padded, F.lit(1 + n_chars)) for n_chars in STEM_CHARS)
        )

    def llr_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed / ((toxic_count + clean_count) * rate)),
        ).otherwise(0)

    words = F.array_remove(F.array_distinct(F.split("words", " ")), "")
    cues = F.array_distinct(F.flatten(F.transform(words, generate_cues)))
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    llr = llr_term(toxic_count, base_rate) + llr_term(clean_count, 1 - base_rate)
    example_cues = examples.select("example_id", "toxic", F.explode(cues).alias("cue"))
    toxic_ids_by_cue = (
        example_cues.filter("toxic")
        .groupBy("cue")
        .agg(F.collect_list("example_id").alias("texts"))
    )
    return (
        example_cues.groupBy("cue")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .filter(
            toxic_count * (1 - base_rate) >= MIN_ODDS_RATIO * clean_count * base_rate
        )
        .filter(llr >= log(n_toxic + n_clean + 2))
        .join(toxic_ids_by_cue.hint("merge"), "cue")
        .orderBy(llr.desc(), F.length("cue").desc(), "cue")
        .select("cue", "texts", "in_clean")
        .toLocalIterator()
    )


def _with_folds_and_weights(
    examples: DataFrame, toxic_ids: np.ndarray, sample_weights: np.ndarray
) -> DataFrame:
    """Assign examples to two folds, weighted so that a toxic text's near-duplicates sum to 1."""
    sample_weights = examples.sparkSession.createDataFrame(
        pa.table({"example_id": toxic_ids, "weight": sample_weights})
    )
    return examples.join(F.broadcast(sample_weights), "example_id", "left").select(
        "words",
        F.col("toxic").alias("label"),
        F.coalesce("weight", F.lit(1.0)).alias("weight"),
        (F.xxhash64("words") < 0).alias("half"),
    )


def _fit_weights(
    examples: DataFrame, cues: Mapping[str, float], ratios_by_fold: list[np.ndarray]
) -> np.ndarray:
    """Fit the logistic regression, using out-of-fold n-gram ratios to avoid label leakage."""
    finder = WorkerSingleton(examples.sparkSession, _CueFinder, cues)

    def add_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                _build_features(finder.get(), ratios_by_fold[not fold], text.as_py())
                for text, fold in zip(batch["words"], batch["half"].to_pylist())
            ]
            yield batch.select(["label", "weight"]).append_column(
                "inputs", pa.array(features)
            )

    features_df = examples.mapInArrow(
        add_features, "label BOOLEAN, weight DOUBLE, inputs ARRAY<DOUBLE>"
    )
    # Sort so that sums do not depend on partitioning. The empty text is added as a clean example.
    rows = sorted(zip(*features_df.toArrow().to_pydict().values()))
    empty_example = False, 1, _build_features(_CueFinder({}), ratios_by_fold[0], "")
    labels, sample_weights, features = map(np.array, zip(empty_example, *rows))
    return fit_logistic(features, labels, sample_weights, REGULARISATION)
