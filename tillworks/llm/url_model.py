"""Train a classifier on labelled URLs to predict the probability that a URL should be rejected.

One character-level Markov model is fitted to the accepted URLs and one to the rejected. A URL's
score is the log-likelihood ratio of the two, averaged per symbol to normalize for length. Platt
scaling converts the score to a probability. It is fitted on out-of-fold scores from models that
never saw the URL's host, because most hosts seen at inference time are new.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.batches import map_text_slices, slice_by_bytes
from tillworks.llm.logistic import fit_logistic
from tillworks.llm.markov import MarkovModel, extract_ngrams, backoff_ngrams
from tillworks.sources.workspace import materialize_with_metrics, delete_scratch_tables

# Minimum n-gram count, as a fraction of the model's symbols. At most 1 / MIN_GRAM_SHARE n-grams of
# each order can qualify, which caps the model at 25 MB of counts regardless of the number of URLs.
MIN_GRAM_SHARE = 2**-18
# Bin width of the score histogram used for calibration.
EVIDENCE_STEP = 1 / 512
CALIBRATION_RIDGE = 1e-3


class ContrastiveModel(NamedTuple):
    """Character-level Markov models of the accepted and the rejected URLs."""

    accepted: MarkovModel
    rejected: MarkovModel

    def evidence(self, urls: pa.Array) -> pa.Array:
        """Return each URL's mean log-likelihood ratio, or 0 if the URL or either model is empty."""
        ngrams, lengths = extract_ngrams(urls)
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        log_ratios = np.log(
            self.rejected.chances(ngrams) / self.accepted.chances(ngrams)
        )
        means = (
            np.add.reduceat(log_ratios[inverse], np.cumsum(lengths) - lengths) / lengths
        )
        return pa.array(np.where((lengths > 1) & all(self), means, 0.0))

    def column(self, spark: SparkSession, url: Column) -> Column:
        """Broadcast the model and apply ``evidence`` to a column of URLs."""
        model = spark.sparkContext.broadcast(self)
        return map_text_slices(
            lambda urls: model.value.evidence(_lower_case(urls)), url, "DOUBLE"
        )


class UrlModel(NamedTuple):
    """Calibrated classifier: the log-odds of rejection are ``intercept + slope * score``."""

    contrast: ContrastiveModel
    intercept: float
    slope: float

    def chance(self, score: Column) -> Column:
        """Convert a score from ``ContrastiveModel.evidence`` to a rejection probability."""
        return (1 + F.tanh((self.intercept + self.slope * score) / 2)) / 2


def fit_url_model(
    labelled: DataFrame, min_gram_share: float = MIN_GRAM_SHARE
) -> UrlModel:
    """Fit a model on all rows of ``labelled``, which has ``url``, ``host`` and ``rejected``.

    URLs are deduplicated and count as rejected if any of their rows is. Rows with a null URL or
    label are ignored. Unless both classes are present, every predicted probability is 0.5.
    """
    spark = labelled.sparkSession
    n_symbols = F.octet_length("url") + 1
    examples, totals = materialize_with_metrics(
        labelled.dropna(subset=["url", "rejected"])
        .groupBy("url")
        .agg(
            F.max("rejected").alias("rejected"),
            (F.xxhash64(F.min("host")) < 0).alias("half"),
        ),
        rejected=F.sum(F.when(F.col("rejected"), n_symbols)),
        accepted=F.sum(F.when(~F.col("rejected"), n_symbols)),
    )
    total = F.when(F.col("rejected"), totals["rejected"] or 0).otherwise(
        totals["accepted"] or 0
    )
    ngram_counts = (
        examples.mapInArrow(
            _count_grams, "rejected BOOLEAN, gram BIGINT, n BIGINT, in_half BIGINT"
        )
        .groupBy("rejected", "gram")
        .agg(F.sum("n").alias("n"), F.sum("in_half").alias("in_half"))
        .filter(F.col("n") >= total * min_gram_share)
        .toArrow()
    )
    rejected, ngrams, n, n_in_fold = (
        column.to_numpy() for column in ngram_counts.columns
    )

    def build_model(counts: np.ndarray) -> ContrastiveModel:
        return ContrastiveModel(
            *(MarkovModel(ngrams[mask], counts[mask]) for mask in (~rejected, rejected))
        )

    oof_scores = examples.select("rejected", F.lit(0.0).alias("evidence")).limit(0)
    for fold, oof_model in {
        True: build_model(n - n_in_fold),
        False: build_model(n_in_fold),
    }.items():
        if all(oof_model):
            holdout = examples.filter(F.col("half") == fold)
            oof_scores = oof_scores.union(
                holdout.select("rejected", oof_model.column(spark, F.col("url")))
            )
    model = UrlModel(build_model(n), *_calibrate(oof_scores))
    delete_scratch_tables(examples)
    return model


def _calibrate(examples: DataFrame) -> tuple[float, float]:
    """Fit the Platt intercept and slope. If a class is missing, the sign of the score decides."""
    score_bin = F.round(F.col("evidence") / EVIDENCE_STEP).alias("step")
    histogram = examples.groupBy("rejected", score_bin).count().toArrow()
    histogram = histogram.sort_by([("step", "ascending"), ("rejected", "ascending")])
    rejected, bins, counts = (column.to_numpy() for column in histogram.columns)
    n_rejected = counts[rejected].sum()
    n_accepted = counts[~rejected].sum()
    if not n_rejected or not n_accepted:
        return 0.0, 1.0
    # Platt's smoothed targets keep the slope finite when the classes are perfectly separable.
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features = np.column_stack([np.ones(len(bins)), bins * EVIDENCE_STEP])
    return tuple(fit_logistic(features, targets, counts, CALIBRATION_RIDGE).tolist())


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rejected in (False, True):
            examples = batch.filter(pc.equal(batch["rejected"], rejected))
            for rows in slice_by_bytes(examples["url"]):
                max_order_ngrams, lengths = extract_ngrams(
                    _lower_case(examples["url"][rows])
                )
                in_fold = (
                    examples["half"][rows]
                    .to_numpy(zero_copy_only=False)
                    .repeat(lengths)
                )
                for ngrams in backoff_ngrams(max_order_ngrams):
                    encoded = pa.array(ngrams).dictionary_encode()
                    indices = encoded.indices.to_numpy()
                    n_unique = len(encoded.dictionary)
                    counts = np.bincount(indices), np.bincount(
                        indices[in_fold], minlength=n_unique
                    )
                    columns = [
                        pa.repeat(rejected, n_unique),
                        encoded.dictionary,
                        *counts,
                    ]
                    yield pa.record_batch(columns, ["rejected", "gram", "n", "in_half"])


def _lower_case(urls: pa.Array) -> pa.Array:
    return pc.ascii_lower(urls).cast(pa.binary())
