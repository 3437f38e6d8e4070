"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

N-grams are three to six characters long and lie within a single word, including its boundary separators. Counts
are not length-normalized, so a slur has the same weight in a book as in a sentence. Term frequency saturates,
which separates sustained abuse from a chance match without letting long texts accumulate unbounded weak signals.
N-grams more likely in clean text are excluded, so boilerplate cannot offset a slur and its absence is not penalized.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lenslake.functions.matrices import group_into_lists, to_struct_array
from lenslake.llm.hashing import GOLDEN_RATIO
from lenslake.llm.minhash import count_near_duplicates
from lenslake.llm.ragged import slice_by_size
from lenslake.runtime.combining import semi_join
from lenslake.runtime.filesystem import publish_json, read_json
from lenslake.runtime.settings import small_batches
from lenslake.runtime.shipping import make_arrow_udf, map_batches
from lenslake.runtime.sizing import broadcast_if_small, broadcast_or_none
from lenslake.runtime.workspace import ScratchSpace, releasing_checkpoints

_SHORTEST, _LONGEST = 3, 6
_HASH_BITS = 22
_CHARACTERS_PER_BATCH = 1 << 16
_COUNTS_PER_MERGE = 8
_SEPARATOR_BYTE = ord(" ")
_SIGNIFICANCE_THRESHOLD = 10.83  # G-test critical value at p = 0.001.
_PRIOR_COUNT = 2
_MAX_TF_WEIGHT = (
    3  # Upper bound on a repeated n-gram's weight, relative to a single occurrence.
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The selected n-gram hashes, their naive Bayes log-count `ratios`, and the linear model fitted on them."""

    ngrams: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on the full text of every labelled document.

        Every n-gram that is significantly more frequent in toxic examples becomes a feature; model size is bounded
        only by the hash space. Labels are 0 or 1. Null labels and labels with a null or unknown id are ignored.
        Repeated labels and duplicate texts are merged into one example by majority vote, with ties counted as toxic.
        Near-duplicates with the same label share one example's weight, or all their words would appear significant.
        If either class has no examples, as with empty input, every text is scored with the smoothed toxic prior.
        """
        votes_df = labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("vote")
        ).dropna()
        texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        with ScratchSpace() as scratch, releasing_checkpoints(), small_batches(
            docs.sparkSession
        ):
            examples_df = _build_weighted_examples(texts_df, votes_df, scratch)
            weight_by_label = dict(
                examples_df.groupBy("label").agg(F.sum("weight")).collect()
            )
            n_examples = round(sum(weight_by_label.values()))
            n_toxic = round(weight_by_label.get(1, 0))
            ngrams, ratios = np.empty(0, np.int64), np.empty(0)
            if 0 < n_toxic < n_examples:
                ngrams, ratios = _log_count_ratios(
                    scratch.store(_class_counts(examples_df))
                )
            if not len(ngrams):
                return cls(
                    ngrams,
                    ratios,
                    ratios,
                    math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1)),
                )
            regression = LogisticRegression(
                regParam=1 / n_examples,
                standardization=False,
                maxIter=60,
                tol=1e-4,
                weightCol="weight",
            )
            fitted = regression.fit(
                scratch.store(_build_feature_vectors(examples_df, ngrams, ratios))
            )
        return cls(ngrams, ratios, fitted.coefficients.toArray(), fitted.intercept)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using the full text and independent of other rows.

        Null and empty texts get the same score as any text that contains none of the selected n-grams.
        """

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_lookup = _build_feature_lookup(self.ngrams)
            weights = self.ratios * self.coefficients
            for texts in batches:
                margins = [
                    self.intercept
                    + np.bincount(
                        rows,
                        weights[features] * _saturate_term_frequency(counts),
                        chunk.stop - chunk.start,
                    )
                    for chunk, rows, features, counts in _count_ngrams(
                        texts, feature_lookup
                    )
                ]
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

        return make_arrow_udf(predict_probabilities, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file to `path`, which must not already exist."""
        arrays = {
            name: getattr(self, name).tolist()
            for name in ("ngrams", "ratios", "coefficients")
        }
        publish_json(spark, path, arrays | {"intercept": self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        saved = read_json(spark, path)
        ngrams = np.array(saved["ngrams"], np.int64)
        return cls(
            ngrams,
            np.array(saved["ratios"]),
            np.array(saved["coefficients"]),
            saved["intercept"],
        )


def _build_weighted_examples(
    texts_df: DataFrame, votes_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct labelled `text` with its `label` and a `weight` that sums to 1 per near-duplicate group.

    Near-duplicates with different labels are not grouped, since the difference may be exactly the toxic content.
    """
    votes_df = scratch.store(votes_df.groupBy("id").agg(avg("vote").alias("vote")))
    broadcast_votes = broadcast_or_none(votes_df)
    joined_df = (
        semi_join(texts_df, votes_df.select("id")).join(votes_df, "id")
        if broadcast_votes is None
        else texts_df.join(broadcast_votes, "id")
    )
    labelled_df = joined_df.groupBy("text").agg(
        (avg("vote") >= 0.5).cast("int").alias("label")
    )
    examples_df = scratch.store(labelled_df.withColumn("node", xxhash64("text")))
    counted_df = examples_df.join(
        broadcast_if_small(count_near_duplicates(examples_df, "label", scratch)),
        "node",
        "left",
    )
    return counted_df.select(
        "text", "label", (1 / coalesce("copies", lit(1))).alias("weight")
    )


def _class_counts(examples_df: DataFrame) -> DataFrame:
    """Return the weighted document frequency of each `ngram` in the `clean` and `toxic` classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << _HASH_BITS, 2))
        for batch in batches:
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            for chunk, rows, ngrams, _ in _count_ngrams(batch["text"]):
                np.add.at(
                    counts.ravel(),
                    2 * ngrams + labels[chunk][rows],
                    weights[chunk][rows],
                )
        seen = np.flatnonzero(np.logical_or(*counts.T))
        yield pa.record_batch(
            {"ngram": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    partial_counts_df = map_batches(
        examples_df, count_partition, "ngram bigint, clean double, toxic double"
    )
    return partial_counts_df.groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _log_count_ratios(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams significantly associated with toxic text (by G-test) and their log-count ratios."""
    sums = counts_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).first()
    totals = {name: (total or 0) + 1 for name, total in sums.asDict().items()}
    g_statistic, log_counts = lit(0.0), {}
    for name, total in totals.items():
        class_share = total / sum(totals.values())
        observed = col(name)
        expected = class_share * (col("toxic") + col("clean"))
        g_statistic += when(
            observed > 0, 2 * observed * log(observed / expected)
        ).otherwise(0)
        log_counts[name] = log(observed / class_share + _PRIOR_COUNT)
    scored_df = counts_df.select(
        "ngram",
        g_statistic.alias("evidence"),
        (log_counts["toxic"] - log_counts["clean"]).alias("ratio"),
    )
    significant_df = scored_df.where(
        (col("evidence") >= _SIGNIFICANCE_THRESHOLD) & (col("ratio") > 0)
    )
    features = significant_df.select("ngram", "ratio").toArrow().sort_by("ngram")
    return features["ngram"].to_numpy(), features["ratio"].to_numpy()


def _build_feature_vectors(
    examples_df: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's `label`, `weight` and sparse `features` (n-gram ratio times saturated term frequency)."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_lookup = _build_feature_lookup(ngrams)
        for batch in batches:
            for chunk, rows, features, counts in _count_ngrams(
                batch["text"], feature_lookup
            ):
                n_rows = chunk.stop - chunk.start
                sparse_fields = {
                    "type": np.zeros(n_rows, np.int8),
                    "size": np.full(n_rows, len(ngrams), np.int32),
                    "indices": group_into_lists(
                        rows, features.astype(np.int32), n_rows
                    ),
                    "values": group_into_lists(
                        rows,
                        ratios[features] * _saturate_term_frequency(counts),
                        n_rows,
                    ),
                }
                vectors = to_struct_array(**sparse_fields).cast(vector_type)
                yield batch[chunk].select(["label", "weight"]).append_column(
                    "features", vectors
                )

    schema = (
        StructType()
        .add("label", "integer")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    return map_batches(examples_df, vectorize, schema)


def _saturate_term_frequency(counts: np.ndarray) -> np.ndarray:
    """Apply BM25-style saturation: 1 for a single occurrence, approaching `_MAX_TF_WEIGHT` as the count grows."""
    return _MAX_TF_WEIGHT * counts / (counts + _MAX_TF_WEIGHT - 1)


def _build_feature_lookup(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup table from every possible hash to its index in `ngrams`, or -1 if absent."""
    feature_lookup = np.full(1 << _HASH_BITS, -1, np.int32)
    feature_lookup[ngrams] = np.arange(len(ngrams))
    return feature_lookup


def _count_ngrams(
    texts: pa.Array, feature_lookup: np.ndarray | None = None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield `(slice, rows, ngrams, counts)` per chunk of texts, sorted by row within the chunk and then by n-gram.

    With `feature_lookup`, only n-grams in the lookup are counted, and feature indices are returned instead of hashes.
    """
    texts = texts.fill_null("")
    for chunk in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, _CHARACTERS_PER_BATCH
    ):
        strings = [
            text.decode(errors="replace")
            for text in texts[chunk].cast(pa.binary()).to_pylist()
        ]
        ends = np.cumsum([len(text) + 1 for text in strings])
        joined_text = f" {' '.join(strings)}{' ' * _LONGEST}"
        partial_counts = []
        for start in range(0, ends[-1], _CHARACTERS_PER_BATCH):
            positions, ngrams = _hash_ngrams(
                joined_text[start : start + _CHARACTERS_PER_BATCH + _LONGEST - 1]
            )
            if feature_lookup is not None:
                ngrams = feature_lookup[ngrams]
                positions = positions[ngrams >= 0]
                ngrams = ngrams[ngrams >= 0]
            rows = np.searchsorted(ends, start + positions, side="right")
            partial_counts.append(
                np.unique(rows << _HASH_BITS | ngrams, return_counts=True)
            )
            if len(partial_counts) == _COUNTS_PER_MERGE:
                partial_counts = [_merge_counts(partial_counts)]
        packed_keys, counts = _merge_counts(partial_counts)
        yield chunk, *np.divmod(packed_keys, 1 << _HASH_BITS), counts


def _hash_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's start position and hash, skipping positions too near the end for the longest n-gram."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = np.where(
        codes < len(_folded()), _folded().take(codes, mode="clip"), codes
    ).astype(np.uint64)
    n_starts = len(codes) - _LONGEST + 1
    hashes = np.zeros(n_starts, np.uint64)
    within_word = np.ones(n_starts, bool)
    positions = []
    ngrams = []
    for offset in range(_LONGEST):
        hashes = (hashes + codes[offset : offset + n_starts]) * GOLDEN_RATIO
        if offset + 1 >= _SHORTEST:
            positions.append(np.flatnonzero(within_word))
            ngrams.append(hashes[positions[-1]] >> (64 - _HASH_BITS))
        if offset > 0:
            within_word &= codes[offset : offset + n_starts] != _SEPARATOR_BYTE
    return np.concatenate(positions), np.concatenate(ngrams).view(np.int64)


@functools.cache
def _folded() -> np.ndarray:
    """Return a table mapping each BMP code point to lowercase, or to a space if it is not a letter, mark or number."""
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in map(chr, range(1 << 16))
    )
    return np.fromiter(map(ord, folded), np.uint32)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `(values, counts)` pairs by summing the counts per value. Values are sorted and non-negative."""
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return values[order[group_starts]], np.add.reduceat(counts[order], group_starts)
