"""A quality classifier using supervised subword embeddings, following Joulin et al. (2017).

Words, word bigrams and within-word character n-grams are hashed to learned embeddings. A document
is represented by its mean embedding, which a softmax layer converts to class probabilities.

The model is fitted by stochastic gradient descent on a bounded sample of labelled documents. Its
size is fixed by the config, so it is broadcast and scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from tillsight.llm.arrays import GOLDEN_RATIO_64, MIX_MULTIPLIERS
from tillsight.llm.corpus import bounded_sample, coalesce_empty
from tillsight.session import checkpoint, add_library_to_worker_path

NUM_CLASSES = 2
MIN_SCORE = 0.3
CHAR_NGRAM_SIZES = (3, 4, 5)

# END_OF_TEXT occurs once per text, which gives the model a signal for text length.
# SAME_WORD_AGAIN marks a word that equals the previous word.
END_OF_TEXT, SAME_WORD_AGAIN = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    `sample_rows` and `sample_bytes` limit the labelled texts collected for training. They are
    processed in random order for `steps` updates or `most_epochs` epochs, whichever comes first.
    """

    sample_rows: int = 10_000
    sample_bytes: int = 32 * 2**20
    steps: int = 12_000
    most_epochs: int = 20
    learning_rate: float = 0.5
    hash_bits: int = 19
    dimensions: int = 8
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, and the weights of the softmax layer."""

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[int], config: TrainingConfig
    ) -> SubwordModel:
        """Minimise cross-entropy loss with a learning rate that decays linearly to zero."""
        rng = np.random.default_rng(config.seed)
        vectors = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
        output = np.linalg.qr(rng.normal(size=(config.dimensions, NUM_CLASSES)))[
            0
        ].astype("f4")
        sample_order = [
            i for _ in range(config.most_epochs) for i in rng.permutation(len(texts))
        ]
        sample_order = sample_order[: config.steps]
        for step, i in enumerate(sample_order):
            buckets, counts = np.unique(
                hash_features(texts[i], config.hash_bits), return_counts=True
            )
            weights = (counts / counts.sum()).astype(np.float32)
            embeddings = vectors.take(buckets, axis=0)
            mean = weights @ embeddings
            error = _softmax(mean @ output)
            error[labels[i]] -= 1
            error *= config.learning_rate * (1 - step / len(sample_order))
            # Scale the update so that the change in the mean is independent of text length.
            vectors[buckets] = embeddings - np.outer(
                weights / (weights @ weights), output @ error
            )
            output -= np.outer(mean / (1 + mean @ mean), error)
        return cls(vectors, output)

    def margins(self) -> np.ndarray:
        """Return each bucket's log-odds of label 1.

        The output layer is linear, so a text's log-odds are the mean over its features.
        """
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model to a deterministic sample of the `docs` whose `quality` in `labels` is 0 or 1.

    Text is the only model input. Other label values, null labels and null ids are ignored.
    Conflicting labels resolve to 0, and duplicate ids resolve to the lexicographically greatest
    text. If there are no labelled documents, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    valid_labels = checkpoint(
        valid_labels.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", config.sample_rows, config.seed
    )
    sample = checkpoint(
        docs.select("doc_id", coalesce_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes = config.sample_bytes
    last_draw = -1
    sample = sample.filter(octet_length("text") <= remaining_bytes)
    for draw, size in sorted(sample.select("draw", octet_length("text")).collect()):
        remaining_bytes -= size
        last_draw = draw if remaining_bytes >= 0 else last_draw
    rows = sorted(sample.filter(col("draw") <= last_draw).collect())
    return SubwordModel.fit(
        [row.text for row in rows], [row.label for row in rows], config
    )


def score(
    docs: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a `score` in [0, 1] for each full `text`, and `predicted` (1 if `score >= min_score`).

    Existing columns with those names are replaced. Null text is scored as empty. Rows are processed
    independently, so duplicate rows, nulls in other columns and empty DataFrames all pass through.
    """
    add_library_to_worker_path(docs.sparkSession)
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(model.margins())
    hash_bits = len(model.vectors).bit_length() - 1

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        margins_by_text = (
            broadcast_margins.value.take(hash_features(text.as_py() or "", hash_bits))
            for text in texts
        )
        log_odds = np.array(
            [margins.mean(dtype=np.float64) for margins in margins_by_text]
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    scored = docs.withColumn("score", predict_quality("text"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def hash_features(text: str, hash_bits: int) -> np.ndarray:
    """Return the hash bucket of every word, word bigram and character n-gram in a text."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    code_points[(code_points >= 0x09) & (code_points <= 0x0D)] = 0x20
    in_word = code_points != 0x20

    # An n-gram may begin or end with a space, but cannot span multiple words.
    hashes = []
    ngrams = (code_points[:-1] * GOLDEN_RATIO_64 + code_points[1:]) * GOLDEN_RATIO_64
    is_valid = in_word[1:]
    for length in range(3, max(CHAR_NGRAM_SIZES) + 1):
        ngrams = (ngrams[:-1] + code_points[length - 1 :]) * GOLDEN_RATIO_64
        is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        if length == 3:
            words = _word_hashes(ngrams, is_valid)
        if length in CHAR_NGRAM_SIZES:
            hashes.append(ngrams[is_valid])
    hashes += [words, (words[:-1] * MIX_MULTIPLIERS[0] + words[1:]) * GOLDEN_RATIO_64]

    buckets = (np.concatenate(hashes) >> np.uint64(64 - hash_bits)).view(np.int64)
    repeats = np.full(np.count_nonzero(words[1:] == words[:-1]), SAME_WORD_AGAIN)
    return np.concatenate([buckets, repeats, [END_OF_TEXT]])


def _word_hashes(trigrams: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Compute one hash per word from the trigrams centred on its characters."""
    prefix_sums = np.cumsum((trigrams ^ (trigrams >> np.uint64(31))) * in_word)
    word_ends = np.flatnonzero(in_word & ~np.append(in_word[1:], False))
    return np.diff(prefix_sums[word_ends], prepend=np.uint64(0)) * MIX_MULTIPLIERS[1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
