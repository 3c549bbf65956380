"""Language identification using averaged subword embeddings (Joulin et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintlake.llm.corpus import null_to_empty, make_text_udf, with_struct_fields
from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# Texts are embedded in chunks of this many characters to limit memory use on long inputs.
_CHUNK_SIZE = 8192
_MIN_PIECE_LENGTH = 8
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    At most ``max_documents`` distinct labelled texts are sampled evenly across languages and
    collected to the driver. Each is used in full, split into pieces of up to ``longest_piece``
    characters so the model sees inputs of all lengths. One text in five is held out for calibration.
    """

    max_documents: int = 3000
    longest_piece: int = 1024
    buckets: int = 1 << 16
    dimensions: int = 16
    epochs: int = 2
    learning_rate: float = 2.0
    precision: float = 0.995
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A linear softmax classifier over the mean embedding of a text's hashed character n-grams.

    Averaging discards the number of n-grams observed, so calibration multiplies the logits by
    ``sharpness * length ** growth``. A prediction that scores below ``threshold`` is rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def embed(self, text: str) -> np.ndarray:
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for subwords in _hash_ngrams(text, len(self.embeddings)):
            total += np.ones(len(subwords), np.float32) @ self.embeddings.take(
                subwords, axis=0
            )
            count += len(subwords)
        return total / count

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        scale = self.sharpness * len(text) ** self.growth
        probs = _softmax(scale * self.embed(text) @ self.weights)
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < self.threshold


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` by stochastic gradient descent, and calibrate it.

    Rows with no label or no letters are ignored. Sampling takes the texts with the smallest hashes
    in each language, so the model is independent of duplicates and partitioning. If there are no
    valid rows, the model has no languages.
    """
    sample = _sample_texts(labelled, config)
    rng = np.random.default_rng(config.seed)
    languages = sorted({row.lang for row in sample})
    train_set, calibration_set = [], []
    for label, language in enumerate(languages):
        for index, row in enumerate(row for row in sample if row.lang == language):
            split = calibration_set if index % 5 == 4 else train_set
            split.extend(
                (piece, label)
                for piece in _split_randomly(row.text, config.longest_piece, rng)
            )
    model = _fit(languages, train_set, config)
    return (
        _calibrate(model, calibration_set, config.precision)
        if calibration_set
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and ``rejected``, using only the full ``text``.

    Columns of the same name are replaced. A rejected row still reports its most likely language.
    Text that is null or has no letters gets ``und`` with a score of zero, as does every text if the
    model has no languages. Ties are broken alphabetically, so duplicate rows get the same result.
    The model is broadcast; its size is fixed by its configuration.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict = make_text_udf(
        lambda text: LanguageModel(**model_broadcast.value).predict(text),
        _PREDICTION_TYPE,
    )
    return with_struct_fields(docs, predict(null_to_empty("text")))


def _sample_texts(labelled: DataFrame, config: TrainingConfig) -> list:
    """Collect a stratified sample of ``lang`` and ``text`` rows in a deterministic order.

    Sampling runs on the hashes alone, and only the selected texts are then fetched.
    """
    limit = config.max_documents
    key_cols = ["lang", "draw"]
    hashed_df = labelled.select(
        "lang", F.xxhash64(F.lit(config.seed), "text").alias("draw"), "text"
    )
    valid_df = hashed_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )

    def keep_smallest(hashes: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        return hashes.withColumn("rank", rank).filter(F.col("rank") <= limit)

    # Rank within salted partitions first, so no single task gets all hashes of a large language.
    salt = F.pmod("draw", shuffle_partitions(labelled.sparkSession))
    ranked_df = keep_smallest(
        keep_smallest(valid_df.select(key_cols).distinct(), "lang", salt), "lang"
    )
    sampled_df = materialize(ranked_df.orderBy("rank", "lang").limit(limit + 1))
    if sampled_df.filter("rank = 1").count() > limit:
        raise ValueError("there are more labels than documents to sample")
    sampled_keys = F.broadcast(sampled_df.orderBy("rank", "lang").limit(limit))
    return sorted(
        hashed_df.join(sampled_keys, key_cols, "left_semi").distinct().collect()
    )


def _split_randomly(
    text: str, max_length: int, rng: np.random.Generator
) -> Iterator[str]:
    start = 0
    while start < len(text):
        length = int(
            _MIN_PIECE_LENGTH * (max_length / _MIN_PIECE_LENGTH) ** rng.random()
        )
        yield text[start : start + length]
        start += length


def _hash_ngrams(text: str, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the lower-cased text, one chunk at a time."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHUNK_SIZE):
        chunk = padded[start : start + _CHUNK_SIZE + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.zeros(min(len(code_points), _CHUNK_SIZE), np.uint32)
        ngram_hashes = []
        for offset in range(_MAX_NGRAM_LENGTH):
            next_chars = code_points[offset : offset + _CHUNK_SIZE]
            hashes = (hashes[: len(next_chars)] ^ next_chars) * np.uint32(0x9E3779B1)
            ngram_hashes.append(hashes)
        yield np.concatenate(ngram_hashes, dtype=np.int64) * n_buckets >> 32


def _fit(
    languages: list[str], examples: list[tuple[str, int]], config: TrainingConfig
) -> LanguageModel:
    rng = np.random.default_rng(config.seed)
    # Embeddings start at zero, so unseen subwords do not favour any language.
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.standard_normal((config.dimensions, len(languages)), np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, example_index in enumerate(example_order):
        text, label = examples[example_index]
        learning_rate = config.learning_rate * (1 - step / len(example_order))
        subwords = np.concatenate(list(_hash_ngrams(text, config.buckets)))
        bucket_ids, counts = np.unique(subwords, return_counts=True)
        freqs = (counts / len(subwords)).astype(np.float32)
        vectors = embeddings[bucket_ids]
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        embeddings[bucket_ids] = vectors - np.outer(
            freqs, learning_rate * weights @ error
        )
        weights -= learning_rate / config.dimensions * np.outer(hidden, error)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: list[tuple[str, int]], min_precision: float
) -> LanguageModel:
    """Grid search the scale by log loss, then pick the lowest threshold meeting ``min_precision``.

    The threshold never falls below the model's current one.
    """
    logits = np.array([model.embed(text) for text, _ in examples]) @ model.weights
    lengths = np.array([[len(text)] for text, _ in examples])
    labels = np.array([label for _, label in examples])

    def predict_proba(sharpness: float, growth: float) -> np.ndarray:
        return _softmax(sharpness * lengths**growth * logits)

    def log_loss(scale: tuple[float, float]) -> float:
        return -np.log(
            predict_proba(*scale)[np.arange(len(labels)), labels] + 1e-6
        ).mean()

    sharpness, growth = min(
        product(np.geomspace(0.02, 4, 24), np.linspace(0, 0.5, 6)), key=log_loss
    )
    scores = predict_proba(sharpness, growth).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    precision_at_k = np.cumsum((logits.argmax(axis=1) == labels)[order]) / (
        np.arange(len(order)) + 1
    )
    threshold = max(
        float(scores[order][precision_at_k >= min_precision].min(initial=1)),
        model.threshold,
    )
    return replace(
        model, sharpness=float(sharpness), growth=float(growth), threshold=threshold
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
