"""A toxicity classifier: logistic regression on hashed unigrams, bigrams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad click prediction", KDD 2013), which gives each
feature its own learning rate and leaves most weights at exactly zero. In every epoch, each shard
starts from the broadcast state and scales its gradients by the number of shards, and the resulting
states are averaged. Simply summing the updates would apply each correction once per shard and
oscillate. Shard assignment and example order are hash-based, so training is reproducible.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tallygate.llm import vectors
from tallygate.llm.arrays import roll_left, chain, runs, hash_to_slot
from tallygate.llm.batches import (
    Batches,
    map_batches,
    slice_batches,
    sanitize_text,
    apply_arrow_udf,
)
from tallygate.llm.words import Words, split_terms
from tallygate.operators.joins import lookup_join
from tallygate.scratch import materialize
from tallygate.session import cached

THRESHOLD = 0.5

# Words have a separate slot range, so the far more numerous word pairs can't collide with them.
_WORD_SLOTS = 2**22
_PAIR_SLOTS = 2**18
_BIAS_SLOT = _WORD_SLOTS + _PAIR_SLOTS
_TOTAL_SLOTS = _BIAS_SLOT + 1
_PAIR_GAPS = (1, 2)
# Down-weight pairs: a text has twice as many pairs as words, and each pair is rarer.
_PAIR_VALUE = 0.25

_BYTES_PER_LABEL = 64


@dataclass(frozen=True)
class TrainingOptions:
    """FTRL training hyperparameters.

    `rate` and `smoothing` are the paper's alpha and beta; `l1` applies per epoch. At most
    `max_examples` labelled ids are used, sampled by hash.
    """

    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 4
    shard_size: int = 4000
    max_examples: int = 50_000

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray, epoch: int) -> np.ndarray:
        """Return the weights that minimise the objective, given the paper's z and sqrt(n)."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1 * epoch, 0)
        return -thresholded_z / ((self.smoothing + sqrt_n) / self.rate + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of non-zero weights: at most one per feature slot, usually a few thousand."""

    slots: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a new Parquet table."""
        table = pa.table({"slot": self.slots, "weight": self.weights})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("slot")
        return cls(table["slot"].to_numpy(), table["weight"].to_numpy())

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(_TOTAL_SLOTS, np.float32)
        dense[self.slots] = self.weights
        return dense

    @cached_property
    def _used(self) -> np.ndarray:
        return self._dense != 0

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_indices, slots = _extract_features(split_terms(texts), self._used)
        margins = np.bincount(
            text_indices, self._dense[slots] * _get_feature_values(slots), len(texts)
        )
        return pa.array(_sigmoid(margins))


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingOptions = TrainingOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels`, using only text features.

    Null ids and other label values are ignored, and an id with both labels counts as toxic.
    Examples are deduplicated by text and label. If either class is missing, every text scores 0.5.
    """
    sampled_labels = _sample_labels(
        labels.select(id_column, label_column), settings.max_examples
    )
    count, toxic_fraction = sampled_labels.agg(F.count("*"), avg("label")).first()
    if toxic_fraction in (None, 0, 1):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32))

    texts = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    examples = (
        lookup_join(texts, sampled_labels, ["id"], count * _BYTES_PER_LABEL)
        .drop("id")
        .distinct()
    )
    shards = math.ceil(count / settings.shard_size)
    example_hash = xxhash64("text", "label")
    sharded_df = examples.repartitionById(
        shards, pmod(example_hash, lit(shards)).cast("int")
    )
    state = np.zeros((2, _TOTAL_SLOTS), np.float32)
    with cached(sharded_df.sortWithinPartitions(example_hash)) as sorted_df:
        for epoch in range(1, settings.epochs + 1):
            active_slots = np.flatnonzero(state.any(axis=0))
            broadcast_state = docs.sparkSession.sparkContext.broadcast(
                (active_slots, state[:, active_slots])
            )
            train_fn = partial(
                _train_shard,
                shared=broadcast_state,
                settings=settings,
                epoch=epoch,
                shards=shards,
            )
            state += (
                vectors.total(
                    map_batches(sorted_df, train_fn, vectors.SPARSE_BLOCKS_SCHEMA),
                    state.shape,
                )
                / shards
            )
            broadcast_state.destroy()
    weights = settings.weights(*state, settings.epochs)
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0])


def score(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text. Texts with no words get the bias-only score."""
    return docs.withColumn(
        "score", _score_toxicity(docs.sparkSession, model, text_column)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that score above `threshold`. By default, an untrained model drops no rows."""
    return docs.filter(
        _score_toxicity(docs.sparkSession, model, text_column) <= threshold
    )


def _score_toxicity(
    spark: SparkSession, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        ToxicityModel(model.slots, model.weights)
    )
    return apply_arrow_udf(
        lambda texts: broadcast_model.value.probabilities(texts),
        sanitize_text(text_column),
        "double",
    )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    return materialize(
        labels.toDF("id", "label")
        .withColumn("label", col("label").cast("int"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _iter_feature_slots(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_hashes = words.fingerprints()
    num_texts = len(words.counts)
    yield np.arange(num_texts), np.full(num_texts, _BIAS_SLOT)
    yield words.owners, hash_to_slot(word_hashes, _WORD_SLOTS)
    for gap in _PAIR_GAPS:
        in_bounds = words.remaining > gap
        pair_hashes = chain(word_hashes + gap, roll_left(word_hashes, gap))[in_bounds]
        yield words.owners[in_bounds], _WORD_SLOTS + hash_to_slot(
            pair_hashes, _PAIR_SLOTS
        )


def _extract_features(
    words: Words, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, slot) pairs. Features record presence, not counts."""
    packed_keys = []
    for text_indices, slots in _iter_feature_slots(words):
        selected = slice(None) if slot_mask is None else slot_mask[slots]
        packed_keys.append(text_indices[selected] << 32 | slots[selected])
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = packed_keys[runs(packed_keys)[0]]
    return packed_keys >> 32, packed_keys & (2**32 - 1)


def _get_feature_values(slots: np.ndarray) -> np.ndarray:
    is_pair = (slots >= _WORD_SLOTS) & (slots < _BIAS_SLOT)
    return np.where(is_pair, np.float32(_PAIR_VALUE), np.float32(1))


def _train_shard(
    batches: Batches,
    shared: Broadcast,
    settings: TrainingOptions,
    epoch: int,
    shards: int,
) -> Batches:
    """Run FTRL over a shard, one example at a time, and yield the state delta."""
    active_slots, initial_state = shared.value
    state = np.zeros((2, _TOTAL_SLOTS), np.float32)
    state[:, active_slots] = initial_state
    z_by_slot, sqrt_n_by_slot = state
    for batch in slice_batches(batches, "text"):
        text_indices, all_slots = _extract_features(split_terms(batch["text"]))
        bounds = runs(text_indices)[0][1:]
        examples = zip(
            np.split(all_slots, bounds),
            np.split(_get_feature_values(all_slots), bounds),
        )
        for (slots, values), label in zip(examples, batch["label"].to_pylist()):
            z = z_by_slot[slots]
            sqrt_n = sqrt_n_by_slot[slots]
            weights = settings.weights(z, sqrt_n, epoch)
            gradient = shards * (_sigmoid(weights @ values) - label) * values
            new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            z_by_slot[slots] = (
                z + gradient - (new_sqrt_n - sqrt_n) / settings.rate * weights
            )
            sqrt_n_by_slot[slots] = new_sqrt_n
    state[:, active_slots] -= initial_state
    yield vectors.to_sparse_blocks(state)
