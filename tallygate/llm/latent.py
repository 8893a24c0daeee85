"""Latent semantic analysis of passages using a distributed randomised SVD.

The matrix has one row of TF-IDF weights per passage and is never materialized. Each task multiplies
its rows' Gram matrix by a small broadcast matrix, and only the sum of those products is decomposed
(Halko, Martinsson and Tropp, "Finding structure with randomness", SIAM Review 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallygate.llm import vectors
from tallygate.llm.arrays import concat_ranges, runs, hash_to_slot
from tallygate.llm.batches import Batches, map_batches, slice_batches
from tallygate.llm.words import Words, split_terms

MIN_RANK, MAX_RANK = 128, 512
PASSAGE_WORDS = 32
TERM_SLOTS = 2**20
MAX_COLUMNS = 2**15

_MIN_IDF = 0.1
_OVERSAMPLING = 16
_ENTRY_BATCH_SIZE = 1024
_SEED = 0


@dataclass(frozen=True)
class Passages:
    """Word spans and their sparse matrix of sublinear term frequencies, in row-major order."""

    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(
        cls, words: Words, slots: np.ndarray, max_words: int = PASSAGE_WORDS
    ) -> "Passages":
        """Split each text evenly into as few passages as possible. Empty texts produce none."""
        passage_counts = -(-words.counts // max_words)
        relative_starts = (
            concat_ranges(0, passage_counts)
            * words.counts.repeat(passage_counts)
            // passage_counts.repeat(passage_counts)
        )
        starts = words.offsets[:-1].repeat(passage_counts) + relative_starts
        lengths = np.diff(starts, append=len(words))
        cell_keys = np.sort(np.repeat(np.arange(len(starts)) << 32, lengths) | slots)
        run_starts, term_counts = runs(cell_keys)
        cell_keys = cell_keys[run_starts]
        frequencies = 1 + np.log(term_counts, dtype=np.float32)
        return cls(
            starts, lengths, cell_keys >> 32, cell_keys & (2**32 - 1), frequencies
        )

    def __len__(self) -> int:
        return len(self.starts)


def term_slots(fingerprints: np.ndarray) -> np.ndarray:
    """Map term fingerprints to slots in the hashed vocabulary."""
    return hash_to_slot(fingerprints, TERM_SLOTS)


@dataclass(frozen=True)
class LatentSpace:
    """The IDF and `basis` row of each term slot. Row zero is for out-of-vocabulary terms."""

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's TF-IDF vector onto `basis`."""
        return _sparse_product(*self._entries(passages), self.basis, len(passages))

    def gram_product(self, passages: Passages) -> np.ndarray:
        """Compute `A.T @ A @ basis`, where A holds the passages' L2-normalized TF-IDF vectors."""
        all_weights = self.idf.take(passages.slots) * passages.frequencies
        rows, columns, weights = self._entries(passages)
        weights /= np.sqrt(np.bincount(passages.rows, all_weights**2))[rows]
        projected = _sparse_product(rows, columns, weights, self.basis, len(passages))
        sort_order = np.argsort(columns, kind="stable")
        transposed = columns[sort_order], rows[sort_order], weights[sort_order]
        return _sparse_product(*transposed, projected, len(self.basis))

    def _entries(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = self.columns.take(passages.slots)
        in_vocab = np.flatnonzero(columns)
        weights = (
            self.idf.take(passages.slots[in_vocab]) * passages.frequencies[in_vocab]
        )
        return passages.rows[in_vocab], columns[in_vocab], weights


def choose_rank(passage_count: float) -> int:
    """Choose a rank that grows with the passage count, capped so the basis fits in task memory."""
    return min(max(MIN_RANK, math.ceil(6 * math.sqrt(passage_count))), MAX_RANK)


def fit(
    corpus: DataFrame,
    targets: DataFrame,
    rank: int | None = None,
    power_iterations: int = 1,
) -> LatentSpace:
    """Fit the leading right singular vectors of the passages in two DataFrames' `text` columns.

    The space is used to search `corpus` for `targets`, so both get the same total weight. Only
    target terms get a column, since other terms add nothing to a dot product with a target. Beyond
    `MAX_COLUMNS`, terms share columns. The random initial basis is refined on the targets alone,
    which is cheap, and then by `power_iterations` passes over both inputs. `rank` defaults to
    `choose_rank` of the target passage count.
    """
    corpus_counts, target_counts = (
        vectors.total(
            map_batches(df, _count_passages, vectors.SPARSE_BLOCKS_SCHEMA),
            TERM_SLOTS + 1,
        )
        for df in (corpus, targets)
    )
    rank = rank or choose_rank(target_counts[-1])
    frequencies = corpus_counts + target_counts
    idf = np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1)) + _MIN_IDF
    target_slots = np.flatnonzero(target_counts[:-1])
    columns = np.zeros(TERM_SLOTS, np.uint16)
    columns[target_slots] = 1 + np.arange(len(target_slots)) % MAX_COLUMNS
    shape = (1 + min(len(target_slots), MAX_COLUMNS), rank + _OVERSAMPLING)
    space = LatentSpace(
        idf, columns, _orthonormalize(np.random.default_rng(_SEED).normal(size=shape))
    )
    if not len(target_slots):
        return space

    product = _mean_gram_product(targets, space, target_counts[-1])
    for _ in range(max(1, power_iterations)):
        space = replace(space, basis=_orthonormalize(product))
        product = _mean_gram_product(targets, space, target_counts[-1])
        product += _mean_gram_product(corpus, space, corpus_counts[-1])
    return replace(
        space, basis=_singular_vectors(space.basis, product)[:, :rank].copy()
    )


def _iter_passages(batches: Batches) -> Iterator[Passages]:
    for batch in slice_batches(batches, "text"):
        words = split_terms(batch["text"])
        yield Passages.of(words, term_slots(words.fingerprints()))


def _count_passages(batches: Batches) -> Batches:
    """Count the passages containing each term. The last element is the total passage count."""
    counts = np.zeros(TERM_SLOTS + 1, np.int64)
    for passages in _iter_passages(batches):
        np.add.at(counts, passages.slots, 1)
        counts[-1] += len(passages)
    yield vectors.to_sparse_blocks(counts)


def _mean_gram_product(
    df: DataFrame, space: LatentSpace, passage_count: float
) -> np.ndarray:
    broadcast_space = df.sparkSession.sparkContext.broadcast(space)
    partial_products_df = map_batches(
        df, partial(_gram_product, shared=broadcast_space), vectors.SPARSE_BLOCKS_SCHEMA
    )
    product = vectors.total(partial_products_df, space.basis.shape)
    broadcast_space.destroy()
    return product / max(passage_count, 1)


def _gram_product(batches: Batches, shared: Broadcast) -> Batches:
    product = np.zeros(shared.value.basis.shape)
    for passages in _iter_passages(batches):
        product += shared.value.gram_product(passages)
    yield vectors.to_sparse_blocks(product)


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    row_count: int,
) -> np.ndarray:
    """Multiply a row-major sparse matrix by a dense matrix, batching rows by their entry count."""
    product = np.zeros((row_count, 1, dense.shape[1]), np.float32)
    starts, sizes = runs(rows)
    sort_order = np.argsort(sizes)
    for run_start, count in zip(*runs(sizes[sort_order])):
        size = sizes[sort_order[run_start]]
        row_starts = starts[sort_order[run_start : run_start + count]]
        batch_size = max(1, _ENTRY_BATCH_SIZE // size)
        for batch_start in range(0, count, batch_size):
            entries = row_starts[
                batch_start : batch_start + batch_size, None
            ] + np.arange(size)
            gathered = dense.take(columns[entries], axis=0, mode="clip")
            product[rows[entries[:, 0]]] = weights[entries][:, None] @ gathered
    return product[:, 0]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the columns, with the reserved first row set to zero."""
    basis = np.linalg.qr(matrix[1:].astype(np.float64)).Q
    return np.pad(basis, [(1, 0), (0, 0)]).astype(np.float32, order="C")


def _singular_vectors(basis: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Compute Nystrom-approximated eigenvectors of `A.T @ A` from its product with `basis`."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T.astype(np.float64) @ product)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-5
    factor = (
        product @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False).U.astype(np.float32)
