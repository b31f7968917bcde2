"""Task-local shingling, MinHash signatures and exact Jaccard comparison of small groups of sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from labelgrove.errors import LabelgroveError
from labelgrove.llm.batches import (
    TextSegments,
    split_into_lists,
    as_numpy,
    to_struct_array,
    matrix_to_list_array,
    factorize,
)

SIGNATURE_LENGTH = 128
SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: array<int>>"
PROFILE_TYPE = (
    "struct<n_shingles: bigint, reach: bigint, sure_from: bigint, rare: array<bigint>>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum number of shingles hashed or compared in one matrix operation.
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partitioning settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``. A
    pair exactly at the threshold is found with probability at least ``recall`` even at maximum tree depth, and with
    much higher probability in typical shallow leaves. There are no false positives. Nodes with at most ``leaf_size``
    documents are not split. A task compares one or two blocks, each limited to roughly ``block_documents`` documents
    and ``block_shingles`` shingles.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 128
    block_documents: int = 1000
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise LabelgroveError(
                "the threshold must be above 0 and at most 1, and a shingle a word or more"
            )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = TextSegments.words(pc.ascii_lower(texts))
    vocabulary = as_numpy(words.distinct.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text to fill out short ones and keep shingles from crossing text boundaries.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = word_hashes[
        words.codes
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = (shingles ^ padded[offset : offset - width]) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    starts = np.cumsum(words.counts + width) - (words.counts + width)
    sizes = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    return [
        _deduplicate_sorted(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sketch(texts: pa.Array, width: int, seed: int) -> pa.Array:
    """Return the size, digest and MinHash signature of each text's shingle set. Equal sets have equal digests."""
    sets = compute_shingle_sets(texts, width)
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = np.random.default_rng(seed).integers(
        0, 2**32, (SIGNATURE_LENGTH, 1), np.uint32
    ) | np.uint32(1)
    signatures = np.full((len(sets), SIGNATURE_LENGTH), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _COLUMN_BATCH_SIZE):
            permuted = permutations * shingles[
                start : start + _COLUMN_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        signature=matrix_to_list_array(signatures.view(np.int32)),
    )


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Link sets with Jaccard similarity >= ``threshold`` and return the smallest index in each set's component."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    intersections = _intersection_sizes(sets, sizes)
    cluster_ids = np.where(sizes > 0, -1, np.arange(len(sets)))
    for start in range(len(sets)):
        stack = [start] if cluster_ids[start] < 0 else []
        cluster_ids[stack] = start
        while stack:
            overlap = intersections[index := stack.pop()].astype(np.int64)
            is_similar = threshold.denominator * overlap >= threshold.numerator * (
                sizes[index] + sizes - overlap
            )
            neighbours = np.flatnonzero(is_similar & (cluster_ids < 0))
            cluster_ids[neighbours] = start
            stack.extend(neighbours)
    return cluster_ids


def compute_core_profiles(
    sets: list[np.ndarray],
    n_anchors: int,
    needs_profile: np.ndarray,
    threshold: Fraction,
) -> pa.Array:
    """Profile each selected set against the core: the shingles in more than half of the first ``n_anchors`` sets.

    At threshold ``p / q``, sets of sizes ``m`` and ``n`` match if ``(p + q) * overlap >= p * (m + n)``. A set of size
    ``n`` containing ``n_core`` core shingles has ``reach = (p + q) * n_core - p * n``. On core shingles alone, it can
    match only sets with ``p * m <= reach``, and a match is guaranteed if the two ``reach`` values sum to at least
    ``sure_from``. ``rare`` holds the smallest few non-core shingles for prefix filtering: matching sets that share any
    non-core shingle also share one in ``rare``.
    """
    p, q = threshold.as_integer_ratio()
    anchor_shingles, counts = np.unique(
        np.concatenate([sets[0][:0], *sets[: n_anchors * needs_profile.any()]]),
        return_counts=True,
    )
    core = anchor_shingles[2 * counts > n_anchors]
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    non_core = [
        np.setdiff1d(shingles, core, assume_unique=True) if selected else shingles[:0]
        for shingles, selected in zip(sets, needs_profile)
    ]
    prefixes = [
        shingles[: size * (q - p) // q + 1] for shingles, size in zip(non_core, sizes)
    ]
    fields = {
        "n_shingles": sizes,
        "reach": (p + q) * (sizes - list(map(len, non_core))) - p * sizes,
        "sure_from": np.full(len(sets), (p + q) * len(core)),
        "rare": split_into_lists(
            np.concatenate(prefixes).view(np.int64), np.array(list(map(len, prefixes)))
        ),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(~needs_profile)
    )


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Shingles that occur in a single set are skipped, so only the off-diagonal entries are valid.
    """
    codes = factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]

    intersections = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, n_columns := is_shared.sum(), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
