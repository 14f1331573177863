"""Exact arithmetic on integer vectors stored as bit planes.

Plane p holds bit p of every component, packed 64 components per word. Components use two's complement,
so the last plane has weight ``-2**p`` and all others ``2**p``. A dot product is then the sum, over all
pairs of planes, of their weights times the popcount of their AND. Plane arrays have the axes
(plane, word, vector).
"""

from itertools import product

import numpy as np
import pyarrow as pa

from gapatlas.llm.batches import binary_array, raw_bytes

WORD_BITS = 64


def pack_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack the rows of a matrix into the fewest bit planes that can represent every component."""
    n_planes = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WORD_BITS)))
    bits = ((padded >> plane & 1).astype(np.uint8) for plane in range(n_planes))
    return np.stack(
        [
            np.packbits(plane, axis=1, bitorder="little").view(np.uint64).T
            for plane in bits
        ]
    )


def unpack_planes(planes: np.ndarray, dimensions: int) -> np.ndarray:
    """Unpack bit planes into an integer matrix. Inverse of ``pack_planes``."""
    plane_bytes = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint8)
    sign_plane, *value_planes = np.unpackbits(
        plane_bytes, axis=2, count=dimensions, bitorder="little"
    )[::-1]
    vectors = -sign_plane.astype(np.int64)
    for bits in value_planes:
        vectors = vectors << 1 | bits
    return vectors


def planes_to_column(planes: np.ndarray) -> pa.Array:
    """Serialize each vector's planes to a binary column, least significant plane first."""
    n_planes, n_words, n_vectors = planes.shape
    return binary_array(
        planes.transpose(2, 0, 1).ravel(), np.arange(n_vectors + 1) * n_planes * n_words
    )


def planes_from_column(column: pa.Array, dimensions: int) -> np.ndarray:
    """Deserialize any rows written by ``planes_to_column``, sign-extending vectors that have fewer planes."""
    n_words = -(-dimensions // WORD_BITS)
    data, offsets = raw_bytes(column)
    starts = offsets // (8 * n_words)
    indices = np.minimum(
        starts[:-1] + np.arange(np.diff(starts).max(initial=1))[:, None], starts[1:] - 1
    )
    return np.ascontiguousarray(
        data.view(np.uint64).reshape(-1, n_words)[indices].transpose(0, 2, 1)
    )


def dot_products(left: np.ndarray, right: np.ndarray, dtype: type) -> np.ndarray:
    """Compute the dot products of two plane arrays as ``dtype``. Their vector axes must be broadcastable."""
    counts = np.zeros(
        (
            len(left) + len(right) - 1,
            *np.broadcast_shapes(left.shape[2:], right.shape[2:]),
        ),
        np.int32,
    )
    for (i, left_plane), (j, right_plane) in product(enumerate(left), enumerate(right)):
        accumulate = (
            np.subtract if (i == len(left) - 1) != (j == len(right) - 1) else np.add
        )
        for left_word, right_word in zip(left_plane, right_plane):
            accumulate(
                counts[i + j],
                np.bitwise_count(left_word & right_word),
                out=counts[i + j],
            )
    return sum(count.astype(dtype) << power for power, count in enumerate(counts))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the (vector, centroid) matrix of squared distances, using Python integers if int64 could overflow."""
    upper_bound = vectors.shape[1] * WORD_BITS * 4 ** max(len(vectors), len(centroids))
    dtype = np.int64 if upper_bound < 2**63 else object
    cross_terms = dot_products(vectors[..., None], centroids[:, :, None], dtype)
    return (
        dot_products(vectors, vectors, dtype)[:, None]
        - 2 * cross_terms
        + dot_products(centroids, centroids, dtype)
    )
