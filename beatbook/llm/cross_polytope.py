"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash randomly rotates a vector and returns the nearest cross-polytope vertex: the axis with the largest absolute
coordinate, and its sign. The rotation is approximated by three rounds of sign flips and a fast Hadamard transform.
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
# Short vectors are padded to this dimension so that each hash has enough vertices.
_MIN_DIMENSION = 64
# Number of nearest vertices per hash to consider when probing.
_N_VERTICES = 5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` independent tables, each using ``hashes`` hash functions and ``probes`` probes per vector.

    The defaults give over 99% recall at cosine similarity 0.93 in 64 dimensions, and more for closer pairs. Each
    additional hash makes buckets a hundred times smaller and requires about twice as many tables.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 10
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.tables, self.hashes) < 1
            or not 1 <= self.probes <= _N_VERTICES**self.hashes
        ):
            raise ValueError(
                f"need a table, a hash and 1 to {_N_VERTICES}**hashes probes"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes by vector, table and probe. The home bucket comes first, then the likeliest others."""
        n_vectors, dim = vectors.shape
        padded_dim = max(_MIN_DIMENSION, 1 << (dim - 1).bit_length())
        padded = np.zeros((padded_dim, n_vectors), np.float32)
        padded[:dim] = vectors.T
        signs = np.random.RandomState(self.seed).choice(
            np.float32([-1, 1]),
            (self.tables, self.hashes, _ROTATION_ROUNDS, padded_dim),
        )
        return np.stack(
            [self._probe(padded, table_signs) for table_signs in signs], axis=1
        )

    def _probe(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        """Return each vector's lowest-cost bucket codes for one table.

        A bucket's cost is the sum of squared gaps between each of its vertices and that hash's nearest vertex.
        """
        dim, n_vectors = columns.shape
        codes = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for signs in table_signs:
            rotated = rotate(columns, signs).T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :_N_VERTICES]
            coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (coords < 0)
            gaps = np.abs(coords[:, :1]) - np.abs(coords)
            codes = (codes[:, :, None] * (2 * dim + 1) + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + np.square(gaps)[:, None, :]).reshape(
                n_vectors, -1
            )
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, top_probes, axis=1)
            costs = np.take_along_axis(costs, top_probes, axis=1)
        return codes


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors with one sign flip and Hadamard transform per row of ``signs``.

    The vector dimension must be a power of two.
    """
    dim, n_vectors = columns.shape
    for flips in signs:
        columns = columns * (flips[:, None] * dim**-0.5)
        for level in range(dim.bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, n_vectors << level).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns
