"""Shifted Hilbert curves over random projections of a vector space."""

from dataclasses import dataclass, replace

import numpy as np

_NUM_AXES = 16
_BITS_PER_AXIS = 8
# Half-width of a curve's grid and maximum shift of its centre, in standard deviations of a projection.
_GRID_HALF_WIDTH = 4.0
_MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int = _BITS_PER_AXIS) -> np.ndarray:
    """Return the Hilbert index of each cell as big-endian bytes, given a uint8 array of shape ``(axes, points)``.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8(2**level - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.unpackbits(axes[None], axis=0)[8 - bits :].reshape(
        bits * len(axes), -1
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


@dataclass(frozen=True)
class Curves:
    """Hilbert curve orderings that tend to place vectors with large inner products close together.

    An extra coordinate maps all vectors onto the unit sphere, reducing maximum inner product search to
    nearest neighbour search. Each curve covers its own randomly rotated and shifted grid. A *position*
    on a curve is a rank among the sampled rows, so equal ranges hold about the same number of rows.
    """

    max_norm: float
    projections: np.ndarray
    origins: np.ndarray
    milestones: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
        num_curves: int,
        seed: int,
    ) -> "Curves":
        """Generate ``num_curves`` random curves and scale them to a sample of the rows."""
        rng = np.random.default_rng(seed)
        points = _project_to_unit_sphere(vectors, max_norm)
        dim = points.shape[1]
        rotations = np.linalg.qr(
            rng.standard_normal((num_curves, max(dim, _NUM_AXES), _NUM_AXES))
        ).Q[:, :dim]
        std_devs = np.array([(points @ rotation).std(axis=0) for rotation in rotations])
        projections = rotations / np.maximum(std_devs, 1e-6)[:, None]
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (num_curves, _NUM_AXES))
        curves = cls(
            max_norm,
            projections,
            points.mean(axis=0) @ projections + shifts - _GRID_HALF_WIDTH,
        )
        return replace(
            curves,
            milestones=tuple(
                np.sort(curves._keys(i, ids, points)) for i in range(num_curves)
            ),
        )

    def place_rows(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return positions of shape ``(curves, rows)``. Ties within a cell break by id to spread out duplicates."""
        return self._positions(ids, _project_to_unit_sphere(vectors, self.max_norm))

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Return positions of shape ``(curves, queries)``. Each query sorts just before the rows in its cell."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        points = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        return self._positions(np.full(len(points), np.iinfo(np.int64).min), points)

    def _positions(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(sample_keys, self._keys(i, ids, points))
                for i, sample_keys in enumerate(self.milestones)
            ]
        )

    def _keys(self, curve_idx: int, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        cells = (points @ self.projections[curve_idx] - self.origins[curve_idx]) * (
            2**_BITS_PER_AXIS / (2 * _GRID_HALF_WIDTH)
        )
        hilbert_bytes = hilbert_keys(
            cells.T.clip(0, 2**_BITS_PER_AXIS - 1).astype(np.uint8, order="C")
        )
        id_bytes = (
            (ids.view(np.uint64) ^ np.uint64(2**63))
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        keys = np.ascontiguousarray(np.hstack([hilbert_bytes, id_bytes]))
        return keys.view(f"S{keys.shape[1]}").ravel()


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])
