"""Wavelet matrix for storing the token ids of one shard.

See Claude et al., "The Wavelet Matrix" (2015). Bit plane ``k`` stores the ``k``-th most
significant bit of each symbol, after a stable sort of the symbols by the previous plane's bit.
"""

from collections.abc import Sequence

import numpy as np

from tidemark.llm.batches import sizes_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


class BitVector:
    """Packed bit vector with cumulative popcounts per 512-bit block for rank and select."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed = packed
        padded = np.zeros((size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        padded[: len(packed)] = packed
        self._size = size
        self._blocks = padded.view("<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))
        self.zeros = size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self.packed, count=self._size, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        words = self._blocks[block] << (64 - prefix_lengths).astype(np.uint64)
        ones = self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self._ones_before[:-1]
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map the positions of symbols with the given ``bit`` to positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """Token id sequence that supports access, rank and select queries without decoding.

    Symbols are indices into ``alphabet``, which lists the distinct ids by descending frequency.
    This uses only as many planes as the shard's vocabulary needs and keeps the top ones sparse.
    """

    def __init__(
        self, alphabet: np.ndarray, planes: Sequence[np.ndarray], size: int
    ) -> None:
        self.alphabet = alphabet
        self.planes = [BitVector(packed, size) for packed in planes]
        self.size = size

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty sequence of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[ids], []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little"))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype(ids.dtype), planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, starting from the last."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            reordered = np.empty_like(symbols)
            reordered[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            reordered[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = reordered
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        if token_id not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(token_id, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, token_id: int) -> int:
        """Count all occurrences of ``token_id``."""
        return int(self.rank(token_id, np.array([self.size]))[0])

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the token's positions at the given ranks, which must be less than its count."""
        positions = self._descend(token_id, np.array([0])) + ranks
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token_id):
            positions = plane.descend(bit, positions)
        return positions

    def _path(self, token_id: int) -> list[tuple[BitVector, int]]:
        symbol = int(np.flatnonzero(self.alphabet == token_id)[0])
        msb = len(self.planes) - 1
        return [
            (plane, symbol >> (msb - level) & 1)
            for level, plane in enumerate(self.planes)
        ]
