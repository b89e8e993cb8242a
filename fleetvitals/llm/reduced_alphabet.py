"""Encode words and their full one-edit neighbourhoods as integer keys over a reduced alphabet.

This follows Boytsov, "Indexing Methods for Approximate Dictionary Searching" (2011). Characters are hashed to a small
set of symbols. Words at edit distance 1 stay within distance 1, and a neighbourhood has only a few members per
position instead of one for every Unicode character.

A key combines the polynomial hash of a reduced word with its length. An edit updates the hash with simple arithmetic,
so generating a neighbourhood is linear in the word length. Keys of long words overflow, which can only add
false-positive candidates.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

MIN_SYMBOLS = 2

# Beyond this length, even the smallest alphabet has more reduced words than the key space can hold.
MAX_SIZED_LENGTH = 64

_GOLDEN_RATIO = np.uint32(2654435769)
_KEYS_PER_STEP = 1 << 20
_PARITY_BITS = 24


@dataclass(frozen=True)
class Alphabets:
    """Reduced alphabet size for each word length. Short words need a larger alphabet to limit collisions."""

    sizes: Mapping[int, int]

    @classmethod
    def for_vocabulary(
        cls, counts_by_length: Mapping[int, int], keys_per_word: float, max_symbols: int
    ) -> "Alphabets":
        """Choose the smallest alphabet for each length that gives ``keys_per_word`` possible keys per vocabulary word."""
        required_sizes = {
            length: np.ceil((n * keys_per_word) ** (1 / length))
            for length, n in counts_by_length.items()
            if length
        }
        return cls(
            {
                length: int(np.clip(size, MIN_SYMBOLS, max_symbols))
                for length, size in required_sizes.items()
            }
        )

    def own_keys(self, code_points: np.ndarray) -> np.ndarray:
        """Return the key of the unedited word in each row of code points."""
        length = code_points.shape[1]
        return _encode_key(self._reduced(code_points, length).heads[:, -1], length)

    def neighbour_keys(self, code_points: np.ndarray) -> np.ndarray:
        """Return the keys of all deletions, substitutions and insertions for each row. May contain duplicates."""
        length = code_points.shape[1]
        shorter, same_length, longer = (
            self._reduced(code_points, length + delta) for delta in (-1, 0, 1)
        )
        neighbours = [
            _encode_key(shorter.deletions(), length - 1),
            _encode_key(same_length.replacements(), length),
            _encode_key(longer.insertions(), length + 1),
        ]
        return np.concatenate(
            [keys.reshape(len(code_points), -1) for keys in neighbours], axis=1
        )

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices, code points) for batches of equal-length words, sized to bound the number of neighbour keys."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            batch_size = max(
                _KEYS_PER_STEP // (2 * (length + 1) * self._size(length)), 1
            )
            for start in range(0, len(indices), batch_size):
                batch_indices = indices[start : start + batch_size]
                joined = "".join(words[i] for i in batch_indices.tolist())
                yield batch_indices, np.frombuffer(
                    joined.encode("utf-32-le"), "<u4"
                ).reshape(len(batch_indices), length)

    def _size(self, length: int) -> int:
        return self.sizes.get(length, MIN_SYMBOLS)

    def _reduced(self, code_points: np.ndarray, length: int) -> "_ReducedWords":
        """Map words to the alphabet for ``length``, the length of the words they will be compared with."""
        return _ReducedWords(
            _hash_to_symbols(code_points, self._size(length)), self._size(length)
        )


def compute_letter_parity(code_points: np.ndarray) -> np.ndarray:
    """Return a bitmask per row of the hash buckets with an odd character count. One edit flips at most two bits."""
    return np.bitwise_xor.reduce(
        1 << _hash_to_symbols(code_points, _PARITY_BITS), axis=1
    )


class _ReducedWords:
    """Polynomial hashes of symbol rows, first symbol least significant. ``heads``/``tails`` hold prefix/suffix sums."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        # An odd base is invertible modulo 2**64, so overflow loses no symbol's contribution and suffixes can shift down.
        self._base = n_symbols | 1
        powers = np.cumulative_prod(
            np.full(symbols.shape[1], self._base), include_initial=True
        )
        self._fillers = powers[:, None] * np.arange(n_symbols)
        self.heads = np.cumulative_sum(
            symbols * powers[:-1], axis=1, include_initial=True
        )
        self.tails = self.heads[:, -1:] - self.heads

    def deletions(self) -> np.ndarray:
        inverse = np.uint64(pow(self._base, -1, 1 << 64)).astype(np.int64)
        return self.heads[:, :-1] + self.tails[:, 1:] * inverse

    def replacements(self) -> np.ndarray:
        """Hash every substitution, including a symbol with itself, since many characters map to the same symbol."""
        return (self.heads[:, :-1] + self.tails[:, 1:])[:, :, None] + self._fillers[:-1]

    def insertions(self) -> np.ndarray:
        return (self.heads + self.tails * self._base)[:, :, None] + self._fillers


def _hash_to_symbols(code_points: np.ndarray, n_symbols: int) -> np.ndarray:
    return (code_points * _GOLDEN_RATIO).astype(np.int64) * n_symbols >> 32


def _encode_key(hashes: np.ndarray, length: int) -> np.ndarray:
    return hashes * (MAX_SIZED_LENGTH + 1) + length
