"""Units for measuring the length of a repeated passage: bytes or words.

Both classes convert the texts in `data`, delimited by `offsets`, into symbol sequences delimited by
their own `offsets` attribute. `hashes` are consistent across tasks. `numbers` are collision-free
symbol ids less than `alphabet`, but are only comparable among texts that were encoded together.
"""

import numpy as np
import xxhash

from airtally.llm.arrays import to_binary_array


class ByteSymbols:
    BYTES_AT_ONCE = 1 << 23

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.hashes = self.numbers = data
        self.offsets, self.alphabet = offsets, 256

    @staticmethod
    def anchor_choices(window_length: int) -> int:
        """Return the number of possible start positions for a window's initial anchor."""
        return window_length * 9 // 25 + 1

    def byte_ranges(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges from `start` to `end` into byte ranges in the data."""
        return start, end


class WordSymbols:
    """Words delimited by ASCII whitespace. The kind and amount of whitespace are ignored."""

    BYTES_AT_ONCE = 1 << 21

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        boundaries = np.append(np.column_stack([self._starts, self._ends]), len(data))
        words = (
            to_binary_array(data, boundaries)
            .take(np.arange(0, len(boundaries) - 1, 2))
            .dictionary_encode()
        )
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        self.numbers = words.indices.to_numpy()
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.numbers
        ]
        self.offsets = np.searchsorted(self._starts, offsets)
        self.alphabet = len(vocabulary)

    @staticmethod
    def anchor_choices(window_length: int) -> int:
        return window_length // 2 + 1

    def byte_ranges(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[start], self._ends[end - 1]


SymbolUnit = type[ByteSymbols | WordSymbols]
