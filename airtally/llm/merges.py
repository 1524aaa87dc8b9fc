"""Apply a BPE merge list as a byte-to-token transducer with bounded lookahead.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023). Later bytes in a word can
change earlier tokens only through a chain of merges of increasing rank, so the merge list bounds
how far back a change can propagate. Tokens before that bound are stable and can be emitted. The
transducer is vectorised across words, with one lane per word.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from airtally.llm.arrays import sizes_to_offsets, run_start_mask, concat_ranges

_NO_MERGE = np.iinfo(np.uint32).max


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], token_lengths: Sequence[int]
) -> int:
    """Return the number of bytes that must follow a token before no later byte can change it.

    `max_lookback` tracks how far before the last byte read an unstable token can start. If the
    right side of a merge is unstable, so is its left side and any token later built from that side.
    """
    max_lookback = [1] * len(token_lengths)
    for left, right, merged in merges:
        max_lookback[left] = max(
            max_lookback[left], token_lengths[left] + max_lookback[right]
        )
        max_lookback[merged] = max(max_lookback[merged], max_lookback[left])
    return max(max_lookback)


class MergeTransducer:
    """Encodes words using `merges`, a list of (left, right, merged) token ids in rank order.

    `inner` and `final` map each byte to its token id inside a word and at the end of a word.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        inner: Sequence[int],
        final: Sequence[int],
    ):
        self._size = 1 + max([*inner, *final, *(merged for *_, merged in merges)])
        token_lengths = [0] * self._size
        for token in (*inner, *final):
            token_lengths[token] = 1
        for left, right, merged in merges:
            if (
                not token_lengths[left]
                or not token_lengths[right]
                or token_lengths[merged]
            ):
                raise ValueError(
                    "every token must be made once, and before any merge uses it"
                )
            token_lengths[merged] = token_lengths[left] + token_lengths[right]
        self.lookahead = compute_lookahead(merges, token_lengths)
        # Maximum bytes per lane, large enough that each step finalises at least half of them.
        self.window = 2 * (self.lookahead + max(token_lengths))
        left, right, self._joined = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * self._size + right)
        self._widths, self._inner, self._final = map(
            np.array, (token_lengths, inner, final)
        )

    def run(
        self, data: np.ndarray, offsets: np.ndarray, last_is_partial: bool = False
    ) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Encode the non-empty words delimited by `offsets` into token ids and per-word offsets.

        The third return value holds the last word's pending bytes if that word is incomplete.
        """
        token_at = np.full(len(data), -1, np.int32)
        cursors = offsets[:-1].copy()
        word_ends = offsets[1:]
        active_lanes = np.arange(len(word_ends))
        while len(active_lanes):
            window_ends = np.minimum(
                cursors[active_lanes] + self.window, word_ends[active_lanes]
            )
            is_complete = (window_ends == word_ends[active_lanes]) & ~(
                last_is_partial & (active_lanes == len(word_ends) - 1)
            )
            lane_sizes = window_ends - cursors[active_lanes]
            positions = concat_ranges(cursors[active_lanes], lane_sizes)
            symbols = self._inner.take(data[positions])
            final_indices = np.cumsum(lane_sizes)[is_complete] - 1
            symbols[final_indices] = self._final.take(data[positions[final_indices]])
            tokens = self._merge(symbols, lane_sizes)
            if not is_complete.all():
                stable_ends = np.repeat(
                    np.where(is_complete, window_ends, window_ends - self.lookahead),
                    lane_sizes,
                )
                token_lengths = np.where(tokens < 0, 0, self._widths[tokens])
                is_unstable = positions + token_lengths > stable_ends
                tokens[is_unstable], token_lengths[is_unstable] = -1, 0
                cursors[active_lanes] += np.add.reduceat(
                    token_lengths, sizes_to_offsets(lane_sizes)[:-1]
                )
            token_at[positions] = tokens
            active_lanes = active_lanes[window_ends < word_ends[active_lanes]]
        token_starts = np.flatnonzero(token_at >= 0)
        pending = data[cursors[-1] :].tobytes() if last_is_partial else b""
        return token_at[token_starts], np.searchsorted(token_starts, offsets), pending

    def _merge(self, symbols: np.ndarray, lane_sizes: np.ndarray) -> np.ndarray:
        """Merge the lowest-rank pair in each lane until no merge applies.

        Returns an array with each token's id at its start position and -1 elsewhere.
        """
        tokens, positions = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lane_sizes):
            lane_offsets = sizes_to_offsets(lane_sizes)
            ranks[lane_offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, lane_offsets[:-1])
            target_ranks = np.repeat(min_ranks, lane_sizes)
            is_active = target_ranks != _NO_MERGE
            matches = np.flatnonzero((ranks == target_ranks) & is_active)
            # Pairs overlap in a run like `aaa`, so only every other one is merged.
            run_start = np.maximum.accumulate(
                matches * run_start_mask(matches - np.arange(len(matches)))
            )
            matches = matches[(matches - run_start) & 1 == 0]
            tokens[positions.take(matches)] = self._joined.take(ranks.take(matches))
            tokens[positions.take(matches + 1)] = -1
            is_active[matches + 1] = False
            is_merged = np.zeros(len(is_active), bool)
            is_merged[matches] = True

            lane_sizes = np.add.reduceat(is_active, lane_offsets[:-1])[
                min_ranks != _NO_MERGE
            ]
            active_indices = np.flatnonzero(is_active)
            positions, ranks = positions.take(active_indices), ranks.take(
                active_indices
            )
            merged_indices = np.flatnonzero(is_merged.take(active_indices))
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            pairs = (
                tokens.take(positions.take(stale_indices + side, mode="wrap"))
                for side in (0, 1)
            )
            ranks[stale_indices] = self._ranks(*pairs)
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * np.int64(self._size) + right).astype(
            np.uint32
        )
