"""Split texts into fragments by minimizer, so that identical windows always get the same anchor.

A *window* is any `window_length` consecutive symbols of one text. Its *anchor* (minimizer) is the
k-gram of `anchor_length` symbols with the minimum hash, which depends only on the window's content.
A *fragment* is a run of consecutive windows with the same anchor. See Schleimer, Wilkerson and
Aiken, "Winnowing" (2003).
"""

from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import run_start_mask, concat_ranges

_WINDOW_BATCH_SIZE = 1 << 15

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class FragmentBounds(NamedTuple):
    """Parallel arrays of each fragment's source text index, range in the data, and anchor hash.

    `anchor_at` is the anchor's offset in the fragment, or -1 if it occurs more than once.
    """

    source: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


def cut(
    data: np.ndarray, offsets: np.ndarray, window_length: int, anchor_length: int
) -> FragmentBounds:
    """Split the texts delimited by `offsets` into fragments. Each window belongs to exactly one."""
    if len(data) < window_length:
        return FragmentBounds(*(np.empty(0, np.int64) for _ in FragmentBounds._fields))
    kgrams_per_window = window_length - anchor_length + 1
    num_windows = len(data) - window_length + 1
    batches = [
        _scan(data, i, window_length, anchor_length)
        for i in range(0, num_windows, _WINDOW_BATCH_SIZE)
    ]
    change_points, run_hashes, match_positions, match_hashes = map(
        np.concatenate, zip(*batches)
    )

    run_starts = np.sort(
        np.concatenate([change_points, offsets[offsets < num_windows]])
    )
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], num_windows),
        offsets[text_indices + 1] - window_length + 1,
    )
    # Only repetitive text has the same anchor for more than `kgrams_per_window` consecutive windows.
    fragments_per_run = np.maximum(0, -((run_starts - run_ends) // kgrams_per_window))
    run_ids = np.repeat(np.arange(len(run_starts)), fragments_per_run)
    starts = run_starts[run_ids] + kgrams_per_window * concat_ranges(
        np.zeros_like(fragments_per_run), fragments_per_run
    )
    ends = np.minimum(starts + kgrams_per_window, run_ends[run_ids]) + window_length - 1
    anchor_hashes = run_hashes[np.searchsorted(change_points, starts, "right") - 1]

    unique_hashes, hash_ids = np.unique(
        np.concatenate([anchor_hashes, match_hashes]), return_inverse=True
    )
    base_keys, match_keys = np.split(hash_ids * len(data), [len(anchor_hashes)])
    match_keys = np.sort(match_keys + match_positions)
    match_keys = match_keys[run_start_mask(match_keys)]
    first_match = np.searchsorted(match_keys, base_keys + starts)
    is_unique = (
        np.append(match_keys, len(unique_hashes) * len(data))[first_match + 1]
        > base_keys + ends - anchor_length
    )
    anchor_offsets = np.where(
        is_unique, match_keys[first_match] - base_keys - starts, -1
    )
    return FragmentBounds(
        text_indices[run_ids],
        starts,
        ends,
        anchor_hashes.view(np.int64),
        anchor_offsets,
    )


def _scan(
    data: np.ndarray, start: int, window_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Find the anchors for the batch of windows beginning at `start`.

    Returns the positions where the anchor changes, the new anchor hash at each of them, and the
    positions and hashes of all anchor occurrences.
    """
    overlap = min(start, 1)
    hashes = _rolling_hashes(
        data[start - overlap : start + _WINDOW_BATCH_SIZE + window_length - 1],
        anchor_length,
    )
    min_hashes = hashes
    for step in _doubling_steps(window_length - anchor_length + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    change_points = np.flatnonzero(run_start_mask(min_hashes))
    anchor_hashes = np.sort(min_hashes[change_points])
    positions = np.flatnonzero(hashes <= anchor_hashes[-1])
    positions = positions[
        anchor_hashes[np.searchsorted(anchor_hashes, hashes[positions])]
        == hashes[positions]
    ]
    change_points = change_points[overlap:]
    return (
        change_points + start - overlap,
        min_hashes[change_points],
        positions + start - overlap,
        hashes[positions],
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` symbols at every offset. Collisions affect performance, not correctness."""
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length), 1):
        combined = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 3**level, 1 << 64))
        hashes = np.add(combined, hashes[step:], out=combined)
    return np.multiply(hashes, np.uint64(_HASH_MULTIPLIER), out=hashes)


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a span from 1 to `width` by merging it with its shifted copy."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
