"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection, column by column.

See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012). The strings are right-aligned. Each pass reads one column of symbols and the
partial BWT and longest common prefix (LCP) arrays, inserts one more suffix per string, and writes
the arrays back. All file I/O is sequential, and suffixes are never compared directly.
"""

import io
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np

# Sentinel that precedes the first symbol of every string. Input symbols are renumbered from 1.
_START_SYMBOL = 0


class WorkFiles(NamedTuple):
    columns: BinaryIO
    bwt: BinaryIO
    lcp: BinaryIO


@contextmanager
def work_files(folder: str | None) -> Iterator[WorkFiles]:
    """Yield temp files in `folder` that are deleted on exit, or in-memory buffers if it is unset."""
    with ExitStack() as stack:
        streams = [
            stack.enter_context(
                tempfile.TemporaryFile(dir=folder) if folder else io.BytesIO()
            )
            for _ in WorkFiles._fields
        ]
        yield WorkFiles(*streams)


def build_bwt_lcp(
    strings: Sequence[np.ndarray], files: WorkFiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's preceding symbol (BWT) and its LCP with the previous suffix.

    `strings` are arrays of small non-negative integers. Their empty suffixes sort first, in input
    order, and no common prefix extends past the end of a string.
    """
    num_strings = len(strings)
    max_length = max(map(len, strings))
    symbol_dtype = _write_columns(strings, files.columns)
    lcp_dtype = np.min_scalar_type(max_length)

    def read_next_column() -> np.ndarray:
        return np.frombuffer(
            files.columns.read(num_strings * symbol_dtype.itemsize), symbol_dtype
        )

    bwt = read_next_column()
    lcp = np.zeros(num_strings + 1, lcp_dtype)
    string_ids = rows = np.flatnonzero(bwt != _START_SYMBOL)
    for _ in range(max_length):
        bwt = _round_trip_through_file(files.bwt, bwt)
        lcp = _round_trip_through_file(files.lcp, lcp)
        bwt, lcp, rows, string_ids = _insert_column(
            bwt, lcp, rows, string_ids, read_next_column()
        )
    return bwt, lcp[:-1]


def _write_columns(strings: Sequence[np.ndarray], file: BinaryIO) -> np.dtype:
    """Write the right-aligned strings column by column, last column first, and return the dtype."""
    matrix = np.full(
        (len(strings), max(map(len, strings)) + 1), _START_SYMBOL, np.uint32
    )
    for row, string in zip(matrix, strings):
        row[: len(string)] = string[::-1] + np.uint32(1)
    symbol_ranks = np.cumsum(np.bincount(matrix.ravel()) > 0) - 1
    symbol_dtype = np.min_scalar_type(symbol_ranks[-1])
    file.seek(0)
    file.write(symbol_ranks.astype(symbol_dtype).take(matrix.T).tobytes())
    file.seek(0)
    return symbol_dtype


def _round_trip_through_file(file: BinaryIO, values: np.ndarray) -> np.ndarray:
    file.seek(0)
    file.write(values)
    file.seek(0)
    return np.frombuffer(file.read(values.nbytes), values.dtype)


def _insert_column(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    string_ids: np.ndarray,
    column: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Extend the longest inserted suffix of each active string by its preceding symbol.

    Those suffixes are at `rows` (ascending) and belong to `string_ids`. A stable argsort of the BWT
    gives `psi`, the inverse LF mapping: for each row of the next iteration, the row of its suffix
    without the first symbol. The LCP of two adjacent suffixes with the same first symbol is one
    more than the LCP of their `psi` rows.
    """
    psi = np.argsort(bwt, kind="stable")
    is_active_row = np.zeros(len(bwt), bool)
    is_active_row[rows] = True
    inserted = np.flatnonzero(is_active_row.take(psi, mode="clip"))
    string_ids = string_ids[np.searchsorted(rows, psi[inserted])]

    changed = np.concatenate([inserted, inserted[inserted < len(bwt) - 1] + 1])
    prev_rows = psi[changed - 1]
    curr_rows = psi[changed]
    same_first_symbol = (bwt[prev_rows] == bwt[curr_rows]) & (changed > 0)
    lcp_updates = np.zeros(len(changed), lcp.dtype)
    lcp_updates[same_first_symbol] = 1 + _range_minima(
        lcp, prev_rows[same_first_symbol] + 1, curr_rows[same_first_symbol] + 1
    )

    num_active = len(rows)
    rows = inserted + num_active
    symbols = column[string_ids]
    is_existing = np.ones(len(lcp) + num_active, bool)
    is_existing[rows] = False
    next_bwt = np.empty(len(is_existing) - 1, bwt.dtype)
    next_lcp = np.empty(len(is_existing), lcp.dtype)
    next_bwt[is_existing[:-1]], next_bwt[rows] = bwt, symbols
    next_lcp[is_existing], next_lcp[changed + num_active] = lcp, lcp_updates
    still_active = symbols != _START_SYMBOL
    return next_bwt, next_lcp, rows[still_active], string_ids[still_active]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each range's minimum, processing right to left so `reduceat` skips the gaps between them."""
    order = np.argsort(-starts)
    bounds = np.empty(2 * len(order), np.intp)
    bounds[0::2], bounds[1::2] = starts[order], ends[order]
    minima = np.empty(len(order), values.dtype)
    minima[order] = np.minimum.reduceat(values, bounds)[0::2]
    return minima


def longest_match_lengths(
    strings: Sequence[np.ndarray], files: WorkFiles
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also occurs at another position.

    Entry `[i, n]` refers to the suffix made of the last `n` symbols of string `i`.
    """
    bwt, lcp = build_bwt_lcp(strings, files)
    max_neighbour_lcp = np.maximum(lcp, np.roll(lcp, -1))
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    lengths = np.array([len(string) for string in strings])
    match_lengths = np.empty((lengths.max() + 1, len(strings)), lcp.dtype)
    rows = np.arange(len(strings))
    for column in match_lengths:
        column[:], rows = max_neighbour_lcp[rows], lf_mapping[rows]
    return np.where(
        np.arange(len(match_lengths)) <= lengths[:, None], match_lengths.T, 0
    )
