"""Load a byte-level BPE tokenizer file into lookup tables for encoding and decoding."""

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from airtally.llm.arrays import to_list_array
from airtally.llm.merges import MergeTransducer

# Standard pre-tokenizer patterns: the default if a file specifies none, and one that drops whitespace.
_KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin-1 and typographic punctuation are already in NFC, and are classified identically by all
# Unicode versions and regex engines. Text with any other character falls back to the tokenizer's
# own normaliser and pre-tokenizer.
_UNCOMMON_CHAR_PATTERN = r"[^\t-\r -~¡-ÿ‐-‧]"

# UTF-8 encoded Latin-1 letters with an optional leading space. Both patterns treat this as one word.
_SINGLE_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

# Prefix that distinguishes added tokens from words; this byte never occurs in valid UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"

_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_SPLIT_PRETOKENIZER = dict(
    type="Split",
    pattern={"Regex": _DROP_WHITESPACE_PATTERN},
    behavior="Removed",
    invert=True,
)


def _byte_level_alphabet() -> list[str]:
    """Map each byte to its tokenizer character: itself if visible Latin-1, else U+0100 onwards."""
    extra_code_points = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != 32 for byte in range(256))
    return [
        chr(byte if is_visible else next(extra_code_points))
        for byte, is_visible in enumerate(visible)
    ]


def _steps(section: dict | None, key: str) -> list[dict]:
    return section.get(key, [section]) if section else []


class Vocabulary:
    """Lookup tables and pre-tokenization for a byte-level BPE tokenizer.

    Raises `ValueError` if the file uses anything beyond NFC, lowercasing and a standard pattern.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        normalisers = _steps(config["normalizer"], "normalizers")
        _require_supported(config, normalisers, pre_tokenizers)

        vocab = model["vocab"]
        alphabet = _byte_level_alphabet()
        self._word_end = model["end_of_word_suffix"] or ""
        self.transducer = MergeTransducer(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ],
            [vocab[char] for char in alphabet],
            [vocab[char + self._word_end] for char in alphabet],
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.added_words = pa.array(
            [_ADDED_TOKEN_MARKER + text.encode() for text in added_tokens], pa.binary()
        )
        self.added_ids = np.array(list(added_tokens.values()), np.int32)
        added_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._added = re.compile(f"({added_pattern})")
        self._is_unusual = re.compile(
            f"{_UNCOMMON_CHAR_PATTERN}|{added_pattern}"
        ).search
        # A split is safe this far after whitespace, a contraction or the start of an added token.
        self._margin = max([4, *map(len, added_tokens)])
        self._delicate = re.compile(
            rf"[\s'{re.escape(''.join(text[0] for text in added_tokens))}]"
        )
        # Added tokens never contain whitespace, but one with an apostrophe could start inside a run.
        apostrophe_pattern = "" if "'" in "".join(added_tokens) else "|'{3}"
        self._within_run = regex.compile(
            rf"\p{{White_Space}}{{3}}{apostrophe_pattern}"
        ).fullmatch

        self._lowers = {"type": "Lowercase"} in normalisers
        self._drops_space = len(pre_tokenizers) > 1
        self._pattern = regex.compile(
            _DROP_WHITESPACE_PATTERN if self._drops_space else _KEEP_WHITESPACE_PATTERN
        )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._to_latin = {ord(char): byte for byte, char in enumerate(alphabet)}

        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._has_decoder = config["decoder"] is not None

    def words(self, text: str) -> list[str | bytes]:
        """Split `text` into normalised words, with added tokens encoded as in `added_words`."""
        if self._is_unusual(text):
            return self._unusual_words(text)
        return self._pattern.findall(
            text.lower() if self._lowers else text, concurrent=False
        )

    def _unusual_words(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
                continue
            normalised = (
                self._normaliser.normalize_str(part) if self._normaliser else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalised):
                words.append(word.translate(self._to_latin).encode("latin-1"))
        return words

    def words_of_each(self, parts: pa.BinaryArray) -> pa.ListArray:
        """Apply `words` to a batch of short texts, with a fast path for the usual single-word case."""
        is_word = pc.match_substring_regex(parts, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = parts.filter(is_word).cast(pa.string())
        words = pc.utf8_lower(words) if self._lowers else words
        words = pc.ascii_ltrim(words, " ") if self._drops_space else words
        other_texts = (
            part.decode(errors="replace") for part in parts.filter(~is_word).to_pylist()
        )
        word_lists = [
            to_list_array(words.cast(pa.binary()), np.arange(len(words) + 1)),
            pa.array(map(self.words, other_texts), pa.list_(pa.binary())),
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays(word_lists).take(indices)

    @staticmethod
    def sure_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return safe split points: the `offsets` between texts and byte positions no word can span.

        Those positions are before a period, comma, space or newline that follows a Latin letter, and
        before a space or newline that follows any other visible ASCII character.
        """
        is_punct = (data == ord(".")) | (data == ord(","))
        positions = np.flatnonzero(is_punct | (data == ord(" ")) | (data == ord("\n")))
        lead_byte, prev_byte = (
            data.take(positions - lag, mode="clip") for lag in (2, 1)
        )
        lowered = prev_byte | 0x20
        after_letter = (ord("a") <= lowered) & (lowered <= ord("z")) | (
            lead_byte == 0xC3
        ) & (lowered != 0xB7)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[positions] = after_letter | (0x20 < prev_byte) & (
            prev_byte < 0x7F
        ) & ~is_punct.take(positions)
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def last_cut(self, text: str) -> tuple[int, bool]:
        """Return the last split point that is safe whatever follows, and whether a word spans it."""
        for pos in range(len(text) - 1, 0, -1):
            if text[pos] in " \n" and not text[pos - 1].isspace():
                return pos, False
            # Only the last character of a whitespace or apostrophe run can belong to the next word.
            if self._within_run(text[pos - 1 : pos + 2]):
                return pos, text[pos] == "'" or not self._drops_space
            window = text[max(0, pos - self._margin) : pos + 2]
            if (
                pos + 1 < len(text)
                and not self._delicate.search(window)
                and all(map(_is_nfc_boundary, window[-3:]))
            ):
                before, after = text[pos - 1], text[pos]
                split_word_count = len(self.words(before)) + len(self.words(after))
                return pos, len(self.words(before + after)) < split_word_count
        return 0, False

    def spellings(self, readable: bool) -> tuple[pa.Array, bytes]:
        """Return the decoded bytes for each token id, and the separator to put between tokens.

        If the file has no decoder, return raw token strings and a space separator to match the
        `tokenizers` library, unless `readable` requests the text that the tokens represent.
        """
        if not (readable or self._has_decoder):
            return self._names.cast(pa.binary()), b" "
        decoded = [token and self._spell(token) for token in self._names.to_pylist()]
        return pa.array(decoded, pa.binary()), b""

    def _spell(self, token: str) -> bytes:
        if self._added.fullmatch(token):
            return token.encode()
        stem = token.removesuffix(self._word_end)
        return stem.translate(self._to_latin).encode("latin-1") + b" " * (stem != token)


def _is_nfc_boundary(character: str) -> bool:
    """Return whether NFC never composes `character` with the previous one, unlike marks and jamo."""
    return unicodedata.category(character)[0] != "M" and not "ᄀ" <= character <= "ᇿ"


def _require_supported(
    config: dict, normalisers: list[dict], pre_tokenizers: list[dict]
) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    *split_steps, byte_level = pre_tokenizers or [{"type": None}]
    supported = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([_WHITESPACE_NORMALISER] if split_steps else []),
    ]
    violations = [
        (model["type"], byte_level["type"], decoder["type"])
        != ("BPE", "ByteLevel", "ByteLevel"),
        split_steps != ([] if byte_level.get("use_regex") else [_SPLIT_PRETOKENIZER]),
        byte_level.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(step not in supported for step in normalisers),
    ]
    for token in config["added_tokens"]:
        violations += [token["single_word"], token["lstrip"], token["rstrip"]]
        violations += [
            token["normalized"] and normalisers,
            re.search(r"[\s.,]", token["content"]),
        ]
    if any(violations):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
