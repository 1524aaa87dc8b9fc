import hashlib
import json
import random
from collections import Counter
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import queries
from airtally.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    decode,
    encode,
    encode_blocks,
)
from airtally.llm.corpus import tokenizer_file
from airtally.llm.merges import MergeTransducer
from airtally.llm.vocabulary import Vocabulary
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, documents, load_sample_documents, table

WORDS, BYTES = map(tokenizer_file, (queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER))

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'<|aZ1é×ßµ½İΣ日🎮\x00\x1c\x85\u00a0\u2003\u2028\u3000\u0301\u1100\u1161\u212b",
    *[
        "  ",
        "'s",
        "'LL",
        "the",
        "aaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=20), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORDS, BYTES], ids=["words", "bytes"])
def pair(request):
    return Vocabulary(request.param), Tokenizer.from_file(request.param)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_blocks(vocabulary, texts, block_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    blocks = encode_blocks([batch], vocabulary, block_bytes)
    return [ids for _, id_lists in blocks for ids in id_lists.to_pylist()]


def encode_streaming(encoder, text, chunk_size):
    encoded_chunks = [
        encoder.feed("".join(chunk)) for chunk in batched(text, chunk_size)
    ]
    return np.concatenate([*encoded_chunks, encoder.feed("", final=True)]).tolist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4), step=st.integers(1, 40))
def test_block_and_streaming_encoding_match_reference(pair, texts, step):
    vocabulary, tokenizer = pair
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert (
        encode_in_blocks(vocabulary, texts, 1 << 20)
        == encode_in_blocks(vocabulary, texts, step)
        == expected
    )
    assert encode_streaming(StreamingEncoder(vocabulary), texts[0], step) == expected[0]


def test_common_character_tokenization_matches_reference(pair):
    vocabulary, tokenizer = pair
    characters = map(chr, [*range(0x250), *range(0x2000, 0x2070)])
    texts = [f"a{char}b {char}. {char}{char}, 1{char}  {char}\n" for char in characters]
    assert encode_in_blocks(vocabulary, texts, 1 << 20) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("run", [" ", "\n", "\t ", "\u2000\u00a0", "'"])
def test_character_runs_split_across_chunks_match_reference(pair, run):
    vocabulary, tokenizer = pair
    contexts = ["", "s", "ll", "!", "'", " ", "\x1c", "\u0301", "<|endoftext|>"]
    for prefix, suffix in product(contexts, repeat=2):
        text = prefix + run * 4 + suffix
        assert encode_streaming(
            StreamingEncoder(vocabulary), text, 1
        ) == reference_token_ids(tokenizer, text), repr(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        "a",
        "ha",
        "etaoinshr",
        "0123",
        "-=.",
        "日本語の",
        " ",
        "\n",
        " \t\r\n\u3000",
        "'",
    ],
)
def test_encodes_very_long_word_in_bounded_memory(pair, alphabet):
    vocabulary, tokenizer = pair
    word = "".join(random.Random(1).choices(alphabet, k=4000))
    encoder, ids = StreamingEncoder(vocabulary), []
    for chunk in batched(word, 97):
        ids += encoder.feed("".join(chunk)).tolist()
        assert encoder.held <= vocabulary.transducer.window
    assert ids + encoder.feed("", final=True).tolist() == reference_token_ids(
        tokenizer, word
    )
    assert encode_in_blocks(vocabulary, [word], 1 << 20) == [
        reference_token_ids(tokenizer, word)
    ]


def test_lookahead_covers_right_to_left_merge_chain():
    # Each symbol merges with the next, and later pairs have higher priority,
    # so the last symbol determines the first token.
    merges = [(symbol, symbol + 1, 256 + symbol) for symbol in reversed(range(20))]
    transducer = MergeTransducer(merges, range(256), range(256))
    assert transducer.lookahead == 21
    for size, first_token in [(20, 256), (21, 0)]:
        ids, _, _ = transducer.run(np.arange(size, dtype=np.uint8), np.array([0, size]))
        assert ids[0] == first_token
    assert MergeTransducer(merges[::-1], range(256), range(256)).lookahead == 2


def test_streaming_decode_of_random_ids_matches_reference(pair):
    vocabulary, tokenizer = pair
    rng = random.Random(1)
    decoder = StreamingDecoder(vocabulary)
    for _ in range(200):
        ids = [rng.randrange(rng.choice([256, 256, 50_400])) for _ in range(12)]
        ids += [
            tokenizer.get_vocab_size() - 1,
            *reference_token_ids(tokenizer, "日本 🎮")[: rng.randrange(9)],
        ]
        parts = [decoder.feed(np.array([token_id])) for token_id in ids]
        text = "".join(parts) + decoder.feed(np.array([], int), final=True)
        assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_cases_round_trip_losslessly(spark):
    encoded_df = encode(documents(spark, EDGE_CASE_DOCS), BYTES)
    assert to_multiset(decode(encoded_df, BYTES).drop("ids")) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS
    )
    assert to_tuples(encode(documents(spark, []), BYTES, decoded=True)) == []


def test_readable_decode_replaces_end_of_word_markers_with_spaces(spark):
    ids = reference_token_ids(Tokenizer.from_file(WORDS), "Héllo,  WORLD")
    ids_df = table(spark, [([*ids, None, -1],), (None,)], "ids array<int>")
    decoded_df = decode(ids_df, WORDS, readable=True).select("decoded")
    assert to_tuples(decoded_df) == [("héllo , world ",), ("",)]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Tokenizer.from_file(BYTES).to_str()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(str(tmp_path / "other.json"))


def test_sample_matches_reference(spark, data_root):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(WORDS)
    data_dir = str(data_root / "sf0.001")
    expected = Counter()
    for doc_id, text in load_sample_documents(data_dir):
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded)
        ] += 1
    assert to_multiset(queries.token_round_trips(spark, data_dir)) == expected
