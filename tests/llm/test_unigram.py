import os
import random
import struct
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rosterline.llm.double_array import DoubleArrayTrie
from rosterline.llm.jobs import load_piece_tokenizer
from rosterline.llm.unigram import UnigramTokenizer, load_tokenizer
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

BYTE_IDS = range(3, 259)


@pytest.fixture(scope="module")
def tokenizer():
    return load_piece_tokenizer()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path)


def unigram_model(processor, rng) -> bytes:
    """Serialize a SentencePiece unigram model with the processor's pieces and random log scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(id_):
        piece_type = 2 if id_ == 0 else 3 if id_ < 3 else 6 if id_ in BYTE_IDS else 1
        score = struct.pack("<f", -rng.uniform(3, 14) if piece_type == 1 else 0)
        text = processor.id_to_piece(id_).encode()
        return encode_field(
            1, encode_field(1, text) + b"\x15" + score + bytes([0x18, piece_type])
        )

    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    prefix_and_keep_spaces = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    pieces = b"".join(map(encode_piece, range(len(processor))))
    return pieces + unigram_with_byte_fallback + prefix_and_keep_spaces


@settings(deadline=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=4).map(bytes)
    ),
    st.lists(st.sampled_from([0, 1, 2, 97, 255]), max_size=30).map(bytes),
)
def test_trie_finds_all_matches_at_every_position(keys, data):
    entries = {key: value for value, key in enumerate(keys)}
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    assert sorted(matches.T.tolist()) == [
        [start, end, entries[data[start:end]]]
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
        if data[start:end] in entries
    ]


def test_selects_highest_scoring_segmentation(spark):
    rng = random.Random(4)
    pieces = "▁ ▁▁ a b c ab bc abc ▁a ▁ab ca aa aaa cab".split()
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    small_tokenizer = UnigramTokenizer(
        dict(enumerate(scores.items(), 259)), BYTE_IDS, 259 + len(scores)
    )

    @cache
    def get_best_score(suffix):
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return max(
            (
                scores[piece] + get_best_score(suffix[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aabc ", k=rng.randint(1, 30))) for _ in range(300)]
    for row in small_tokenizer.tokenize(
        documents(spark, list(enumerate(texts)))
    ).collect():
        assert row.log_score == pytest.approx(
            get_best_score(f" {texts[row.doc_id]}".replace(" ", "▁"))
        )
        assert row.round_trip


def test_token_ids_match_sentencepiece(spark, library, sample_dir, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(unigram_model(library, random.Random(5)))
    corpus = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts = [text[:200] for text in corpus] + ["  two  spaces ", "漢字 🙂\tꙮ\n", ""]
    actual = (
        load_tokenizer(str(model_path))
        .tokenize(documents(spark, list(enumerate(texts))))
        .collect()
    )
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    # Different orderings of the same pieces tie on score, e.g. in a run of one repeated character.
    assert all(sorted(row.token_ids) == sorted(expected[row.doc_id]) for row in actual)
    assert sum(row.token_ids == expected[row.doc_id] for row in actual) > 0.95 * len(
        texts
    )


def test_edge_case_texts_round_trip(spark, tokenizer):
    rows = make_edge_case_rows(
        ["a  b   c", " lead", "trail ", "▁", "ꙮ\U0010ffff", "<s><0x41>", "ab" * 20_000]
    )
    actual = tokenizer.tokenize(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and all(row.round_trip for row in actual)
    decoded = tokenizer.decode(tokenizer.encode("text").token_ids)
    assert_same_rows(documents(spark, rows).select("doc_id", decoded).collect(), rows)


def test_null_empty_and_unknown_characters(spark, tokenizer, library):
    docs = documents(spark, [(1, None), (2, ""), (3, "the ꙮ")])
    null, empty, unknown = sorted(tokenizer.tokenize(docs).collect())
    assert (null.token_ids, null.n_tokens, empty.token_ids, empty.n_tokens) == (
        None,
        None,
        [],
        0,
    )
    assert library.id_to_piece(unknown.token_ids) == [
        "▁the",
        "▁",
        "<0xEA>",
        "<0x99>",
        "<0xAE>",
    ]
    assert unknown.n_byte_tokens == 3


def test_decode_handles_sentencepiece_and_invalid_ids(spark, tokenizer, library):
    cases = [
        (
            library.encode(" Grüße,  Welt\n", add_bos=True, add_eos=True),
            " Grüße,  Welt\n",
        ),
        ([BYTE_IDS[0x41], BYTE_IDS[0xFF], None, -5, 10**6], "A\ufffd ⁇  ⁇  ⁇ "),
        ([], ""),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert all(
        row[0] == row[1] for row in df.select(tokenizer.decode("ids"), "text").collect()
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.tokenize(documents(spark, [])).collect() == []
