"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df
from themeloom.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from themeloom.llm.pieces import PreTokenizer
from themeloom.llm.queries import TOKENIZER_FILE

TEXT_FRAGMENTS = [
    *"aaaeth1 2  \n\t\r\x0b\x1c\x85\xa0　​é́ß漢²\U0001f600.-'",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return BpeTokenizer.load(spark, path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    | st.text(st.characters(max_codepoint=0x7FF))
)
def test_encoding_matches_library_and_round_trips(tokenizer, library, text):
    ids = tokenizer.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert tokenizer.decode(ids).to_pylist() == [text]


def test_pre_tokenizer_character_classes_match_library(library):
    pre_tokenizer = PreTokenizer([])
    for block_start in range(0, 0x40000, 0x800):
        if block_start != 0xD800:
            text = "".join(
                f"a{char}1{char}"
                for char in map(chr, range(block_start, block_start + 0x800))
            )
            expected = [
                text[start:end]
                for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
            ]
            assert list(pre_tokenizer.split(pa.array([text]))) == [expected]


def test_encoding_of_recent_unicode_letters_matches_library(tokenizer, library):
    texts = [
        f"a{letter}'s .{letter}1" for letter in "\u1c89\u088f\ua7ce\U00011de0\U000323b0"
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_full_cache_stays_bounded_and_preserves_token_ids(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr("themeloom.llm.bpe._CACHED_PIECES", 16)
    fresh_tokenizer = replace(tokenizer)
    text = " ".join(f"the {n}" for n in range(200))
    assert (
        fresh_tokenizer.encode(pa.array([text, text])).to_pylist()
        == [library.encode(text).ids] * 2
    )
    assert len(fresh_tokenizer._cache) <= 16 and "the" in fresh_tokenizer._cache


def test_merges_by_rank_then_position_and_skips_stale_entries():
    a, b, c = b"abc"
    ranks = [{} for _ in range(260)]
    ranks[b][c], ranks[a][b], ranks[a][a], ranks[a][256] = range(4)
    toy_tokenizer = BpeTokenizer([], list(range(256)), ranks, [256, 257, 258, 259], {})
    assert [toy_tokenizer.merge(piece) for piece in (b"abc", b"aaa", b"aabc", b"")] == [
        [259],
        [258, a],
        [258, 256],
        [],
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    encoded = encode_texts(
        create_docs_df(spark, EDGE_CASE_ROWS), tokenizer, round_trip=True
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids", "decoded_text"), expected)
    assert encode_texts(create_docs_df(spark, []), tokenizer).collect() == []


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_257, 99_999])) for _ in range(n)]
        for n in range(40)
    ] + [[50_256]]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ] + [(None, ""), ([None, -1], "")]
    df = create_df(spark, [row[:1] for row in expected], "token_ids array<int>")
    assert_same_rows(decode_ids(df, tokenizer), expected)


def test_rejects_unsupported_tokenizer(spark, path, tmp_path):
    spec = json.loads(Path(path).read_text()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BpeTokenizer.load(spark, str(tmp_path / "other.json"))
