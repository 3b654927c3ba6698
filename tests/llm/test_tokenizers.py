"""Compare the compiled tokenizers with the reference libraries whose files they load."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinlist.llm import transducer
from kinlist.llm.bpe import StreamDecoder, decode_ids, encode_texts
from kinlist.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    PACKING_TOKENIZER,
    get_tokenizer_path,
)
from kinlist.llm.splitter import SPLIT_PATTERN, Splitter, character_classes
from kinlist.llm.token_counts import count_tokens
from kinlist.llm.transducer import MergeTransducer, Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *"'stmdrvle aZ1!=-é😀한\n\t \x1ć",
    "'re",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=150).map("".join)
BYTES = st.sampled_from([*"é😀한a".encode(), 0xE0, 0xF4, 0xA0, 0xFF])


def make_encoding(token_ids: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=token_ids, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> Vocabulary:
    return Vocabulary.from_ranks(get_tokenizer_path(ENCODING_RANKS))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200))) for _ in range(400)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        " " * 3_000,
        "=" * 5_000,
        "a".join(map(chr, code_points[::7])),
    ]
    texts.append(corpus.random_text(rng, 400_000))
    rows = [*enumerate(texts), (None, texts[1]), (2, texts[2])]
    return corpus.with_conflicting_columns(corpus.documents(spark, rows))


def test_token_counts_match_hugging_face(spark, docs):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    reference = Tokenizer.from_file(path)
    vocabulary = Vocabulary.from_json(path)
    rows = count_tokens(
        docs.withColumn("n_tokens", F.lit("old")), vocabulary, 100
    ).collect()
    assert len(rows) == docs.count()
    corpus.assert_conflicting_columns_preserved(rows)
    for row in rows:
        n_tokens = len(reference.encode(row.text or "", add_special_tokens=False).ids)
        expected = len((row.text or "").encode()), n_tokens, n_tokens > 100
        assert (row.n_bytes, row.n_tokens, row.over_limit) == expected
    assert count_tokens(corpus.documents(spark, []), vocabulary).collect() == []


def test_token_ids_match_tiktoken_and_round_trip(spark, docs, ranks):
    reference = make_encoding(ranks.ids, SPLIT_PATTERN)
    encoded = encode_texts(docs, ranks, decode_again=True).collect()
    assert len(encoded) == docs.count()
    corpus.assert_conflicting_columns_preserved(encoded)
    for row in encoded:
        assert (row.ids, row.decoded) == (
            reference.encode_ordinary(row.text or ""),
            row.text or "",
        )
    assert (
        decode_ids(encode_texts(corpus.documents(spark, []), ranks), ranks).collect()
        == []
    )


def test_invalid_ids_decode_to_replacement_characters(spark, ranks):
    a_id = ranks.ids[b"a"]
    lead_byte_id = ranks.ids[b"\xf0"]
    cases = {"": None, "a�": [a_id, lead_byte_id], "�a�": [None, a_id, 10**6]}
    df = corpus.documents(spark, cases.items(), "expected string, ids array<int>")
    decoded = collect_sorted_rows(decode_ids(df, ranks), "expected", "decoded")
    assert decoded == [(text, text) for text in sorted(cases)]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_splitter_matches_regex(texts):
    pieces, offsets = Splitter(character_classes()).split(pa.array(texts))
    actual = [
        [piece.decode() for piece in pieces[a:b].to_pylist()]
        for a, b in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.randoms(),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(tokens, rng):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ids = {
        token: rank
        for rank, token in enumerate([*byte_tokens, *map(str.encode, tokens)])
    }
    reference = make_encoding(ids, ".+")
    encoder = MergeTransducer(Vocabulary(ids))
    for piece in [
        *tokens,
        *("".join(rng.choices([*tokens, "a", "b"], k=6)) for _ in range(9)),
    ]:
        assert list(encoder.run(piece.encode())) == reference.encode_ordinary(piece)


def test_lookahead_and_memory_are_bounded(ranks, monkeypatch):
    rng = random.Random(8)
    pieces = [b"a" * 50_000, b"-" * 9_000, bytes(rng.choices(b"etaoinsh", k=20_000))]
    encoder = MergeTransducer(ranks)
    expected = list(map(encoder.run, pieces))
    assert encoder.lookahead <= 4 * max(map(len, ranks.ids))
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    assert list(map(encoder.run, pieces)) == expected


@given(st.lists(st.lists(BYTES, max_size=4)))
def test_stream_decoder_matches_one_shot_decoding(chunks):
    decoder = StreamDecoder({byte: bytes([byte]) for byte in range(256)})
    streamed = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert streamed == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder({byte: bytes([byte]) for byte in range(256)})
    assert [decoder.feed([byte]) for byte in "a😀".encode()] == ["a", "", "", "", "😀"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(get_tokenizer_path(PACKING_TOKENIZER))
