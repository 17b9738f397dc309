import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from keelwatch.llm.bpe import SPLIT_PATTERN, Codec, Vocabulary, decode, encode
from keelwatch.llm.queries import BYTE_RANKS, bpe_round_trip, load_byte_vocabulary
from tests.llm.samples import by_id, make_documents_df, stored


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    with Codec(vocabulary) as codec:
        return [
            ids
            for batch in codec.encode([pa.array(texts)])
            for ids in batch.to_pylist()
        ]


def test_round_trip_matches_tiktoken_on_sample_corpus(spark, corpus, tokenizers):
    actual = by_id(bpe_round_trip(spark, corpus))
    reference_encode = load_tiktoken_encoder(tokenizers / BYTE_RANKS)
    for doc_id, text in stored(corpus).items():
        ids = reference_encode(text or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        ]
        assert list(actual.pop(doc_id).values()) == [len(ids), *digests]
    assert not actual


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_tied_pairs_and_varied_word_lengths_match_tiktoken(tokenizers, name):
    rng = random.Random(1)
    texts = [
        char * size for char in "a0 .é" for size in (2, 3, 7, 255, 256, 257, 20_001)
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=size))
        for size in (*range(1, 300, 7), 20_000)
    ]
    path = tokenizers / name
    assert encode_texts(Vocabulary.from_file(path), texts) == list(
        map(load_tiktoken_encoder(path), texts)
    )


def test_unicode_character_classes_match_tiktoken(tokenizers):
    code_points = [
        cp
        for cp in range(0x20000)
        if not 0x3400 <= cp < 0xA000 and not 0xAC00 <= cp < 0xF900
    ]
    code_points += range(0x20000, 0x110000, 97)
    texts = [f"{chr(cp)}'s  {chr(cp)}" for cp in code_points]
    reference_encode = load_tiktoken_encoder(tokenizers / BYTE_RANKS)
    actual = encode_texts(load_byte_vocabulary(), texts)
    assert [
        hex(cp)
        for cp, text, ids in zip(code_points, texts, actual, strict=True)
        if ids != reference_encode(text)
    ] == []


def test_encodes_new_unicode_characters_alongside_invalid_utf8(spark, tokenizers):
    # Synthetic input: a letter and a digit from Unicode 17, and a byte that is never valid in UTF-8.
    raw = "a\ua7ce's 1\U00011de0've ".encode() + b"\xff's"
    docs = spark.createDataFrame([(raw,)], "text binary")
    expected = load_tiktoken_encoder(tokenizers / BYTE_RANKS)(
        raw.decode(errors="replace")
    )
    assert encode(docs, load_byte_vocabulary()).first().token_ids == expected


def test_merges_leftmost_lowest_rank_pair_first():
    vocabulary = Vocabulary.from_ranks(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"aa": 257}
    )
    assert encode_texts(vocabulary, ["aaa", "aab", "aaaab", ""]) == [
        [257, 97],
        [97, 256],
        [257, 97, 256],
        [],
    ]


def test_preserves_rows_and_columns_and_decodes_unknown_ids_to_null(spark):
    vocabulary = load_byte_vocabulary()
    docs = make_documents_df(
        spark, ["héllo", "héllo", None], [None, None, 1], token_ids=["own"] * 3
    )
    actual = decode(encode(docs, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.decoded.decode()) for row in actual] == [
        (None, "héllo"),
        (None, "héllo"),
        (1, ""),
    ]
    sequences = spark.createDataFrame(
        [(None,), ([64, None],), ([64, 99_999],), ([64, 65],)], "token_ids array<long>"
    )
    assert [
        row.decoded for row in decode(sequences.coalesce(1), vocabulary).collect()
    ] == [None, None, None, b"ab"]
