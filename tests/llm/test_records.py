import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keelwatch.llm import word_cache
from keelwatch.llm.queries import WORD_TOKENIZER, token_records
from keelwatch.llm.records import (
    CorruptRecord,
    frame,
    read_index,
    read_records,
    scan,
    shuffle_index,
    write_records,
)
from tests.llm.samples import by_id, make_documents_df, generate_text, stored


def test_token_records_match_tokenizer_on_sample_corpus(spark, corpus, tokenizers):
    actual = by_id(token_records(spark, corpus))
    tokenizer = Tokenizer.from_file(str(tokenizers / WORD_TOKENIZER))
    offset = 0
    for doc_id, text in sorted(stored(corpus).items()):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        assert actual.pop(doc_id) == {
            "start": offset,
            "n_tokens": len(token_ids),
            "ids_crc32": zlib.crc32(token_ids),
        }
        offset += len(token_ids)
    assert not actual


def test_shards_are_sorted_and_support_random_access(spark, tokenizers, tmp_path):
    tokenizer_path = tokenizers / "byte_bpe_50k.json"
    output_dir = tmp_path / "with space"
    texts = [generate_text(seed, 40) for seed in range(60)]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (doc_id, [*tokenizer.encode(text).ids, 70_000])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_documents_df(
        spark,
        [*texts[::-1], None, "no id"],
        [*range(59, -1, -1), 7, None],
        shard=[0] * 62,
    )
    write_records(
        docs_df, tokenizer_path, str(output_dir), end_id=70_000, shard_bytes=4_000
    )

    shards = sorted(output_dir.glob("shard-*"))
    assert len(shards) > 2
    assert [
        (doc_id, token_ids.tolist())
        for shard in shards
        for doc_id, token_ids in scan(io.BytesIO(shard.read_bytes()))
    ] == expected
    shuffled_rows = read_records(
        shuffle_index(read_index(spark, str(output_dir)), seed=1), str(output_dir)
    ).collect()
    assert [row.doc_id for row in shuffled_rows] != list(range(60))
    assert [(row.doc_id, row.token_ids) for row in sorted(shuffled_rows)] == expected
    assert np.diff([row.start for row in sorted(shuffled_rows)]).tolist() == [
        len(token_ids) for _, token_ids in expected[:-1]
    ]

    with pytest.raises(FileExistsError):
        write_records(docs_df, tokenizer_path, str(output_dir), end_id=1)
    shards[1].write_bytes(shards[0].read_bytes())
    with pytest.raises(Exception, match="CorruptRecord"):
        read_records(read_index(spark, str(output_dir)), str(output_dir)).collect()


def test_scan_detects_bit_flips_and_truncation():
    record = frame(-3, np.array([5, 65_535], "<u2"))
    assert len(record) == 8 + 4 + 13 + 4 and record[:8] == bytes(
        [13, 0, 0, 0, 0, 0, 0, 0]
    )
    for offset in range(len(record)):
        # Deliberately corrupt the record by flipping a bit or truncating it.
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
            record[: max(offset, 1)],
        ):
            with pytest.raises(CorruptRecord):
                list(scan(io.BytesIO(corrupted)))


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 2)
    cache_misses = []

    def encode_words(words: list[str]):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words])

    cache = word_cache.WordCache(encode_words)
    for doc_words in (["a", "bb", "a"], ["bb", "c"], ["a"]):
        assert cache.encode([doc_words, []]).to_pylist() == [
            list("".join(doc_words).encode()),
            [],
        ]
    assert cache_misses == ["a", "bb", "c", "a"]
