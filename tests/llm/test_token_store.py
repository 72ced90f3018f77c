"""Tests that token store contents exactly match the tokenizer output for each full text."""

import os
import random
import struct
import zlib

import pyarrow.orc
import pytest
from tokenizers import Tokenizer

from mealmart.llm import token_store
from mealmart.llm.token_store import ids_crc32, read_token_store, write_token_store
from tests.llm.support import documents, prose, with_conflicting_columns

EOS_TOKEN_ID = 1
EDGE_CASE_TEXTS = [
    *(None, "", " \n ", "It's 12:30!! Don't... 'S", "a\x01b \x01 c"),
    "<|endoftext|> x<|endoftext|>. <|ENDOFTEXT|>",
    *(
        "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}e",
        "ΟΔΟΣ İ ß 😀\0 中文",
        "y" * 5000,
    ),
    "one\N{NO-BREAK SPACE}two \N{EM SPACE} three\x1cfour",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_round_trip(spark, tmp_path, name, word_by_word):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 200_000),
        *(prose(rng, 30, "cc") for _ in range(200)),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    rows += [(None, "no id"), (2**41, "b"), (2**41, "a"), (2**41, "a")]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "ids", "start")
    write_token_store(
        docs, str(tmp_path), tokenizer_file(name), EOS_TOKEN_ID, word_by_word
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    offset = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, *row)):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((doc_id, offset, len(token_ids), token_ids, checksum))
        offset += len(token_ids)
    stored_df = read_token_store(spark, str(tmp_path)).withColumn(
        "checksum", ids_crc32("ids")
    )
    assert stored_df.orderBy("start").collect() == expected

    shards = sorted(tmp_path.glob("shards/*.orc"))
    shard_doc_ids = [
        pyarrow.orc.read_table(path, ["doc_id"])["doc_id"].to_pylist()
        for path in shards
    ]
    assert len(shards) > 1 and sum(shard_doc_ids, []) == [row[0] for row in expected]


def test_doc_id_lookup_prunes_row_groups(spark, configure, tmp_path):
    def count_scanned_rows(doc_ids):
        filtered_df = spark.read.orc(str(tmp_path / "shards")).where(
            f"doc_id IN ({doc_ids})"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    configure({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(2)
    docs = documents(spark, [(2 * n, prose(rng, 20)) for n in range(20_000)])
    write_token_store(
        docs, str(tmp_path), tokenizer_file(), EOS_TOKEN_ID, True, stripe_bytes=2**20
    )

    (shard,) = map(pyarrow.orc.ORCFile, tmp_path.glob("shards/*.orc"))
    assert shard.nstripes > 1 and shard.row_index_stride == 1000
    assert count_scanned_rows("30000") == 1000
    # These IDs fall within the stored min/max range, so only the Bloom filters can exclude them.
    assert count_scanned_rows("30001, 501") == 0
    assert [
        row.doc_id for row in read_token_store(spark, str(tmp_path), [8, 9]).collect()
    ] == [8]


def test_reencodes_words_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_store, "_REMEMBERED_IDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(3)
    encoder = token_store._CachedWordEncoder(tokenizer)
    for text in (prose(rng, 10) for _ in range(20)):
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text).ids
        assert len(encoder.pool) < 100


def test_supports_empty_store_and_rejects_invalid_reads_and_writes(spark, tmp_path):
    empty_df = documents(spark, [])
    store_dir = str(tmp_path)
    with pytest.raises(ValueError, match="white space"):
        write_token_store(
            empty_df, store_dir, tokenizer_file("byte_bpe_50k.json"), EOS_TOKEN_ID, True
        )
    with pytest.raises(FileNotFoundError, match="no complete token store"):
        read_token_store(spark, store_dir)
    write_token_store(empty_df, store_dir, tokenizer_file(), EOS_TOKEN_ID)
    assert read_token_store(spark, store_dir).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_store(empty_df, store_dir, tokenizer_file(), EOS_TOKEN_ID)
