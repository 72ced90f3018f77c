"""ORC storage for token ids, sorted by document id.

A store is a directory with two tables. `shards` has one ORC row per document. Token ids are
run-length encoded integers, and each stripe has a row index and a Bloom filter on doc_id, so full
scans read stripes in parallel and point lookups skip nearly all of them. `starts` has one row per
shard with its global token offset; it is written last and serves as the commit marker.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealmart.llm.words import Words, expand_spans
from mealmart.llm.workers import (
    iter_text_chunks,
    eager_shuffle_cleanup,
    prepare_workers,
)
from mealmart.runtime import files

_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_START_SCHEMA = "shard int, shard_start bigint"
_CHUNK_BYTES = 1024 * 1024
# A worker clears its word cache once it holds more than this many token ids.
_REMEMBERED_IDS = 12_000_000
_WORD_BATCH_SIZE = 256
# Suffix of word-final tokens, if the vocabulary marks them.
_END_OF_WORD_SUFFIX = "</w>"
# Encoded separately from the preceding letters, so trailing punctuation causes no cache misses.
_PUNCTUATION = b'!"#$%&()*,-./:;?@[]_'


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    word_by_word: bool = False,
    stripe_bytes: int = 32 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text in full without special tokens, append `end_id`, and write a new store.

    Null text is treated as empty. Rows with a null doc_id sort first. Rows with a duplicate doc_id
    are all stored, ordered by text. Other columns are ignored, and empty input produces an empty
    store.

    Args:
        tokenizer_file: Path to a `tokenizers` JSON file on the machine that submits the job.
        word_by_word: Encode each distinct word once per worker, which is several times faster.
            Requires a tokenizer that drops whitespace and tokenizes independently on either side
            of whitespace and of letter-to-punctuation boundaries.
        index_stride: Rows per row index entry and per Bloom filter; must be at least 1,000.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if word_by_word:
        _validate_word_level_encoding(tokenizer)
    prepare_workers(spark)
    # Broadcast the encoder so that each worker keeps its word cache for this job only.
    encoder = spark.sparkContext.broadcast(
        (_CachedWordEncoder if word_by_word else _TextEncoder)(tokenizer)
    )
    encode = partial(_encode_shard, encoder=encoder, end_id=end_id)
    shards = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode, _SHARD_SCHEMA)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    with eager_shuffle_cleanup(spark):
        shards.write.options(**orc_options).orc(
            files.join(folder, "shards"), compression="zstd"
        )

    shard_sizes = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        files.join(folder, "starts")
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read doc_id, start, n_tokens and ids for each document, optionally filtered to `doc_ids`.

    `start` is the document's global token offset, and `n_tokens` includes the EOS token.
    """
    if not files.is_committed(spark, files.join(folder, "starts")):
        raise FileNotFoundError(f"{folder} holds no complete token store")
    shard_starts = spark.read.schema(_SHARD_START_SCHEMA).orc(
        files.join(folder, "starts")
    )
    docs = _read_shards(spark, folder)
    if doc_ids is not None:
        docs = docs.where(F.col("doc_id").isin(list(doc_ids)))
    # Safe to broadcast: at most one small row per shuffle partition of the write job.
    return docs.join(F.broadcast(shard_starts), "shard").select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a token id array encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "bigint")(ids)


class _TextEncoder:
    """Encodes texts into a flat array of token ids and the offsets that delimit each text."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [self._ids(text) for text in texts]
        return np.concatenate([np.empty(0, np.int32), *id_arrays]), np.cumsum(
            [0, *map(len, id_arrays)]
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


class _CachedWordEncoder(_TextEncoder):
    """Caches each word's token ids by its 64-bit hash, using sorted arrays to save memory."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.closes_word = np.array(
            [(token or "").endswith(_END_OF_WORD_SUFFIX) for token in tokens]
        )
        self._forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.pool) > _REMEMBERED_IDS:
            self._forget()
        words = Words.between_spaces(texts, fold_case=False, marks=_PUNCTUATION)
        dict_encoded = pa.array(words.hashes()).dictionary_encode()
        unique_hashes = dict_encoded.dictionary.to_numpy()
        inverse_indices = dict_encoded.indices.to_numpy()
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse_indices] = np.arange(len(inverse_indices))

        sort_order = np.argsort(unique_hashes)
        entries = np.empty(len(unique_hashes), np.int64)
        entries[sort_order] = self._entries(
            unique_hashes[sort_order], words, word_indices[sort_order]
        )
        starts, lengths = np.divmod(entries[inverse_indices], 2**32)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
        return self.pool[expand_spans(starts, lengths)], offsets

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps every binary search result in bounds.
        self.hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.entries = np.zeros(1, np.int64)
        self.pool = np.empty(0, np.int32)

    def _entries(
        self, hashes: np.ndarray, words: Words, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return each word's pool span, packed as start * 2**32 + length, caching any new words."""
        positions = np.searchsorted(self.hashes, hashes)
        entries = self.entries[positions]
        is_miss = self.hashes[positions] != hashes
        if is_miss.any():
            text_bytes = (words.symbols - 1).astype(np.uint8).tobytes()
            spans = zip(
                words.starts[word_indices[is_miss]].tolist(),
                words.ends[word_indices[is_miss]].tolist(),
            )
            uncached_words = [text_bytes[start:end].decode() for start, end in spans]
            entries[is_miss] = self._learn(uncached_words)
            self.hashes = np.insert(self.hashes, positions[is_miss], hashes[is_miss])
            self.entries = np.insert(self.entries, positions[is_miss], entries[is_miss])
        return entries

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode `words`, append their token ids to the pool, and return their cache entries."""
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_words, other_words = (
            list(compress(words, mask)) for mask in (is_alpha, ~is_alpha)
        )
        batch_starts = range(0, len(alpha_words), _WORD_BATCH_SIZE)
        encoded_batches = [
            self._encode_plain(alpha_words[i : i + _WORD_BATCH_SIZE])
            for i in batch_starts
        ]
        batch_ids, batch_offsets = zip(*encoded_batches, super().encode(other_words))
        lengths = np.concatenate([np.diff(offsets) for offsets in batch_offsets])
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        self.pool = np.concatenate([self.pool, *batch_ids])
        entries = np.empty(len(words), np.int64)
        entries[np.argsort(~is_alpha, kind="stable")] = starts * 2**32 + lengths
        return entries

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as a single text and split the result at end-of-word tokens.

        Falls back to encoding each word separately unless there is one such token per word.
        """
        ids = self._ids(" ".join(words))
        word_ends = np.flatnonzero(self.closes_word[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else super().encode(words)
        )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            ids, doc_offsets = encoder.value.encode(texts)
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            rows = batch.slice(row_offset, len(texts))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": rows["shard"],
                    "offset": token_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids),
                }
            )
            token_offset = token_offset + len(ids)
            row_offset = row_offset + len(texts)


def _validate_word_level_encoding(tokenizer: Tokenizer) -> None:
    text = "Two \n plates, hot."
    words = ["Two", "plates", ",", "hot", "."]
    encoder = _TextEncoder(tokenizer)
    if not np.array_equal(encoder.encode([text])[0], encoder.encode(words)[0]):
        raise ValueError(
            "this tokenizer keeps white space, so it cannot encode word by word"
        )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(files.join(folder, "shards"))
