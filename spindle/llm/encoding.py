"""Byte-pair encoding of whole corpora through a table of distinct words.

It suits tokenizers that drop white space.  Neighbouring documents are gathered in
compressed blocks of about equal bytes.  Each block lists its distinct words once, in
buckets by the words' hash.  A bucket is gathered from all blocks, each distinct word in it
is encoded once for the whole corpus, and the ids go back to the blocks by the word's
position in their lists.  Only one bucket's words are remembered at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import by_bytes, documents_view
from spindle.llm.tokens import read_tokenizer

_SPACES = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"  # Unicode white space
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Letters and the signs after them never share a token, so the two are looked up apart.
_SIGNED_WORD = f"^(?P<word>{_LETTERS})(?P<signs>[!-/:-@\\[-`{{-~]+)$"
_JOINED = 200  # words of letters that go through the tokenizer as one text
_BATCH = 250_000  # bytes given to the tokenizer at once
_BUCKET_BYTES = 64_000_000  # bytes of text for each bucket of words
_MAX_BUCKETS = 10_000


class WordLists(NamedTuple):
    """Texts as numbers of words, and words as numbers of one or two parts."""

    starts: np.ndarray  # of each text's words in ``words``, and the end of the last text's
    words: pa.Array
    heads: pa.Array
    tails: pa.Array
    parts: pa.Array  # distinct, in ascending order


def word_lists(texts: pa.Array) -> WordLists:
    """Splits texts at white space; equal sets of texts give equal parts, whatever their order."""
    # Arrow's own split also cuts at four separators that are not white space to a tokenizer.
    odd = pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py()
    lists = pc.split_pattern_regex(texts, _SPACES) if odd else pc.utf8_split_whitespace(texts)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    cut = pc.extract_regex(words.dictionary, _SIGNED_WORD)
    heads = pc.coalesce(pc.struct_field(cut, "word"), words.dictionary)
    tails = pc.coalesce(pc.struct_field(cut, "signs"), pa.scalar(""))
    parts = pc.unique(pa.concat_arrays([heads, tails]))
    parts = parts.take(pc.sort_indices(parts))
    return WordLists(starts, words.indices, pc.index_in(heads, parts), pc.index_in(tails, parts), parts)


class PartEncoder:
    """Token ids of single words, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark runs one task per core already; more threads would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(size)])

    def _alone(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for batch in by_bytes(words, _BATCH) for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def _together(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, many in one text: exactly one token of each ends a word."""
        found: list[bytes] = []
        groups = [words[i:i + _JOINED] for i in range(0, len(words), _JOINED)]
        for start in range(0, len(groups), 100):
            some = groups[start:start + 100]
            for group, encoding in zip(some, self.tokenizer.encode_batch_fast([" ".join(g) for g in some], add_special_tokens=False)):
                ids = np.array(encoding.ids, "<u4")
                stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
                if len(stops) == len(group) and stops[-1] == ids.nbytes:
                    data = ids.tobytes()
                    found += [data[a:b] for a, b in zip([0, *stops], stops)]
                else:
                    found += self._alone(group)
        return found

    def encode(self, words: pa.Array) -> pa.Array:
        simple = pc.match_substring_regex(words, f"^{_LETTERS}$")
        together, alone = self._together(words.filter(simple).to_pylist()), self._alone(words.filter(pc.invert(simple)).to_pylist())
        simple = simple.to_numpy(zero_copy_only=False)
        place = np.where(simple, np.cumsum(simple) - 1, len(together) + np.cumsum(~simple) - 1)
        return pa.array(together + alone, pa.binary()).take(pa.array(place))


def _text_ids(lists: WordLists, ids: pa.Array) -> pa.Array:
    """Each text's ids, given those of the parts."""
    of_words = pc.binary_join_element_wise(ids.take(lists.heads), ids.take(lists.tails), pa.scalar(b"", pa.binary()))
    every = of_words.cast(pa.large_binary()).take(lists.words)
    _, offsets, data = every.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(every) + 1][lists.starts] if len(every) else np.zeros(len(lists.starts), np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data]).cast(pa.binary())


def _packed(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all().combine_chunks()


def _texts(docs: pa.Table) -> pa.Array:
    return docs["text"].combine_chunks()


def document_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """block, docs: the rows as compressed Arrow tables, each with about ``block_bytes`` of text or one longer text.

    Read again after the loss of an executor, the rows have to come in the same order, as those
    of a stored table do.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            reached = size + np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            # A row that reaches the next multiple of the size starts a block.
            starts = np.flatnonzero(np.diff(reached // block_bytes, prepend=0)).tolist()
            for a, b in zip([0, *starts], [*starts, batch.num_rows]):
                if a in starts and waiting:
                    yield pa.RecordBatch.from_arrays([pa.array([_packed(waiting)])], ["docs"])
                    waiting = []
                if b > a:
                    waiting.append(batch.slice(a, b - a))
            size = int(reached[-1]) % block_bytes if len(reached) else size
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([_packed(waiting)])], ["docs"])

    return rows.mapInArrow(gather, "docs binary").select(F.monotonically_increasing_id().alias("block"), "docs").repartition("block")


def in_buckets(parts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that gathers parts by bucket, the buckets that hold any, and where each starts and the last ends."""
    numbers = np.fromiter(map(crc32, parts.cast(pa.binary()).to_pylist()), np.int64, len(parts)) % buckets
    order = np.argsort(numbers, kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    return order, found, np.append(starts, len(parts))


def encode_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 4_000_000) -> DataFrame:
    """doc_id, ids: every whole text's token ids as little-endian 32-bit integers.

    Null and empty texts have no ids.  Repeated rows and ids are encoded each for itself.
    """
    rows = documents_view(docs, doc_id, text)
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).collect()[0][0] or 0
    buckets = min(1 + size // _BUCKET_BYTES, _MAX_BUCKETS)
    blocks = document_blocks(rows, block_bytes)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch["block"].to_pylist(), batch["docs"]):
                parts = word_lists(_texts(_unpacked(docs))).parts
                order, found, starts = in_buckets(parts, buckets)
                # No word holds a line feed.
                words = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), parts.take(pa.array(order))), "\n")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number)), pa.array(found), words], ["block", "bucket", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(definition.value)
        bucket = None
        for batch in batches:
            numbers = batch["bucket"].to_numpy()
            starts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(numbers)]):
                if bucket != numbers[a]:
                    bucket, known, ids = numbers[a], pa.array([], pa.string()), pa.array([], pa.binary())
                lists = pc.split_pattern(batch["words"].slice(a, b - a), "\n")
                words = lists.flatten()
                new = pc.unique(words)
                new = new.filter(pc.is_null(pc.index_in(new, known)))
                known, ids = pa.concat_arrays([known, new]), pa.concat_arrays([ids, encoder.encode(new)])
                places = pc.index_in(words, known)
                ends = np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
                packed = [_packed([pa.record_batch([ids.take(places[i:j])], ["ids"])]) for i, j in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([batch["block"].slice(a, b - a), batch["bucket"].slice(a, b - a), pa.array(packed, pa.binary())], ["block", "bucket", "ids"])

    def join_ids(block: pa.Table, words: pa.Table) -> pa.Table:
        docs = _unpacked(block["docs"][0])
        lists = word_lists(_texts(docs))
        order, _, _ = in_buckets(lists.parts, buckets)
        gathered = [_unpacked(ids)["ids"].combine_chunks() for ids in words["ids"].take(pc.sort_indices(words["bucket"]))]
        ids = pa.concat_arrays(gathered).take(pa.array(np.argsort(order)))
        return pa.table({"doc_id": docs["doc_id"], "ids": _text_ids(lists, ids)})

    words = blocks.mapInArrow(list_words, "block long, bucket long, words string")
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode_words, "block long, bucket long, ids binary")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join_ids, f"doc_id {kind}, ids binary")
