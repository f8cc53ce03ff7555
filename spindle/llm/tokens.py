"""Token counts and decoding with public tokenizer files.

Splitting a text where the tokenizer can never join anything, and encoding each
distinct part once, gives the tokens of the whole text at a fraction of its cost: most of
a corpus is made of few distinct words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import by_bytes

_MEMO = 420_000  # parts kept per Python worker
_LONG = 64  # longer parts are rarely seen again and are not kept
_GROUP = 2_000_000  # bytes of text looked at together
_BATCH = 250_000  # bytes given to the tokenizer at once
_JOINED = 150  # words that go through the tokenizer as one text
_MARK = "\u2022"  # a sign that stands alone between joined words

# Unicode white space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LED_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class LedWords:
    """Words with the white space before them, for byte-level tokenizers.

    Such a tokenizer joins a blank to the word after it and nothing to what stands
    before, so a text can be cut in front of every run of white space.  A key is a part
    without its leading blank; a part that has none gets a blank instead.
    """

    @staticmethod
    def split(text: str) -> list[str]:
        keys = text.split(" ")
        keys[0] = " " + keys[0]
        return keys

    @staticmethod
    def unsafe(key: str) -> bool:
        """True where a plain split at blanks has cut into a run of white space."""
        return not key or key[-1].isspace()

    @staticmethod
    def resplit(text: str) -> list[str]:
        return [p[1:] if p[0] == " " != p[1:2] and not LedWords.unsafe(p) else " " + p for p in _LED_WORDS.findall(text)]

    @staticmethod
    def source(key: str) -> str:
        return key[1:] if key[0] == " " else " " + key


class PartCounter:
    """Looks up how many tokens each part of a text has, encoding parts that were not seen before in batches."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, int] = {}
        (self.mark,) = self.tokenizer.encode(LedWords.source(_MARK), add_special_tokens=False).ids

    def _learned(self, keys: set[str]) -> dict:
        """Values of new parts.

        Words go through the tokenizer many at a time with a mark between them, whose id
        then tells where each ends; parts that are long or hold the mark or blanks go alone.
        """
        fresh = {}
        plain, odd = [], []
        for key in keys:
            (odd if len(key) > _LONG or _MARK in key or key[:1] == " " or LedWords.unsafe(key) else plain).append(key)
        for batch in by_bytes(odd, _BATCH):
            sources = list(map(LedWords.source, batch))
            for key, encoding in zip(batch, self.tokenizer.encode_batch_fast(sources, add_special_tokens=False)):
                fresh[key] = len(encoding.ids)
        groups = [plain[i:i + _JOINED] for i in range(0, len(plain), _JOINED)]
        for start in range(0, len(groups), 100):
            some = groups[start:start + 100]
            joined = [" " + f" {_MARK} ".join(group) for group in some]
            for group, encoding in zip(some, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
                marks = np.flatnonzero(np.array([*encoding.ids, self.mark]) == self.mark)
                fresh.update(zip(group, (np.diff(marks, prepend=-1) - 1).tolist(), strict=True))
        return fresh

    def _looked_up(self, keys: list[str]) -> tuple[list, list[int]]:
        """Values of the parts, and the places of the unknown ones."""
        values, holes, place = list(map(self.memo.get, keys)), [], -1
        for _ in range(values.count(None)):
            place = values.index(None, place + 1)
            holes.append(place)
        return values, holes

    def values(self, texts: list[str]) -> Iterator[list]:
        """For each text, the values of its parts in order."""
        for group in by_bytes(texts, _GROUP):
            found, new = [], set()
            for text in group:
                keys = LedWords.split(text) if text else []
                values, holes = self._looked_up(keys)
                if any(LedWords.unsafe(keys[i]) for i in holes):
                    keys = LedWords.resplit(text)
                    values, holes = self._looked_up(keys)
                missing = [keys[i] for i in holes]
                new.update(missing)
                found.append((values, holes, missing))
            fresh = self._learned(new)
            if len(self.memo) + len(fresh) > _MEMO:
                self.memo = {}
            self.memo.update((k, v) for k, v in fresh.items() if len(k) <= _LONG and not LedWords.unsafe(k))
            for values, holes, missing in found:
                for place, key in zip(holes, missing):
                    values[place] = fresh[key]
                yield values


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read where the job is started; executors need no file."""
    return Path(path).read_text(encoding="utf-8")


# The encoder that this Python worker used last, and what it was made from.
_LAST: list = [None, None]


def _worker_encoder(source: tuple, make: Callable[[], PartCounter]) -> PartCounter:
    """Tasks that run in the same worker share what it has learned."""
    if _LAST[0] is not source:
        _LAST[:] = None, None  # the old one goes before the new one grows
        _LAST[:] = source, make()
    return _LAST[1]


def token_count_column(docs: DataFrame, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, by a byte-level tokenizer; null counts as empty.

    Only lengths leave the Arrow function.  Texts go to the tokenizer in batches of equal
    bytes, cut in front of white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_tokenizer(tokenizer_path),))

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _worker_encoder(shared.value, lambda: PartCounter(*shared.value))
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield pa.array([sum(lengths) for lengths in encoder.values(texts)], pa.int64())

    return count_tokens.asNondeterministic()(text)


def _id_lists(packed: pa.Array) -> pa.ListArray:
    """Lists of ids from packed ids."""
    buffers = packed.buffers()
    offsets = np.frombuffer(buffers[1], np.int32)[packed.offset:packed.offset + len(packed) + 1] if len(packed) else np.zeros(1, np.int32)
    start, end = int(offsets[0]), int(offsets[-1])
    ids = np.frombuffer(buffers[2], np.uint8)[start:end].view("<u4") if end > start else np.zeros(0, "<u4")
    return pa.ListArray.from_arrays(pa.array((offsets - start) // 4, pa.int32()), pa.array(ids))


def _texts(packed: pa.Array, pieces: pa.Array) -> Iterator[pa.Array]:
    """Joins each row's pieces with one blank, a few rows at a time to bound memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(packed):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + 4_000_000)))
        lists = _id_lists(pc.fill_null(packed.slice(start, end - start), b""))
        words = pa.ListArray.from_arrays(lists.offsets, pieces.take(lists.values))
        yield pc.binary_join(words, " ")
        start = end


def text_columns(docs: DataFrame, ids: Column, tokenizer_path: str) -> Column:
    """Struct of ``text``, what packed ids decode to, and ``numbers``, the ids in decimal with blanks between.

    Special tokens are written out.  The tokenizer has no decoder of its own, so the ids
    are joined with the table of pieces, and pieces with blanks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_path))
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("struct<text: string, numbers: string>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(shared.value, pa.string())
        numbers = pa.array([str(i) for i in range(len(table))], pa.string())
        for batch in batches:
            for texts, written in zip(_texts(batch, table), _texts(batch, numbers)):
                yield pa.StructArray.from_arrays([texts, written], ["text", "numbers"])

    return decode.asNondeterministic()(ids)
