"""Code lengths in a trie of byte contexts: prediction by partial matching.

The trie covers the bytes of running text, in which one blank ends each word; contexts
reach across blanks.  Only the first four bytes of a word have a context that depends on
what comes before it, so the text is counted as distinct words and distinct junctions of
two neighbours, which together hold each of its bytes once.  The bits of a byte are those of the longest context that knows
it, plus the escapes from all longer ones.  A context's symbols are excluded from the
shorter contexts below it.  Escape probabilities are estimated from the counts
themselves: one occurrence is taken out of a context at a time, and it is noted how
often it was the only one of its symbol.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spindle.llm.grams import last_bytes, packed

ORDER = 5
HEAD = ORDER - 1  # first bytes of a word, whose contexts reach before its leading blank
JUNCTION = b"\t"  # starts the keys of junctions; no word holds a tab
_CLASSES = 24  # of context sizes, for the escape estimates
GLOBAL = 2  # contexts shorter than this are in a table of byte pairs that every task has


def junctions(normal: bytes) -> np.ndarray:
    """For each word of a text, the four bytes before its leading blank and its own first four as one integer.

    A blank ends each word; zeros fill up what comes after it, and what lies before the text.
    """
    data = np.frombuffer(bytes(4) + b" " + normal + bytes(3), np.uint8)
    starts = np.flatnonzero(data[:-4] == 32) + 1
    out = np.zeros(len(starts), np.uint64)
    for back in range(HEAD + 1, 1, -1):
        out = out << np.uint64(8) | data[starts - back]
    inside = np.ones(len(starts), bool)
    for ahead in range(HEAD):
        byte = data[starts + ahead]
        out = out << np.uint64(8) | byte * inside
        inside &= byte != 32
    return out


def junction_keys(found: np.ndarray) -> pa.Array:
    """Junctions as byte strings that no word equals."""
    rows = np.full((len(found), 9), JUNCTION[0], np.uint8)
    rows[:, 1:] = found.astype(">u8").view(np.uint8).reshape(-1, 8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(9), len(found), [None, pa.py_buffer(rows)]).cast(pa.binary())


def junction_values(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([k[1:] for k in keys]), ">u8").astype(np.uint64)


def key_grams(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that each key stands for, with the ``ORDER`` bytes before them, and the key's number.

    A junction stands for the first four bytes of the word after it, a word for the others.
    """
    linked = np.fromiter((k[:1] == JUNCTION for k in keys), bool, len(keys))
    at = np.flatnonzero(linked)
    both = junction_values([keys[i] for i in at.tolist()])
    before, after = both >> np.uint64(32) << np.uint64(8) | np.uint64(32), both & np.uint64(0xFFFFFFFF)
    grams, homes = [], []
    inside = np.ones(len(at), bool)
    for i in range(1, HEAD + 1):
        gram = last_bytes(before << np.uint64(8 * i) | after >> np.uint64(8 * (HEAD - i)), ORDER + 1)
        grams.append(gram[inside])
        homes.append(at[inside])
        inside &= gram & np.uint64(255) != 32

    long = np.array([i for i in np.flatnonzero(~linked).tolist() if len(keys[i]) >= HEAD], np.int64)
    if len(long):
        words = [keys[i] for i in long.tolist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        data = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
        within = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rest = within > HEAD
        grams.append(packed(data, ORDER + 1)[rest])
        homes.append(np.repeat(long, lengths)[rest])
    return np.concatenate(grams), np.concatenate(homes)


def size_class(n: np.ndarray) -> np.ndarray:
    """0 to 4 alone, then two classes for each doubling."""
    n = np.maximum(np.rint(n).astype(np.int64), 0)
    return np.minimum(np.where(n < 5, n, np.floor(2 * np.log2(np.maximum(n, 1))).astype(np.int64)), _CLASSES - 1)


def _level(keys: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct last ``length`` bytes of the keys and their summed counts."""
    short, at = np.unique(last_bytes(keys, length), return_inverse=True)
    return short, np.bincount(at, counts, len(short))


def _contexts(symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts, each symbol's context, and the contexts' totals and known symbols."""
    contexts, home = np.unique(symbols >> np.uint64(8), return_inverse=True)
    return contexts, home, np.bincount(home, counts, len(contexts)), np.bincount(home, counts > 0, len(contexts))


def escape_counts(keys: np.ndarray, counts: np.ndarray, orders: range) -> np.ndarray:
    """Per order, size class and class of distinct symbols: how often a left-out symbol was new, and was not."""
    out = np.zeros((ORDER + 1, _CLASSES, _CLASSES, 2))
    for k in orders:
        symbols, seen = _level(keys, counts, k + 1)
        _, home, total, distinct = _contexts(symbols, seen)
        single = np.bincount(home, seen == 1, len(total))
        ok = total > 1
        size = size_class(total[ok] - 1)
        np.add.at(out, (k, size, size_class(distinct[ok] - 1), 0), single[ok])
        np.add.at(out, (k, size, size_class(distinct[ok]), 1), total[ok] - single[ok])
    return out


def escape_probabilities(counted: np.ndarray) -> np.ndarray:
    """Estimates for every class, leaning on method C where little was counted."""
    middle = np.array([c if c < 5 else 2 ** (c / 2 + 0.25) for c in range(_CLASSES)])
    prior = middle[None, :] / np.maximum(middle[:, None] + middle[None, :], 1)
    new, old = counted[..., 0], counted[..., 1]
    return np.clip((new + 4 * prior) / (new + old + 4), 1e-6, 0.999)


def gram_bits(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Bits of the last byte of each key in the context of the bytes before it.

    ``keys`` are distinct; a count of 0 asks for bits without teaching any.  All keys with
    the same last two context bytes must be given together.  ``pairs[a, b]`` counts byte
    b after byte a in the whole corpus.
    """
    bits, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    longer_total = np.zeros(len(keys))  # in the level below: counts of the symbols excluded
    longer_known = np.zeros(len(keys))
    for k in range(ORDER, -1, -1):
        if k >= GLOBAL:
            symbols, seen = _level(keys, counts, k + 1)
            contexts, home, total, known = _contexts(symbols, seen)
            at = np.searchsorted(symbols, last_bytes(keys, k + 1))
            count, place = seen[at], home[at]
            total_here, known_here = total[place], known[place]
        else:
            last = (keys & np.uint64(255)).astype(np.int64)
            table = pairs if k else pairs.sum(axis=0, keepdims=True)
            row = (keys >> np.uint64(8) & np.uint64(255)).astype(np.int64) if k else np.zeros(len(keys), np.int64)
            count, total_here, known_here = table[row, last], table.sum(axis=1)[row], (table > 0).sum(axis=1)[row]
        free, new = total_here - longer_total, known_here - longer_known
        usable = open_ & (free > 0)
        escape = escapes[k, size_class(free), size_class(new)]
        # Where all 256 bytes are known there is nothing to escape to.
        escape = np.where(known_here >= 256, 0, escape)
        hit = usable & (count > 0)
        bits[hit] -= np.log2((1 - escape[hit]) * count[hit] / free[hit])
        open_ &= ~hit
        missed = usable & ~hit
        bits[missed] -= np.log2(escape[missed])
        if k:
            # What this context knows is excluded from the next shorter one.
            if k > GLOBAL:
                lower, lower_seen = _level(keys, counts, k)
                below = lower_seen[np.searchsorted(lower, last_bytes(symbols, k))]
            elif k == GLOBAL:
                below = pairs[(symbols >> np.uint64(8) & np.uint64(255)).astype(np.int64), (symbols & np.uint64(255)).astype(np.int64)]
            if k >= GLOBAL:
                longer_total = np.bincount(home, below * (seen > 0), len(contexts))[place]
            else:
                longer_total = ((pairs > 0) * pairs.sum(axis=0)[None, :]).sum(axis=1)[row]
            longer_known = known_here
    bits[open_] += np.log2(np.maximum(256 - known_here[open_], 1))
    return bits
