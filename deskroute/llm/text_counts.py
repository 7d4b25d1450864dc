"""Counts over whole texts, taken by one pass of a byte transducer.

The transducer reads UTF-8 bytes. Its state tells whether the last byte was part
of a word; a table maps each byte to its kind, and a second one maps state and
kind to what the step emits: a word that begins or ends, a capital, a symbol, a
byte that continues a code point. Both tables are applied to a whole block of
texts at once. The words found enter a hash table that compares their bytes, so
words with equal hashes are never taken for one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskroute.llm.words import Words, blocks, utf8

_COUNTS = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")

_GAP, _LETTER, _CAPITAL, _SYMBOL, _CONTINUED = range(5)
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _GAP
_KIND[ord("A") : ord("Z") + 1] = _CAPITAL
_KIND[list(b"#$%&*|")] = _SYMBOL
_KIND[0x80:0xC0] = _CONTINUED

# What a step emits, by the state before it (0 between words, 1 inside one) and the byte's kind.
_BEGINS, _ENDS, _IS_CAPITAL, _IS_SYMBOL, _CONTINUES = (1 << i for i in range(5))
_EMITTED = np.zeros((2, 5), np.uint8)
_EMITTED[0, 1:] = _BEGINS
_EMITTED[1, _GAP] = _ENDS
_EMITTED[:, _CAPITAL] |= _IS_CAPITAL
_EMITTED[:, _SYMBOL] |= _IS_SYMBOL
_EMITTED[:, _CONTINUED] |= _CONTINUES


def _distinct(words: Words) -> np.ndarray:
    """How many different words each text holds."""
    numbers, distinct = words.encode()
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.per_text))
    pairs = pa.array(text * max(len(distinct), 1) + numbers).unique().to_numpy()
    return np.bincount(pairs // max(len(distinct), 1), minlength=len(words.offsets) - 1)


def _count_block(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8(texts)
    # A gap before every text sets the state back, and one after the last ends its word.
    kinds = np.insert(_KIND[data], offsets, _GAP)
    bounds = offsets + np.arange(len(offsets))
    emitted = _EMITTED[(kinds[:-1] != _GAP).astype(np.uint8), kinds[1:]]

    def places(what: int) -> np.ndarray:
        return np.flatnonzero(emitted & what)

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, bounds))

    begins, ends = places(_BEGINS), places(_ENDS)
    first = np.searchsorted(begins, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    words = Words(data, offsets, begins - text, ends - text, first)
    return [
        np.diff(first), _distinct(words), per_text(places(_IS_CAPITAL)), per_text(places(_IS_SYMBOL)),
        np.diff(offsets) - per_text(places(_CONTINUES)),
    ]


def _count(texts: pa.Array) -> pa.Array:
    parts = [_count_block(b["text"]) for b in blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0, np.int64)] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(_COUNTS))


def text_counts(text: str) -> Column:
    """A struct of longs: n_words, n_distinct, n_capitals, n_symbols and n_chars of a text.

    Words are runs of characters other than ASCII white space and differ by case;
    capitals are A-Z; symbols are ``#$%&*|``; n_chars counts code points. Null and
    empty texts count as zero throughout.
    """
    return F.arrow_udf(_count, ", ".join(f"{c} long" for c in _COUNTS))(text)
