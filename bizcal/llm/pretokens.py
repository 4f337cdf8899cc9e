"""Texts as sequences of distinct pre-tokens, tokenized once each.

A text is cut where a tokenizer's own pattern always ends a piece: before white
space that follows a word, and before common punctuation that follows an ASCII
letter.  Tokenizing the parts alone then gives the tokens of the whole text,
and a part that occurs many times is tokenized once.  Special strings of the
vocabulary hold neither cut, so they are found as in the whole text.  A text
with white space outside ASCII is one part, since such a character may join
the white space that follows it.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .buffers import is_space, text_bytes

OTHER_SPACES = r"[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
REMEMBERED = 500_000
LONGEST_REMEMBERED = 40


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def pretokens(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct parts, the number of each part in text order, and each row's first part."""
    data, offsets = text_bytes(column)
    space = is_space(data)
    letter = (data | 32) - np.uint8(97) < 26
    mark = np.isin(data, np.frombuffer(b".,;:!?)", np.uint8))
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        cut[1:-1] = (space[1:] & ~space[:-1]) | (mark[1:] & letter[:-1])
        whole = pc.fill_null(pc.match_substring_regex(column, OTHER_SPACES), False)
        for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            cut[offsets[row]:offsets[row + 1]] = False
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    if len(bounds) < 2:
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(bounds, offsets)


def as_strings(column: pa.Array) -> list[str]:
    """A string column without nulls as a list, faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class Remembered:
    """Results of a function on short strings, kept for the strings of later batches."""

    def __init__(self, function):
        self._function, self._known = function, {}

    def __call__(self, strings: list[str]) -> list:
        known = self._known
        out = [known.get(s) for s in strings]
        missing = [i for i, x in enumerate(out) if x is None]
        for i, x in zip(missing, self._function([strings[i] for i in missing]), strict=True):
            out[i] = x
        if len(known) < REMEMBERED:
            known.update((strings[i], out[i]) for i in missing if len(strings[i]) <= LONGEST_REMEMBERED)
        return out


def in_blocks(strings: list[str], encode, size: int = 20_000):
    """``encode`` over blocks, so that few of its result objects live at once."""
    for at in range(0, len(strings), size):
        yield from encode(strings[at:at + size])


@lru_cache(maxsize=2)
def piece_counter(path: str) -> Remembered:
    """The number of tokens of each string, without added special tokens."""
    tokenizer = load_tokenizer(path)
    return Remembered(lambda strings: in_blocks(
        strings, lambda block: map(len, tokenizer.encode_batch_fast(block, add_special_tokens=False))))


def joined_ids(tokenizer, strings: list[str]) -> list[bytes]:
    """The ids of each string from one text with a string per line, for vocabularies without white space."""
    found = tokenizer.encode("\n".join(strings), add_special_tokens=False)
    lines = np.cumsum([0, *(len(s) + 1 for s in strings)])
    starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
    bounds = (4 * np.searchsorted(starts, lines)).tolist()
    ids = np.array(found.ids, "<u4").tobytes()
    return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=2)
def piece_ids(path: str) -> Remembered:
    """The token ids of each string, packed as unsigned 32-bit numbers."""
    tokenizer = load_tokenizer(path)
    if not tokenizer.encode(" \n", add_special_tokens=False).ids:
        return Remembered(lambda strings: in_blocks(strings, lambda block: joined_ids(tokenizer, block), 1000))
    return Remembered(lambda strings: in_blocks(
        strings, lambda block: (np.array(x.ids, "<u4").tobytes()
                                for x in tokenizer.encode_batch_fast(block, add_special_tokens=False))))


def id_counter(path: str):
    """As ``piece_counter``, from the ids that packing remembers too, so that a worker that does both keeps them once."""
    return lambda strings: [len(ids) // 4 for ids in piece_ids(path)(strings)]
