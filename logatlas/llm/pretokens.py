"""Tokenize texts by their distinct pre-tokens.

A byte-level vocabulary never joins a word to what ends it, so a text can be cut
before every blank that a word follows, and after every letter that neither a
letter nor a digit follows.  Each distinct piece is tokenized once and remembered;
texts are then put together from known pieces.  Vocabularies that split texts in
another way get whole texts.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BEFORE_WORD = re.compile(r" (?=\S)")
# For Arrow: the word that a piece begins with, and the rest if it begins with an ASCII sign.
_WORD_AND_REST = r"(?s)^(?P<word> ?\pL+)(?P<rest>[\x00-/:-@\[-`{-\x7F].*)$"
_BLANK_RUN = re.compile(r" (?:\s|\Z)")
_INNER_BLANK = re.compile(r"\s (?:\s|\Z)")  # only here a text can't be cut before the blank
# Such cuts for Spark, only where no version of Unicode could see them differently.
_CUT_BEFORE_WORD = r"(?= [\p{L}\p{N}!-~])"
_CUT_AFTER_WORD = r"(?<=[a-zA-Z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F])(?=[\x00-/:-@\[-`{-\x7F])"
_LONGEST_KEPT = 64  # characters; longer pieces are rarely seen twice
_WORDS_AT_ONCE = 1024  # the library's answer takes far more memory than the ids in it
_WORD_BYTES_AT_ONCE = 1 << 18
_MOST_KEPT = 200_000  # pieces remembered at a time: some 10 MB in a worker, and several times that while they are looked up


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PreTokens:
    """Tokenizes with the `tokenizers` vocabulary file at `path`; `of_ids` says
    what `parts` gives for the ids of each piece (a list, their bytes)."""

    def __init__(self, path: str, of_ids: Callable[[list[int]], object]):
        from tokenizers import Tokenizer

        if not path.endswith(".json"):
            raise ValueError(f"{path}: a vocabulary file of the tokenizers library (.json) is needed")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._of_ids = of_ids
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        rules = json.loads(self._library.to_str())
        split = rules["pre_tokenizer"] or {}
        self._special = [t["content"] for t in rules["added_tokens"]]
        self._cuts = (
            rules["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"])
        )

    def _pieces(self, text: str) -> list[str]:
        if not self._cuts:
            return [text]
        if _BLANK_RUN.search(text):
            first, *rest = _BEFORE_WORD.split(text)
        else:
            first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def parts(self, text: str | None) -> list:
        """What `of_ids` gives for each piece of `text`, in order."""
        if not text:
            return []
        found = self._look_up(pa.array(self._pieces(text), pa.large_string()))
        return [self._of_ids(np.frombuffer(ids, "<u4").tolist()) for ids in found.to_pylist()]

    def _look_up(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each of `pieces`, as `id_bytes` gives them."""
        if self._cuts and not any(token[:1].isalpha() for token in self._special):
            # A word is often known without its comma, so what follows it is looked up apart.
            words, rest = pc.extract_regex(pieces, _WORD_AND_REST).flatten()
            words = pc.coalesce(words, pieces)
        else:
            words, rest = pieces, pa.nulls(len(pieces), pa.large_string())
        # Numbered together with the known words, which come first, new ones get the numbers after them.
        numbered = pa.chunked_array([self._known, words, rest]).dictionary_encode().combine_chunks()
        distinct, numbers = numbered.dictionary, numbered.indices[len(self._known) :]
        ids = pa.concat_arrays([self._known_ids, *self._tokenized(distinct[len(self._known) :])])
        self._remember(distinct, ids, np.bincount(numbers.drop_null(), minlength=len(distinct)))
        found = ids.take(numbers)
        return pc.binary_join_element_wise(
            found[: len(pieces)], found[len(pieces) :], pa.scalar(b"", pa.large_binary()), null_handling="replace", null_replacement="")

    def _tokenized(self, words: pa.LargeStringArray) -> Iterator[pa.LargeBinaryArray]:
        """The ids of `words`, some words at a time."""
        for start, length in parts_of(words, _WORDS_AT_ONCE, _WORD_BYTES_AT_ONCE):
            encoded = self._library.encode_batch_fast(words.slice(start, length).to_pylist(), add_special_tokens=False)
            yield pa.array([id_bytes(e.ids) for e in encoded], pa.large_binary())

    def _remember(self, words: pa.LargeStringArray, ids: pa.LargeBinaryArray, uses: np.ndarray) -> None:
        """Keep `words`, of which the first are the known ones, for later texts."""
        uses[: len(self._uses)] += self._uses
        kept = np.flatnonzero(np.asarray(pc.utf8_length(words)) <= _LONGEST_KEPT)
        if len(kept) > _MOST_KEPT:
            # Those looked up least go, of equals the older: they had more time to turn up again.
            kept = np.sort(kept[np.argsort(uses[kept], kind="stable")[-_MOST_KEPT:]])
        self._known, self._known_ids, self._uses = words.take(pa.array(kept)), ids.take(pa.array(kept)), uses[kept]

    def joined(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, as `id_bytes` gives them.

        Arrow cuts the texts and numbers their distinct words, so that a word is looked
        up once, however often the texts repeat it."""
        by_words, others = [], []
        for n, text in enumerate(texts):
            if text:
                simple = self._cuts and not _INNER_BLANK.search(text) and not any(token in text for token in self._special)
                (by_words if simple else others).append(n)
        out = [b""] * len(texts)
        if not by_words and not others:
            return out
        cut = pc.split_pattern(pa.array([texts[n] for n in by_words], pa.large_string()), " ")
        ends = np.asarray(cut.offsets)
        words = cut.flatten().dictionary_encode()
        distinct, places = words.dictionary, np.array(words.indices, np.int64)
        # No blank comes before the first word of a text.
        firsts = distinct.take(pa.array(places[ends[:-1]]))
        places[ends[:-1]] = len(distinct) + np.arange(len(firsts))
        pieces = [self._pieces(texts[n]) for n in others]
        more = pa.array(chain.from_iterable(pieces), pa.large_string())
        places = np.append(places, len(distinct) + len(firsts) + np.arange(len(more)))
        ends = np.append(ends, ends[-1] + np.cumsum([len(p) for p in pieces], dtype=np.int64))

        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        found = self._look_up(pa.concat_arrays([pc.binary_join_element_wise(blank, distinct, nothing), firsts, more]))
        _, starts, ids = found.take(pa.array(places)).buffers()
        bounds = np.frombuffer(starts, np.int64)[ends].tolist()
        for n, start, end in zip(by_words + others, bounds, bounds[1:]):
            out[n] = ids[start:end].to_pybytes()
        return out


def parts_of(texts: pa.Array, most: int, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive parts of `texts`, each of at most so many texts
    and so many bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    start = before = 0
    while start < len(texts):
        end = max(start + 1, min(start + most, int(np.searchsorted(ends, before + most_bytes, "right"))))
        yield start, end - start
        start, before = end, int(ends[end - 1])


@lru_cache(maxsize=2)
def pre_tokens(path: str, of_ids: Callable[[list[int]], object]) -> PreTokens:
    """One tokenizer per worker process: what it remembers serves later tasks too."""
    return PreTokens(path, of_ids)


def pre_token_column(text: Column, path: str) -> Column:
    """The pre-tokens of `text` in order, cut by Spark itself: the tokens of a text are
    those of its pre-tokens.  A text whose vocabulary can't be cut is one pre-token."""
    rules = pre_tokens(path, len)
    if not rules._cuts:
        return F.array(text)
    cut = F.split(text, f"{_CUT_BEFORE_WORD}|{_CUT_AFTER_WORD}")
    if not rules._special:
        return cut
    special = reduce(or_, [F.contains(text, F.lit(token)) for token in rules._special])
    return F.when(special, F.split(text, _CUT_BEFORE_WORD)).otherwise(cut)


def count_tokens(pieces: list[str], path: str, at_once: int = 512) -> list[int]:
    """How many tokens each of `pieces` has."""
    encode = pre_tokens(path, len)._library.encode_batch_fast
    return [len(e.ids) for n in range(0, len(pieces), at_once) for e in encode(pieces[n:n + at_once], add_special_tokens=False)]


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)
