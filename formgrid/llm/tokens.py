"""Token ids of whole texts; a worker tokenizes a word once for as long as it remembers it.

The tokenizer never joins characters across white space, nor across the border between
an ASCII letter or digit and ASCII punctuation (apostrophes apart). Texts are cut at
those places, and the ids of each piece are looked up by hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from formgrid.llm.words import BYTES, SPACE, UPPER, Texts, hashes, slices, spans

END_OF_DOCUMENT = 1
CACHE_WORDS = 1_000_000
# New words are tokenized many at a time, with this control character after each.
MARK = "\x01"
JOINED_WORDS = 100
ALNUM = UPPER | ((BYTES >= 97) & (BYTES <= 122)) | ((BYTES >= 48) & (BYTES <= 57))
PUNCTUATION = (BYTES > 32) & (BYTES < 127) & ~ALNUM & (BYTES != 39)


def ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Consecutive numbers from each begin on, as many as its length says, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(begins - before, lengths) + np.arange(lengths.sum())


class WordTokenizer:
    """A tokenizer with the ids of words it has met lately."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._plain([MARK])[0]
        self.turn = 0
        # Hashes of the words in order, and each word's place in the arrays below.
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        # By place: the turn a word was last met in, and where its ids begin and end.
        self.met, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts end to end, and the number of ids of each text."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.concatenate([np.array(x, np.uint32) for x in found]),
                np.array([len(x) for x in found], np.int64))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words, which takes far less time when they are joined."""
        if len(self.mark) == 1:
            ids, _ = self._plain([f" {MARK} ".join([*words[i:i + JOINED_WORDS], ""])
                                  for i in range(0, len(words), JOINED_WORDS)])
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(words):  # there are more if a word holds the mark itself
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._plain(words)

    def _forget(self) -> None:
        """Drop at least half of the words, those not met for longest."""
        middle = len(self.met) // 2
        recent = self.met > np.partition(self.met, middle)[middle]
        kept = recent[self.place]
        self.keys, place = self.keys[kept], self.place[kept]
        lengths = self.begins[place + 1] - self.begins[place]
        self.ids = self.ids[ranges(self.begins[place], lengths)]
        self.begins = np.concatenate(([0], np.cumsum(lengths)))
        self.met, self.place = self.met[place], np.arange(len(place), dtype=np.int32)

    def _learn(self, keys: np.ndarray, at: np.ndarray, words: list[str]) -> None:
        """Remember new words; ``at`` says where their hashes belong."""
        ids, lengths = self._words(words)
        self.keys = np.insert(self.keys, at, keys)
        self.place = np.insert(self.place, at, np.arange(len(keys)) + len(self.met))
        self.met = np.concatenate((self.met, np.zeros(len(keys), np.int32)))
        self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        data = texts.data
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            # Their strings stand for single ids and may hold punctuation: no cutting.
            return self._plain([raw[a:b].decode() for a, b in
                                zip(texts.offsets[:-1], texts.offsets[1:], strict=True)])
        breaks = np.zeros(len(data), bool)
        letter, mark = ALNUM[data], PUNCTUATION[data]
        breaks[1:] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        found = spans(texts, SPACE[data], breaks)
        if not len(found.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        keys, which = np.unique(hashes(texts, found, fold=True), return_inverse=True)
        if self.keys.size and self.keys.size + len(keys) > CACHE_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.searchsorted(self.keys, keys, side="right") == at)
        if len(new):
            shown = np.zeros(len(keys), np.int64)
            shown[which] = np.arange(len(which))  # any one place of every word
            begin, end = found.starts[shown[new]].tolist(), found.ends[shown[new]].tolist()
            self._learn(keys[new], at[new],
                        [raw[a:b].decode() for a, b in zip(begin, end, strict=True)])
            at = np.searchsorted(self.keys, keys)
        place = self.place[at]
        self.turn += 1
        self.met[place] = self.turn
        begins = self.begins[place]
        lengths = (self.begins[place + 1] - begins)[which]
        ids = self.ids[ranges(begins[which], lengths)]
        ends = np.cumsum(lengths)
        totals = np.concatenate(([0], ends))
        words_before = np.searchsorted(found.text, np.arange(len(texts) + 1))
        return ids, np.diff(totals[words_before])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept for later tasks."""
    return WordTokenizer(definition)


def tokenize_documents(documents: DataFrame, tokenizer_path: str, max_tokens: int) -> DataFrame:
    """Cut every document's ids, ended by id 1, into pieces of at most ``max_tokens``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids (little-endian unsigned 32-bit numbers). Only a longer document has several
    pieces; a null text is empty and gives the end id alone. The tokenizer's definition
    is read here and travels with the job, so executors need no file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for part in parts:
            for texts in slices(part.column(1)):
                ids, counts = tokenizer.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), END_OF_DOCUMENT)
                counts = counts + 1
                pieces = -(-counts // max_tokens)
                text = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * max_tokens
                length = np.minimum(counts[text] - start, max_tokens)
                ends = np.concatenate(([0], np.cumsum(length))) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text + texts.first)),
                     pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.Array.from_buffers(pa.large_binary(), len(text), [
                         None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                     .cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, piece int, start long, length long, ids binary")
