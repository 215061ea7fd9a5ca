"""Token ids of whole texts from a public tokenizer file, with words encoded once."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Punctuation right after an ASCII letter or digit, where every token ends; apostrophes may belong to a token.
_TOKEN_END = re.compile(rb"[!-&(-/:;=?@|](?<=[0-9a-z].)")
# The characters by which the tokenizer's model writes bytes: printable ones are themselves, the others follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
_WORDS_AT_ONCE = 1 << 20


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, ready to be sent to tasks; by default ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Rows(dict):
    """Numbers words in the order in which they are first looked up, and lists those that are new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    For such a tokenizer a text's ids are its words' ids in a row, so each
    distinct word is encoded once and looked up afterwards. Words are cut where
    punctuation begins, which leaves far fewer distinct ones. The cache starts
    afresh when it is full.
    """

    def __init__(self, content: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.rows = _Rows()
        self.ids, self.starts, self.lengths = array("I"), array("q"), array("q")

    def _ids(self, word: bytes) -> list[int]:
        """A word of lower-case letters is one run for the tokenizer, which its model can take as it is."""
        text = word.decode()
        if word.isalpha() and word.islower():  # ASCII
            return [t.id for t in self.model.tokenize(text)]
        if text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text):
            return [t.id for t in self.model.tokenize(word.decode("latin-1").translate(_BYTE_CHARACTERS))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self) -> None:
        ids = [self._ids(word) for word in self.rows.new]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts.frombytes((len(self.ids) + np.cumsum(lengths) - lengths).tobytes())
        self.lengths.frombytes(lengths.tobytes())
        self.ids.extend(chain.from_iterable(ids))
        self.rows.new.clear()

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        if len(self.rows) > self.most_words:
            self._forget()
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if self.rows.new:
            self._learn()
        lengths = np.frombuffer(self.lengths, np.int64)[rows]
        first = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(np.frombuffer(self.starts, np.int64)[rows] - first, lengths)
        return np.frombuffer(self.ids, np.uint32)[at]

    def encode(self, text: bytes, end_id: int) -> np.ndarray:
        """The ids of a whole UTF-8 text, then ``end_id``."""
        if b"<|" not in text:  # may begin a special token, which is matched by case and as a whole
            text = _TOKEN_END.sub(rb" \g<0>", text.lower())
        words = text.split()
        pieces = [self._encode_words(words[i : i + _WORDS_AT_ONCE]) for i in range(0, len(words), _WORDS_AT_ONCE)]
        return np.concatenate([*pieces, np.array([end_id])]).astype("<u4")
