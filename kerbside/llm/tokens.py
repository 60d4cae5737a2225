"""Token ids of texts, each distinct word encoded once."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from kerbside.llm.texts import Texts, distinct

# A word that lower case makes one run of letters, and the mark that may follow it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_MOST_WORDS = 2_000_000


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process, which one task after the other uses."""
    return WordEncoder(vocabulary)


class _Known:
    """The ids of words by the words' hashes, in ascending order of these."""

    def __init__(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.lengths = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, starts), (self.lengths, lengths)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(found, place) of each hash."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool), at


class WordEncoder:
    """Ids of whole texts under a BPE vocabulary that lowers case, drops white space and marks word ends.

    Words are told by 64-bit hashes. New plain words go to the BPE model alone, many at once, and its word-end
    marks tell them apart; all others take the vocabulary's own way. What has been encoded is kept, and dropped
    when it passes ``_MOST_WORDS`` words.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(vocabulary)
        suffix = self.whole.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the vocabulary must mark word ends")
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # The vocabulary writes bytes as Latin-1 letters, but for these, which end the letters ß, à and í.
        self.unprinted = [(letter.encode()[1:].decode("latin-1"), written(letter)[0][0][1]) for letter in "ßàí"]
        words = self.whole.get_vocab()
        self.last = np.zeros(max(words.values()) + 1, bool)
        self.last[[k for word, k in words.items() if word.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.recent = _Known(), _Known()
        self.ids, self.used = np.zeros(1, "<u4"), 1  # the first place is for the id that ends a text

    def _bytes(self, words: list[str]) -> Iterable[bytes]:
        encoded = self.whole.encode_batch_fast(words, add_special_tokens=False)
        return (np.array(e.ids, "<u4").tobytes() for e in encoded)

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        matches = list(map(_PLAIN.fullmatch, words))
        stems = [match[1].lower() if match else "" for match in matches]
        plain = list(set(stems) - {""})
        lines = [self._written(" ".join(plain[k:k + 500])) for k in range(0, len(plain), 500)]
        encoded = self.plain.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(e.ids, "<u4") for e in encoded]]).astype("<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        own = dict(zip(plain, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))
        marks = {"": b"", **dict(zip((",", "."), self._bytes([",", "."])))}
        others = self._bytes([word for word, match in zip(words, matches) if not match])
        return [own[stem] + marks[match[2]] if match else next(others) for stem, match in zip(stems, matches)]

    def _written(self, line: str) -> str:
        if line.isascii():
            return line
        line = line.encode().decode("latin-1")
        for byte, letter in self.unprinted:
            line = line.replace(byte, letter)
        return line

    def _learn(self, hashes: np.ndarray, words: Texts) -> None:
        """Keep the ids of new words; ``hashes`` ascend."""
        found = self._encoded(np.insert(words.data, words.bounds[1:-1], 32).tobytes().decode().split(" "))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = self.used + np.cumsum(lengths)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(ends[-1], "<u4")])
        self.ids[self.used:ends[-1]] = np.frombuffer(b"".join(found), "<u4")
        self.used = int(ends[-1])
        self.recent.add(hashes, ends - lengths, lengths)
        if 8 * len(self.recent.hashes) > len(self.known.hashes):
            self.known.add(self.recent.hashes, self.recent.starts, self.recent.lengths)
            self.recent = _Known()

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and each text's bounds among them."""
        texts.find_words()
        hashes, first, place = distinct(texts.word_hashes())
        if len(self.known.hashes) > _MOST_WORDS:
            self._forget()
        new = ~(self.known.find(hashes)[0] | self.recent.find(hashes)[0])
        if new.any():
            self._learn(hashes[new], texts.cut(texts.starts[first[new]], texts.ends[first[new]]))
        starts, lengths = np.zeros((2, len(hashes)), np.int64)
        for words in (self.known, self.recent):
            found, at = words.find(hashes)
            starts[found], lengths[found] = words.starts[at[found]], words.lengths[at[found]]
        self.ids[0] = end_id
        starts = np.insert(starts[place], texts.word_bounds[1:], 0)
        lengths = np.insert(lengths[place], texts.word_bounds[1:], 1)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[texts.word_bounds + np.arange(texts.n + 1)]
