"""Token ids of texts, with the ids of words remembered.

Byte-level tokenizers cut a text into words by a fixed pattern and encode each for itself, so a
worker that has met a word needn't encode it again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words that a worker remembers at most (about 50 MB, which it keeps between tasks), and the longest of them.
REMEMBERED, LONGEST = 300_000, 64
#: Longer texts are encoded word by word, so that their words are never all held.
LONG_TEXT = 1 << 22
#: How byte-level tokenizers cut texts into words.
WORD = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of common characters only, with a faster library.
COMMON_WORD = re.compile(r"'(?:[sdmt]|ll|ve|re)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
COMMON = re.compile("[\t-\r -~ À-ɏЀ-ҁҊ-ӿ‐-‧‰-⁞]*+")


class TokenIds(dict):
    """Maps a word to its ids, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        cut, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        self.by_word = (cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space") and not parts["normalizer"]
                        and not parts["truncation"] and not any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added))
        self.written = re.compile("|".join(re.escape(a["content"]) for a in sorted(added, key=lambda a: -len(a["content"]))) or "(?!)")

    def learn(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, equal to those of the tokenizer without special tokens around them."""
        if len(self) > REMEMBERED:
            self.clear()
        words: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            if self.by_word and len(text) <= LONG_TEXT and not self.written.search(text):
                words[i] = (COMMON_WORD if COMMON.fullmatch(text) else WORD).findall(text)
        self.learn([word for word in set(chain.from_iterable(words.values())).difference(self) if len(word) <= LONGEST])
        return [np.frombuffer(b"".join(map(self.__getitem__, words[i]) if i in words else self.whole(text)), "<u4") for i, text in enumerate(texts)]

    def whole(self, text: str) -> Iterator[bytes]:
        """Ids of a text that is very long or holds written special tokens."""
        if not self.by_word or self.written.search(text):
            yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            yield from (self[match[0]] for match in WORD.finditer(text))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The ids of a tokenizer file, loaded once in each worker; tasks are parallel, so the tokenizer isn't."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenIds(path)
