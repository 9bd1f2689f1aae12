"""Token ids of whole texts, exactly as the `tokenizers` library gives them, at several times its speed."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: The pre-tokenizer whose pieces never cross a single space, so that words can be encoded one by one.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
#: A run of white space with a space inside it, or at the end of the text: the only pieces that cross a space.
CROSSING = re.compile(r"\s \s|\s $")
#: A Latin word and the punctuation after it, which are encoded apart (no apostrophe: contractions are pieces of their own).
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words remembered per Python worker; beyond this the memory starts anew.
MAX_WORDS = 700_000


def tokenizer_path(name: str) -> str:
    """`name` itself if it is a path, else that file in the folder TOKENIZER_DIR, as the calling process sees it."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class Encoder:
    """Encodes texts without added special tokens, truncation or padding.

    Strings of special tokens inside a text become those tokens, the library's default. Ids are
    returned as little-endian unsigned integers of `dtype`, the smallest that holds the vocabulary.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        self.by_word = not spec["normalizer"] and all(pre.get(k) == v for k, v in BYTE_LEVEL.items())
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.ends: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece that the pre-tokenizer would hand to the model whole."""
        text = (piece if piece.isascii() else piece.encode().decode("latin-1")).translate(self.letters)
        return array(self.dtype.char, [token.id for token in self.tokenizer.model.tokenize(text)]).tobytes()

    def _word(self, word: str, before: str = " ") -> bytes | None:
        """Ids of a word after a space or nothing; None if it is for the library to split."""
        found = WORD.fullmatch(word)
        if found:
            end = found[2]
            if end not in self.ends:
                self.ends[end] = self._piece(end) if end else b""
            return self._piece(before + found[1]) + self.ends[end]
        head, newline, tail = word.partition("\n")
        if newline and head and tail:
            parts = self._word(head, before), self._word(tail, "")
            return None if None in parts else self._piece(newline).join(parts)
        return None

    def _learn(self, words: set[str]) -> None:
        """Add `words`, each with a space before it, to the memory."""
        new = {word: self._word(word) for word in words}
        rest = [word for word, ids in new.items() if ids is None]
        self.words.update(new)
        self.words.update(zip(rest, self._library([" " + word for word in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._library(texts)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
            self.ends.clear()
        out: list[bytes | None] = [None] * len(texts)
        whole, split, missing = [], [], set()
        for i, text in enumerate(texts):
            first, *words = text.split(" ")
            start = self._word(first, "")
            if start is None or CROSSING.search(text) or any(s in text for s in self.special):
                whole.append(i)
            else:
                split.append((i, start, words))
                missing.update(set(words).difference(self.words))
        self._learn(missing)
        get = self.words.__getitem__
        for i, start, words in split:
            out[i] = start + b"".join(map(get, words))
        for i, ids in zip(whole, self._library([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=4)
def encoder(name: str) -> Encoder:
    """The encoder of a tokenizer file, kept by the Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_path(name))
