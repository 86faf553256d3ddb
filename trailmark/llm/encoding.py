"""Whole-text encoders for the two kinds of BPE vocabulary the jobs use.

Both read a vocabulary file of the ``tokenizers`` library and return exactly
the ids of its ``encode(text, add_special_tokens=False)``.  Ordinary text goes
through tiktoken's merge loop over the same vocabulary, which takes about a
fifth of the time; text outside the stated alphabet, or holding a special
token, goes through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

IDS = np.dtype("<u4")

#: Anything but ASCII text, Latin letters and the usual quotation marks.
UNUSUAL = re.compile("[^\t\n\r -~¡«»¿À-ÖØ-öø-įĲ-ſ–—‘’“”„…€]")
#: Pieces that stand apart from the letters around them: endings such as 's,
#: single digits and runs of marks.
ENDING = re.compile("'(?:s|t|re|ve|m|ll|d)")
APART = re.compile(ENDING.pattern + r"|[0-9]|(?:[^\w\s]|_)+")
MARKS = re.compile("[!-/:-@\\[-`{-~¡«»¿–—‘’“”„…€]+")
DIGIT = re.compile("[0-9]")

WORDS_OR_MARKS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPACES = re.compile(r"\s\s+")
#: The merge loop's pattern runs out of stack on much longer white space.
LONG_SPACE = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Vocabulary:
    """A vocabulary file.  Most texts need no ``library``, so it is loaded for the
    first one that does."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_file(self.path)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=IDS)


class WordEncoder:
    """BPE with word ends over lower-cased text; white space separates words.

    The merge loop sees each piece with a closing space, which plays the part
    of the vocabulary's end-of-word mark.
    """

    def __init__(self, path: str):
        self.whole = _Vocabulary(path)
        letters, ranks = byte_letters(), {}
        tokens = self.whole.ids | self.whole.added
        self.strings = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.strings[i] = token
        for token, i in self.whole.ids.items():
            if token in self.whole.added:
                continue
            ends = token.endswith("</w>") and token != "</w>"
            stem = token[: -len("</w>")] if ends else token
            ranks[bytes(letters[c] for c in stem) + b" " * ends] = i
        self.merges = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or UNUSUAL.search(text):
            return self.whole.encode(text)
        text = text.lower().replace("\n", " ").replace("\t", " ").replace("\r", " ")
        if ENDING.search(text):
            text = APART.sub(r" \g<0> ", text)
        else:  # the same pieces, found faster
            text = DIGIT.sub(r" \g<0> ", MARKS.sub(r" \g<0> ", text))
        return np.array(self.merges.encode_ordinary(text + " "), dtype=IDS)

    def decode(self, ids: list[int]) -> str:
        """As ``decode(ids, skip_special_tokens=False)`` of the library for a
        vocabulary without a decoder: the tokens joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids))


class ByteEncoder:
    """Byte-level BPE; a space belongs to the word after it."""

    def __init__(self, path: str):
        self.whole = _Vocabulary(path)
        letters = byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in self.whole.ids.items()
            if token not in self.whole.added
        }
        self.merges, self.merges_plain = (
            tiktoken.Encoding(
                "bytes", pat_str=WORDS_OR_MARKS + spaces, mergeable_ranks=ranks, special_tokens={}
            )
            for spaces in (r"|\s+(?!\S)|\s+", r"|\s")
        )

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text and any(token in text for token in self.whole.added):
            return self.whole.encode(text)
        if not SPACES.search(text):
            # The look-ahead cannot matter, and the pattern without it is matched
            # much faster.
            return self.merges_plain.encode_to_numpy(text)
        if len(text) > LONG_SPACE and any(len(run) > LONG_SPACE for run in SPACES.findall(text)):
            return self.whole.encode(text)
        return self.merges.encode_to_numpy(text)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)
