"""Token ids of whole texts by the tokenizers library, each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

# White space and the rest as the tokenizers' own patterns see them: Python
# would also count the characters 1C to 1F as white space.
SPACE, INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# A text is cut before white space, and after Latin letters where white space
# or ASCII punctuation follows. Tokens never reach across these places.
WORD = rf"(?:[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^\s!-/:-@\[-`{{-~])|{INK}+)"
WORDS, SPACED_WORDS = re.compile(WORD), re.compile(rf"{SPACE}*{WORD}|{SPACE}+")
MOST_WORDS = 1_200_000
#: Texts that are encoded together, and new words that are encoded as one text.
TEXTS, JOINED = 250, 200


class WordEncoder:
    """Encodes texts to packed little-endian 32-bit ids.

    ``path`` is a file of the tokenizers library whose splitting starts a new
    token at white space and between letters and punctuation, like those of
    byte-level and word-end BPE. Special tokens in a text are ordinary text,
    and none are added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Words that differ only in what the tokenizer ignores are encoded once.
        plain, spaced, upper = (x.ids for x in self._encode(["a", " a", "A"]))
        self.words = WORDS if plain == spaced else SPACED_WORDS
        self.lowers = plain == upper
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(words, add_special_tokens=False)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        texts = iter(texts)
        while some := list(itertools.islice(texts, TEXTS)):
            listed = [self.words.findall(t.lower() if self.lowers and t.isascii() else t) for t in
                      ("" if t is None else t for t in some)]
            every = set().union(*listed)
            new = every.difference(self.known)
            if len(self.known) + len(new) > MOST_WORDS:
                self.known.clear()
                new = every
            self._learn(new)
            for words in listed:
                yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: set[str]) -> None:
        """Encode new words. Those that one space parts from the next are encoded together, which takes half the time."""
        space = "" if self.words is SPACED_WORDS else " "
        together = [w for w in new if space or w[0] == " " and not w[1:2].isspace()]
        alone = list(new.difference(together))
        self.known.update(zip(alone, (array("I", x.ids).tobytes() for x in self._encode(alone))))
        parts = [together[i:i + JOINED] for i in range(0, len(together), JOINED)]
        for words, found in zip(parts, self.tokenizer.encode_batch([space.join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.cumsum([0] + [len(w) + len(space) for w in words])
            cuts = (4 * np.searchsorted([a for a, _ in found.offsets], starts)).tolist()
            self.known.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same worker."""
    return WordEncoder(path)
