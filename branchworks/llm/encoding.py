"""Fast exact tokenization: words are encoded once per worker and looked up after that."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Words whose ids do not depend on anything around them: letters of the Latin-1
# range (lower-casing and Unicode composition leave them one to one), with a
# few ASCII marks after them.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]{0,4})")
BROKEN_LINE = re.compile(f"{SIMPLE_WORD.pattern}\n{SIMPLE_WORD.pattern}")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer file, as ``Tokenizer.encode`` would.

    A text is cut at single spaces, where such a tokenizer always starts a new
    token, and each word's ids are kept in tables of at most ``limit`` words.
    Texts that hold the name of a control token go to the tokenizer as they are.
    """

    def __init__(self, path: str, limit: int = 700_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.control = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit
        self.keeps_space = self._ids(" a") != self._ids("a")
        self.lower = self._ids("A") == self._ids("a")
        self.lead = " " if self.keeps_space else ""
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        # Byte-level vocabularies write bytes without a glyph as code points from 256 on.
        self.glyphs = {b: 256 + i for i, b in enumerate(hidden)}
        self.lead_glyph = chr(self.glyphs[32]) if self.keeps_space else ""
        self.after_space: dict[str, bytes] = {}
        self.at_start: dict[str, bytes] = {} if self.keeps_space else self.after_space
        self.marks = {"\n": self._ids("\n")}

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _simple(self, letters: str, mark: str, lead: str) -> bytes:
        """Ids of letters with a mark after them, from the table or newly encoded."""
        table = self.after_space if lead else self.at_start
        found = table.get(letters)
        if found is None:
            glyphs = letters.lower() if self.lower else letters
            if not glyphs.isascii():
                glyphs = glyphs.encode().decode("latin-1").translate(self.glyphs)
            if lead:
                glyphs = self.lead_glyph + glyphs
            found = table[letters] = array("I", [t.id for t in self.tokenizer.model.tokenize(glyphs)]).tobytes()
        if mark:
            if mark not in self.marks:
                self.marks[mark] = self._ids(mark)
            found = table[letters + mark] = found + self.marks[mark]
        return found

    def _word(self, word: str, lead: str) -> bytes | None:
        """Ids of one word, after a space if ``lead`` is one; None if more white space meets that space."""
        if simple := SIMPLE_WORD.fullmatch(word):
            return self._simple(*simple.groups(), lead)
        if broken := BROKEN_LINE.fullmatch(word):
            end, mark, start, mark_after = broken.groups()
            return self._simple(end, mark, lead) + self.marks["\n"] + self._simple(start, mark_after, "")
        if lead and (not word or word != word.strip()):
            return None
        found = self._ids(lead + word)
        if lead == self.lead:
            self.after_space[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if max(len(self.after_space), len(self.at_start)) > self.limit:
            self.after_space.clear()
            self.at_start.clear()
        if any(name in text for name in self.control):
            return self._ids(text)
        words = text.split(" ")
        found = list(map(self.after_space.get, words))
        found[0] = self._word(words[0], "")
        if None in found:
            found = [self._word(w, self.lead) if ids is None else ids for w, ids in zip(words, found, strict=True)]
        if None in found or words[0] != words[0].rstrip() or not words[0]:
            words = LONE_SPACE.split(text)
            found = [self._word(words[0], ""), *(self._word(w, self.lead) or self._ids(self.lead + w) for w in words[1:])]
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return TextEncoder(path)
