"""Word-by-word treatment of whole texts for tokenizers that split at spaces.

No token reaches across a space that follows something else than white space.
So a text's words, each with the space before it, can be treated one by one and
remembered, with the same result as the whole text. Texts with other white
space than single spaces and line feeds are treated as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

_UNUSUAL = re.compile(r"[^\S \n]|[ \n] |\0")
#: Places within a word where a token always ends: between a letter and punctuation, and around a single line feed.
#: A capital I with a dot is left out, since lower-casing makes it end in a mark, which is no letter.
_BORDERS = re.compile(r"""(?<=[^\W\d_İ])(?=[,.;:!?'"#$%&*])|(?<=\S)(?=\n)|(?<=\S\n)(?=\S)""")


def words(text: str) -> list[str] | None:
    """The words of ``text``, each with the space before it; None if it has white space that makes them depend on each other."""
    return None if _UNUSUAL.search(text) else text.replace(" ", "\0 ").split("\0")


class ByWord(dict):
    """``value`` of a text, put together by ``join`` from the values of its words.

    The first ``most`` words and parts of words are remembered.
    """

    def __init__(self, value: Callable, join: Callable, most: int = 300_000):
        super().__init__()
        self.value, self.join, self.most = value, join, most

    def __missing__(self, word: str):
        parts = [word] if word[1:].isalpha() else _BORDERS.split(word)
        value = self.value(word) if len(parts) == 1 else self.join([self[part] for part in parts])
        if len(self) < self.most:
            self[word] = value
        return value

    def __call__(self, text: str | None):
        if not text:
            return self.join(())
        found = words(text)
        return self.value(text) if found is None else self.join(map(self.__getitem__, found))


@lru_cache(2)
def _loaded(data: bytes, most: int) -> ByWord:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)

    def pieces(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    # What the model is given for each Latin letter within a word, and for the space before a word.
    letters = {ord(c): pieces(f"a{c}a") for c in map(chr, range(0x250)) if c.isalpha()}
    letters = {c: found[0][1:-1] for c, found in letters.items() if len(found) == 1}
    space, plain = pieces(" a")[0][:-1], re.compile(f"[{''.join(map(chr, letters))}]+").fullmatch

    def ids(text: str) -> bytes:
        word = text.removeprefix(" ")
        if plain(word):  # one piece, so the library's model can take it at once
            word = word.translate(letters)
            found = [token.id for token in tokenizer.model.tokenize(space + word if text[0] == " " else word)]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(found)}I", *found)

    return ByWord(ids, b"".join, most)


class TokenizerFile:
    """Content of a tokenizers file, which tasks load once per Python process.

    A process remembers ``words`` words, at about 200 bytes each.
    """

    def __init__(self, data: bytes, words: int):
        self.data, self.words = data, words

    @classmethod
    def read(cls, path: str, words: int = 1_600_000) -> TokenizerFile:
        with open(path, "rb") as file:
            return cls(file.read(), words)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers, without special tokens; null is empty."""
        return map(_loaded(self.data, self.words), texts)

    def forget(self) -> None:
        """Release the words that this process remembers."""
        _loaded(self.data, self.words).clear()
