"""Fast exact tokenisation: encode each distinct chunk of text once per Python worker.

A chunk is a run of white space with the word after it. The word-level and
byte-level vocabularies used here always split before white space that follows
a word, so the ids of a text are the ids of its chunks, one after another.
"""

from __future__ import annotations

import os
import re
from array import array

#: White space as the vocabularies see it: the separators U+001C to U+001F are not part of it.
SPACE = r"[^\S\x1c-\x1f]"
CHUNK = re.compile(rf"{SPACE}*[\S\x1c-\x1f]+|{SPACE}+")
#: Letters that stay single letters in composed form; a run of them is one word to either vocabulary.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A plain word, perhaps on a new line or before punctuation (no apostrophes: they can join a word).
PLAIN = re.compile(rf"(\n?)( ?[{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
REMEMBERED_CHUNKS = 400_000
ID_BYTES = 4


class _Known(dict):
    """Ids by chunk, worked out when a chunk is first asked for."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = [c for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c)]
        self.spelling = {ord(c): self._symbols(c) for c in letters}
        self.spelling[ord(" ")] = self._symbols(" a").removesuffix(self._symbols("a"))
        self.older: dict[str, bytes] = {}

    def _symbols(self, text: str) -> str:
        """The text as the vocabulary's merges spell it."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            plain = PLAIN.fullmatch(chunk)
            if plain is None:
                ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
            elif plain[1] or plain[3]:
                ids = (self[plain[1]] if plain[1] else b"") + self[plain[2]] + (self[plain[3]] if plain[3] else b"")
            else:
                ids = array("I", [t.id for t in self.model.tokenize(chunk.translate(self.spelling))]).tobytes()
        self[chunk] = ids
        return ids

    def turn(self) -> None:
        """Start a new generation; chunks that come back are taken over from the older one."""
        self.older = dict(self)
        self.clear()


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    At most two generations of about ``limit`` chunks are remembered.
    """

    _by_path: dict[str, "ChunkEncoder"] = {}

    def __init__(self, path: str, limit: int = REMEMBERED_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.limit = limit
        self.known = _Known(path)

    @classmethod
    def of(cls, path: str) -> "ChunkEncoder":
        """The worker's encoder for a vocabulary file, kept between tasks."""
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    def encode(self, texts: list[str | None], end: bytes = b"") -> list[bytes]:
        """The ids of each text (null: none), each followed by ``end``."""
        out = []
        for text in texts:
            if len(self.known) > self.limit:
                self.known.turn()
            out.append(b"".join(map(self.known.__getitem__, CHUNK.findall(text or ""))) + end)
        return out


def slices(texts: list, characters: int = 2_000_000):
    """(start, stop) of consecutive runs of texts with about so many characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
