"""Encoding with the tokenizers library, each distinct piece of text once per process."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.corpus import WordCache, use_only

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
#: Texts whose distinct pieces are looked up together.
SLICE = 1024


_WORD = r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,3})"
#: A Latin word and the marks after it, perhaps with another such pair on the next line. The
#: tokenizers' own word split cuts these in the same way; an apostrophe may begin a word there.
PLAIN = re.compile(rf"{_WORD}(?:\n{_WORD})?")
#: Byte-level vocabularies write printable bytes as themselves, the others as characters from 256 up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceIds(WordCache):
    """The ids of each piece, found on first use; at most twice ``limit`` pieces stay cached.

    When the cache is full it becomes the older half, and pieces still in use move over.
    """

    def __init__(self, find, limit: int):
        super().__init__(limit)
        self.find, self.older = find, {}

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = self.find(piece)
        self[piece] = found
        return found


class PieceEncoder:
    """Encodes whole texts by cutting them at spaces and caching the ids of each piece.

    A cut before a space that follows another character is always a border between the
    tokenizers' own words, so the pieces' ids in a row are exactly the ids of the text. With
    ``spaces`` a piece keeps its leading space (byte-level vocabularies); texts with two spaces
    in a row then go to the library as a whole, since a run of spaces is split by what follows.
    """

    def __init__(self, path: str, spaces: bool, limit: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.spaces = spaces
        self.space = chr(BYTE_CHARS[32]) if spaces else ""
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.pieces = PieceIds(self.piece, limit)
        self.marks = PieceIds(self.direct, limit)
        self.line_break = self.direct("\n")

    def direct(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def plain(self, word: str, space: str) -> bytes:
        """The ids of a Latin word, straight from the library's model without its word split."""
        if not self.spaces:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARS)
        return array(self.code, [x.id for x in self.model.tokenize(space + word)]).tobytes()

    def piece(self, piece: str) -> bytes:
        """The ids of a piece that follows a space."""
        found = PLAIN.fullmatch(piece)
        if not found:
            return self.direct(" " + piece if self.spaces else piece)
        word, marks, below, more = found.groups()
        ids = self.pieces[word] if marks or below else self.plain(word, self.space)
        if marks:
            ids += self.marks[marks]
        if below:
            ids += self.line_break + self.plain(below, "")
            if more:
                ids += self.marks[more]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of type ``dtype``."""
        use_only(self.pieces, self.marks)
        out: list[bytes] = []
        for at in range(0, len(texts), SLICE):
            out += self._encode(texts[at : at + SLICE])
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        heads, rest = [b""] * len(texts), list(texts)
        if self.spaces:
            for i, text in enumerate(texts):
                head, space, tail = (text, "", "") if "  " in text else text.partition(" ")
                heads[i], rest[i] = self.direct(head), tail if space else None
        # Arrow finds the distinct pieces and strings their ids together; null has no pieces
        split = pc.split_pattern(pa.array(rest, pa.large_string()), " ")
        pieces = split.flatten().dictionary_encode()
        ids = pa.array(map(self.pieces.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        joined = ids.take(pieces.indices)
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(joined) + 1][split.offsets.to_numpy()]
        data = memoryview(data or b"")
        return [head + data[a:b] for head, a, b in zip(heads, ends, ends[1:])]


@lru_cache(maxsize=2)
def piece_encoder(path: str, spaces: bool) -> PieceEncoder:
    """One encoder per Python process and file, kept between tasks."""
    return PieceEncoder(path, spaces)
