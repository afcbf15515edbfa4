"""Pack tokenized documents into training sequences of a fixed length.

Each task packs its own documents as they stream by. It keeps a fixed number
of open windows and places a document into the fullest one that has room for
it. When none has, the fullest window is filled up with the document's
beginning and emitted, and the rest is placed again. What is left open at the
end is merged into full windows; a last part of a window is emitted in
lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEQUENCES_PER_TASK = 1 << 36
_SPACES = re.compile(r"\s\s")
#: White space and other characters, as the tokenizer tells them apart.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

#: How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = dict(zip(sorted({*range(256)} - _VISIBLE), range(256, 512)))
#: The same for each Latin letter beyond ASCII.
_LETTERS = {c: chr(c).encode().decode("latin-1").translate(_WRITTEN) for c in range(128, 0x250)}


class WordTokens(dict):
    """The token ids of words, as little-endian 32-bit numbers.

    A byte-level tokenizer starts a new group of characters where white space begins, and again at its last
    character. Outside of wide white space, a text's ids are therefore those of its words in a row, and each
    distinct word is encoded once. A word follows a space, which is not written, or starts with its line break.
    Words of up to 64 characters are remembered, at most 2**19 at a time; this bounds memory and changes no id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._encoder = Tokenizer.from_file(path)
        self._model = self._encoder.model
        self._marks: dict[str, bytes] = {}
        added = "|".join(re.escape(t.content) for t in self._encoder.get_added_tokens_decoder().values()) or r"\Z"
        #: White space that may be joined to one token, with what follows: three or more, or two before an end.
        self._wide = re.compile(f"({_SPACE}{{3,}}{_OTHER}*|{_SPACE}{{2}}(?:\\Z|(?:{added}){_OTHER}*))")

    def _encoded(self, text: str) -> bytes:
        return np.array(self._encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        marks = word[len(letters):]
        if not letters.isalpha() or max(letters) > "\u024f" or len(marks) > 3:
            ids = self._encoded(word if word.startswith("\n") else " " + word)
        elif marks:
            # Marks after a letter are a group of their own.
            if marks not in self._marks:
                self._marks[marks] = self._encoded(marks)
            ids = self[letters] + self._marks[marks]
        else:
            # Latin letters are one group, which the model takes directly.
            tokens = self._model.tokenize("\u0120" + (word if word.isascii() else word.translate(_LETTERS)))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        if len(word) <= 64:
            if len(self) >= 1 << 19:
                # The words that came first are the frequent ones.
                kept = dict(itertools.islice(self.items(), 1 << 18))
                self.clear()
                self.update(kept)
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not _SPACES.search(text):
            return self._words(text)
        usual, *others = self._wide.split(text)
        ids = [self._words(usual)]
        for wide, usual in zip(others[::2], others[1::2]):
            ids += self._encoded(wide), self._words(usual)
        return b"".join(ids)

    def _words(self, text: str) -> bytes:
        first, *words = text.replace("\n", " \n").split(" ")
        return self._encoded(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokens:
    """The encoder of a ``tokenizers`` JSON file, loaded once per Python worker."""
    return WordTokens(path)


class WindowPacker:
    """Bounded-space best-fit packing. A piece is ``(document, start, length)``."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.limit = length, open_windows
        self.windows: list[list] = []  # [free, pieces]

    def add(self, document, size: int) -> Iterator[list[tuple]]:
        """Place a document; yields each window that is full."""
        start = 0
        while size - start >= self.length:
            yield [(document, start, self.length)]
            start += self.length
        while start < size:
            rest = size - start
            fits = [w for w in self.windows if w[0] >= rest]
            if fits:
                window = min(fits, key=lambda w: w[0])
            elif len(self.windows) < self.limit:
                window = [self.length, []]
                self.windows.append(window)
            else:
                window = min(self.windows, key=lambda w: w[0])
            taken = min(rest, window[0])
            window[1].append((document, start, taken))
            window[0] -= taken
            start += taken
            if not window[0]:
                self.windows.remove(window)
                yield window[1]

    def finish(self) -> Iterator[list[tuple]]:
        """Merge what is open into full windows, then into powers of two."""
        pieces = [p for w in sorted(self.windows, key=lambda w: w[0]) for p in w[1]]
        self.windows = []
        left = sum(p[2] for p in pieces)
        room, current = 0, []
        for document, start, size in pieces:
            while size:
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                taken = min(size, room)
                current.append((document, start, taken))
                start, size, room, left = start + taken, size - taken, room - taken, left - taken
                if not room:
                    yield current
                    current = []


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, open_windows: int = 64,
         end_token: int = 1) -> DataFrame:
    """Pieces of every document and their places in sequences of ``length`` tokens.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (the token ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place there).
    A document's tokens are those of its text and ``end_token``; a null text is
    empty, so it still has that one. An added token of the tokenizer, such as
    ``<|endoftext|>``, is one token where a text holds it. ``tokenizer_path``, the
    ``tokenizers`` JSON file of a byte-level tokenizer whose added tokens hold no
    space, must be readable on every executor. A repeated row
    is packed again. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokenizer(tokenizer_path), WindowPacker(length, open_windows)
        end = np.array([end_token], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        rows: list[tuple] = []
        size = 0

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence, size
            offset = 0
            for (doc_id, ids), start, n in pieces:
                rows.append((doc_id, start, n, ids[start:start + n].tobytes(), len(ids), sequence, offset))
                offset += n
            sequence += 1
            size += offset

        def flush() -> pa.RecordBatch:
            nonlocal size
            columns = zip(*rows) if rows else [[]] * len(_PIECE)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.types)],
                                               schema=_PIECE)
            rows.clear()
            size = 0
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                for pieces in packer.add((doc_id, ids), len(ids)):
                    place(pieces)
                if size >= 1 << 20:
                    yield flush()
        for pieces in packer.finish():
            place(pieces)
        yield flush()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))


_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
