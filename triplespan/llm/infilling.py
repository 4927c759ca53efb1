"""Texts rearranged so that a model learns to fill in their middle.

Each text is cut at two of its units (a word with the blanks before it) into prefix, middle and
suffix, which change places behind markers.  Texts are kept as independent zstandard frames of
some ten thousand characters with running counts of units and characters.  A cut decompresses
the one frame that holds it; every other frame moves to its new place as it is.  Digests read
the frames one after another, so a long text is never put together for them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import zstandard
from pyspark.sql import DataFrame

from triplespan.llm.common import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_CHARS = 32_768
_UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_WORD_END = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")


def cut_into_pieces(text: str) -> Iterator[str]:
    """Pieces of a text that end with a word, of ``FRAME_CHARS`` characters or little more."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + FRAME_CHARS - 1)
        stop = end.end() if end else len(text)
        yield text[start:stop]
        start = stop


def count_units(piece: bytes) -> int:
    """Words of a piece, and one more for blanks at its end."""
    return len(piece.split()) + piece[-1:].isspace()


def framed(docs: DataFrame) -> DataFrame:
    """doc_id, and the text as ``frames`` with the ``units`` and ``chars`` up to the end of each.

    Null and empty texts have no frames.  Repeated rows stay repeated."""

    def run(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            rows = []
            for doc_id, text in b:
                frames, units, chars = [], [0], [0]
                for piece in cut_into_pieces(text or ""):
                    data = piece.encode()
                    frames.append(compress(data))
                    units.append(units[-1] + count_units(data))
                    chars.append(chars[-1] + len(piece))
                rows.append((doc_id, frames, units[1:], chars[1:]))
            yield rows

    return map_rows(
        docs.select("doc_id", "text"), run, "doc_id long, frames array<binary>, units array<long>, chars array<long>"
    )


class FramedText:
    """A text in frames, of which only those at a cut are read."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int]):
        self.frames, self.units, self.chars = frames, units, chars
        self.read = zstandard.ZstdDecompressor().decompress
        self.write = zstandard.ZstdCompressor(level=1).compress

    def piece(self, frame: int, start: int = 0, stop: int | None = None) -> list[bytes]:
        """A frame for some of the characters of one, none if there are no characters."""
        part = self.read(self.frames[frame]).decode()[start:stop]
        return [self.write(part.encode())] if part else []

    def place(self, unit: int) -> tuple[int, int]:
        """Frame, and character in it, behind so many units."""
        if not unit:
            return 0, 0
        at = bisect_left(self.units, unit)
        inside = unit - (self.units[at - 1] if at else 0)
        return at, next(islice(_UNIT.finditer(self.read(self.frames[at]).decode()), inside - 1, None)).end()

    def chars_before(self, place: tuple[int, int]) -> int:
        return (self.chars[place[0] - 1] if place[0] else 0) + place[1]

    def between(self, start: tuple[int, int], stop: tuple[int, int]) -> list[bytes]:
        """The frames from one place to another; only those that a place cuts are written anew."""
        (first, left), (last, right) = start, stop
        if first == last:
            return self.piece(first, left, right)
        head = self.piece(first, left) if left else []
        tail = self.piece(last, 0, right) if right else []
        return [*head, *self.frames[first + bool(left) : last], *tail]

    def holds(self, markers: re.Pattern) -> bool:
        """Whether a marker occurs.  Markers have no blanks, so none reaches over two frames."""
        return any(markers.search(self.read(f).decode()) for f in self.frames)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]


def fill_in_middle(stored: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the ``framed`` texts, ``suffix_first`` percent of these with the suffix in front.

    One row per document: doc_id, n (units), form, prefix_chars, middle_chars and ``output``,
    the frames of the new text (see ``output_texts``).  Form ``psm`` is prefix, suffix, middle;
    ``spm`` is suffix, prefix, middle, each behind its marker.  Form ``plain`` keeps the text and
    has no lengths; empty texts and texts that hold a marker themselves stay plain.
    Documents without an id share one set of draws.
    """

    def run(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        write = zstandard.ZstdCompressor(level=1).compress
        of_prefix, of_suffix, of_middle = (write(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE))
        markers = re.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
        for b in batches:
            rows = []
            for doc_id, frames, units, chars in b:
                text, n = FramedText(frames, units, chars), units[-1] if units else 0
                one, two, chosen, order = _draws(seed, doc_id)
                if not n or chosen % 100 >= percent or text.holds(markers):
                    rows.append((doc_id, n, "plain", None, None, frames))
                    continue
                first, second = (text.place(k) for k in sorted((one % (n + 1), two % (n + 1))))
                prefix = [of_prefix, *text.between((0, 0), first)]
                middle = [of_middle, *text.between(first, second)]
                suffix = [of_suffix, *text.between(second, (len(frames), 0))]
                form = "spm" if order % 100 < suffix_first else "psm"
                output = [*suffix, *prefix, *middle] if form == "spm" else [*prefix, *suffix, *middle]
                before = text.chars_before(first)
                rows.append((doc_id, n, form, before, text.chars_before(second) - before, output))
            yield rows

    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    return map_rows(stored.select("doc_id", "frames", "units", "chars"), run, columns)


def original_pieces(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an ``output``, one decompressed frame after another."""
    read = zstandard.ZstdDecompressor().decompress
    parts: dict[bytes, list[bytes]] = {b"": []}
    part = parts[b""]
    for frame in output:
        piece = read(frame) if form != "plain" else b""
        if piece in (PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()):
            part = parts[piece] = []
        else:
            part.append(frame)
    for marker in ("", PREFIX, MIDDLE, SUFFIX):
        yield from map(read, parts.get(marker.encode(), []))


def digests(filled: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with output_sha256 and restored_sha256 in place of ``output``:
    the SHA-256 of the new text, and of the original as rebuilt from it."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        read = zstandard.ZstdDecompressor().decompress
        for b in batches:
            rows = []
            for *row, output in b:
                new, restored = hashlib.sha256(), hashlib.sha256()
                for frame in output:
                    new.update(read(frame))
                for piece in original_pieces(output, row[2]):
                    restored.update(piece)
                rows.append((*row, new.hexdigest(), restored.hexdigest()))
            yield rows

    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return map_rows(filled.select(*kept, "output"), run, columns)


def output_texts(filled: DataFrame) -> DataFrame:
    """doc_id and the new ``text`` of the rows of ``fill_in_middle``, as a model is trained on it."""

    def run(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        read = zstandard.ZstdDecompressor().decompress
        for b in batches:
            yield [(doc_id, b"".join(map(read, output)).decode()) for doc_id, output in b]

    return map_rows(filled.select("doc_id", "output"), run, "doc_id long, text string")
