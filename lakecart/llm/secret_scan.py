"""Finds credentials in texts, also where they are wrapped in layers of encoding.

A text starts a worklist of layers. Each layer is scanned for secrets and then
unwrapped: percent escapes and Unicode escapes are resolved in place, base64 runs
are decoded, and compressed data is unpacked. What comes out is a new layer, until
none is new. Unpacked data may be of any size: it comes in pieces, one layer each, and a
piece is done with before the next is unpacked. Every layer knows which span of the text each of its characters came
from, so findings always name spans of the text itself.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import use_small_batches

#: Kinds of findings with their patterns, the group to measure and its least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
ORDER = {kind: i for i, kind in enumerate(KINDS)}

#: Percent escapes, the escapes \xHH, \uHHHH, \u{H...}, \UHHHHHHHH and &#xH...; of characters, and those of JSON.
ESCAPE = re.compile(
    r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}"
    r"|\\U([0-9A-Fa-f]{8})|&#x([0-9A-Fa-f]{1,6});|\\(?P<sign>[nrtbf/\"'\\])"
)
SIGNS = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "f": "\f"}
#: A line that may be part of a wrapped run ends like this, escapes included.
UNSPACED_END = re.compile(r"\S{60}\r?\Z")
#: The shortest secret has 16 characters, which fill 22 of base64. Long lines may be wrapped.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{22,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*")
#: First bytes of gzip, bzip2, xz and zlib data.
PACKED = re.compile(r"\x1f\x8b\x08|BZh[1-9]1AY&SY|\xfd7zXZ\x00|^\x78[\x01\x5e\x9c\xda]")
#: Unpacked data is scanned in pieces of about so many bytes, cut at line ends. A longer line stays whole.
PIECE = 64 * 2**20
#: A line that a base64 run may continue after.
WRAPPED = re.compile(rb"[A-Za-z0-9+/_-]{60}\r?\Z")

Spans = Callable[[int, int], tuple[int, int]]


class Layer(NamedTuple):
    """A text to scan; ``origin`` maps a span of it to a span of the document.

    ``more`` unpacks what follows a piece, for packed data that begins in it and ends later.
    """

    text: str
    origin: Spans
    more: Callable[[], Iterator[bytes]] = lambda: iter(())


def _resolve_escapes(layer: Layer) -> Iterator[Layer]:
    """Each line with escapes once more, with its escapes replaced by their characters.

    No secret crosses a line end, but encoded runs may be wrapped over lines, so lines
    that may belong to one run stay together.
    """
    text = layer.text

    def goes_on(end: int) -> bool:
        return UNSPACED_END.search(text, max(0, end - 61), end) is not None

    done = 0
    for escape in ESCAPE.finditer(text):
        if escape.start() < done:
            continue
        begin = text.rfind("\n", 0, escape.start()) + 1
        while begin > done and goes_on(begin - 1):
            begin = text.rfind("\n", 0, begin - 1) + 1
        end = text.find("\n", escape.end())
        while end >= 0 and goes_on(end):
            end = text.find("\n", end + 1)
        done = end = len(text) if end < 0 else end
        parts, starts, at = [], [], begin
        for found in ESCAPE.finditer(text, begin, end):
            if sign := found["sign"]:
                char = SIGNS.get(sign, sign)
            elif (code := int(found[found.lastindex], 16)) <= 0x10FFFF:
                char = chr(code)
            else:
                continue
            parts.append(text[at : found.start()] + char)
            starts.extend(range(at, found.start() + 1))
            at = found.end()
        parts.append(text[at:end])
        starts.extend(range(at, end + 1))

        def origin(a: int, b: int, starts=starts) -> tuple[int, int]:
            return layer.origin(starts[a], starts[b])

        yield Layer("".join(parts), origin)


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decoded base64 runs, one character per byte.

    A run may begin with other letters, such as a folder name, so each of the four
    ways to align it is tried; wrong ones give noise without secrets.
    """
    for run in BASE64.finditer(layer.text):
        places = [i for i in range(run.start(), run.end()) if layer.text[i] not in "\r\n"]
        letters = "".join(layer.text[i] for i in places).replace("-", "+").replace("_", "/")
        for skip in range(4):
            body = letters[skip:]
            body = body[: len(body) - (len(body) % 4 == 1)]
            data = binascii.a2b_base64(body + "=" * (-len(body) % 4))

            def origin(a: int, b: int, skip=skip, places=places) -> tuple[int, int]:
                first = skip + a // 3 * 4 + a % 3
                last = min(skip + (b - 1) // 3 * 4 + (b - 1) % 3 + 1, len(places) - 1)
                return layer.origin(places[first], places[last] + 1)

            yield Layer(data.decode("latin-1"), origin)


def _inflate(magic: str, packed: Iterator[bytes]) -> Iterator[bytes]:
    """Unpack data in small steps; damaged data raises an error."""
    step = min(PIECE, 2**20)
    if magic.startswith(("BZh", "\xfd")):
        unpacker = bz2.BZ2Decompressor() if magic.startswith("BZh") else lzma.LZMADecompressor()
        for part in packed:
            yield unpacker.decompress(part, step)
            while not unpacker.eof and not unpacker.needs_input:
                yield unpacker.decompress(b"", step)
            if unpacker.eof:
                return
    else:
        unpacker = zlib.decompressobj(47)
        for part in packed:
            data = unpacker.decompress(part, step)
            yield data
            while not unpacker.eof and (data or unpacker.unconsumed_tail):
                data = unpacker.decompress(unpacker.unconsumed_tail, step)
                yield data
            if unpacker.eof:
                return


def _line_end(data: bytes) -> int:
    """Where the last line ends that nothing after it belongs to; 0 if there is none."""
    at = data.rfind(b"\n")
    while at >= 0 and WRAPPED.search(data, max(0, at - 61), at):
        at = data.rfind(b"\n", 0, at)
    return at + 1


def _pieces(data: Iterator[bytes]) -> Iterator[bytes]:
    """Join unpacked data to pieces that no secret or encoded run crosses.

    Damaged data ends the last piece; if it would be the first one, there is none.
    """
    held, size, least, first = [], 0, PIECE, True
    try:
        for part in data:
            held.append(part)
            size += len(part)
            if size > least:
                whole = b"".join(held)
                end = _line_end(whole)
                if end:
                    yield whole[:end]
                    first = False
                held, size = [whole[end:]], len(whole) - end
                # Without a line end the piece doubles before the next look.
                least = max(PIECE, 2 * size)
    except (OSError, EOFError, lzma.LZMAError, zlib.error):
        if first:
            return
    yield b"".join(held)


def _skip(data: Iterator[bytes], n: int) -> Iterator[bytes]:
    """The data after its first ``n`` bytes."""
    for part in data:
        if n < len(part):
            yield part[n:]
        n = max(0, n - len(part))


def _unpack(layer: Layer) -> Iterator[Layer]:
    """Unpacked data in pieces, one character per byte."""
    for magic in PACKED.finditer(layer.text):
        span = layer.origin(magic.start(), len(layer.text))

        def unpacked(start=magic.start(), kind=magic[0]) -> Iterator[bytes]:
            def packed() -> Iterator[bytes]:
                yield layer.text[start:].encode("latin-1", "replace")
                yield from layer.more()

            return _inflate(kind, packed())

        done = 0
        for piece in _pieces(unpacked()):
            done += len(piece)
            yield Layer(
                piece.decode("latin-1"),
                lambda a, b, span=span: span,
                lambda done=done, unpacked=unpacked: _skip(unpacked(), done),
            )


def _unwrap(layer: Layer) -> Iterator[Layer]:
    for unwrap in (_resolve_escapes, _decode_base64, _unpack):
        yield from unwrap(layer)


def _scan(layer: Layer) -> Iterator[tuple[int, int, str]]:
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(layer.text):
            if match.end(group) - match.start(group) >= least:
                yield *layer.origin(*match.span()), kind


def find_secrets(text: str | None) -> tuple[list, list]:
    """Findings in the text as it stands, and all findings, each as sorted (start, end, kind).

    Spans count code points; the end is exclusive. A layer that comes up again at
    the same place is not unwrapped again, so data that unpacks to itself ends too.
    """

    def in_order(found):
        return sorted(set(found), key=lambda span: (span[0], ORDER[span[2]], span[1]))

    whole = Layer(text or "", lambda a, b: (a, b))
    base = list(_scan(whole))
    found, seen = set(base), set()
    # Each layer's inner layers are made one by one, so few are in memory at once.
    todo = [_unwrap(whole)]
    while todo:
        inner = next(todo[-1], None)
        if inner is None:
            todo.pop()
        elif inner.text:
            digest = hashlib.blake2b(inner.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            place = (digest, inner.origin(0, len(inner.text)))
            if place not in seen:
                seen.add(place)
                found.update(_scan(inner))
                todo.append(_unwrap(inner))
    return in_order(base), in_order(found)


def add_secrets(docs: DataFrame, text_column: str = "text", name: str = "secrets") -> DataFrame:
    """Add each whole text's findings as arrays of (start, end, kind), sorted.

    The new column is a struct: ``plain`` holds what the text shows as it stands,
    ``all`` also what its encoded layers hide. NULL and empty texts have no
    findings. A column of the new name is replaced; all rows stay.
    """
    spans = "array<struct<start:int,end:int,kind:string>>"

    @F.pandas_udf(f"plain {spans}, all {spans}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [find_secrets(text) for text in texts]
        rows = [
            [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in both]
            for both in found
        ]
        return pd.DataFrame(rows, columns=["plain", "all"])

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, scan(F.col(text_column)))
