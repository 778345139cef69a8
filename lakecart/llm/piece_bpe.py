"""SentencePiece tokens that know which bytes of the original text they stand for.

A text is first normalised: at each place the longest entry of the model's character
map that the text continues with is replaced. Every byte that comes out remembers
where the replaced text began, so each token can name its original bytes, however
much normalising changed. The normalised text is then cut where no piece of the
vocabulary can cross, and each part is merged into pieces once.
"""

from __future__ import annotations

import codecs
import math
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as formats

from lakecart.llm.texts import use_small_batches

#: How models write a space.
SPACE = "▁"
#: Parts of more characters are merged anew each time, and so are those met once so many are kept.
LONGEST_KEPT, MOST_KEPT = 64, 400_000


def _mark_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark_each_byte", _mark_each_byte)


class CharacterMap:
    """The model's replacements, in a double-array trie of their UTF-8 bytes.

    The file holds the trie's size in bytes, its units of 32 bits and then the new
    texts, each with a zero byte at its end. A unit has its byte's label, whether a
    key ends there, and the distance to its children.
    """

    def __init__(self, compiled: bytes):
        end = 4 + int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:end], dtype="<u4").tolist()
        self.new_texts = compiled[end:]

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key that the text continues with, and its replacement."""
        found, node = None, self._children(0)
        for place in range(at, len(text)):
            node ^= text[place]
            if self.units[node] & 0x800000FF != text[place]:
                break
            ends = self.units[node] & 0x100
            node = self._children(node)
            if ends:
                found = place + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.new_texts[found[1] : self.new_texts.index(b"\0", found[1])]

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text, and for each of its bytes where the text it stands for begins."""
        parts, places, at = [], [], 0
        while at < len(text):
            # Without a key, one whole character stays.
            size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            size, new = self.longest(text, at) or (size, text[at : at + size])
            parts.append(new)
            places.append((at, len(new)))
            at += size
        begins, sizes = np.array(places, dtype=np.int32).reshape(-1, 2).T
        return b"".join(parts), np.repeat(begins, sizes)


class PieceModel:
    """Encodes and decodes texts by a SentencePiece model of the BPE kind with byte pieces."""

    def __init__(self, model: bytes):
        proto = formats.ModelProto.FromString(model)
        kinds = formats.ModelProto.SentencePiece
        spec = self.spec = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != formats.TrainerSpec.BPE
            or not proto.trainer_spec.byte_fallback
            or proto.trainer_spec.treat_whitespace_as_suffix
            or not spec.escape_whitespaces
            or any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in proto.pieces)
        ):
            raise ValueError("only BPE models with byte pieces and without own symbols can be used")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.ids, self.ranks, self.bytes = {}, {}, {}
        self.surfaces = []
        for i, piece in enumerate(proto.pieces):
            surface = b""
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.ranks[piece.piece] = i, -piece.score
                surface = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.BYTE:
                surface = bytes([int(piece.piece[1:-1], 16)])
                self.bytes[surface[0]] = i
            elif piece.type == kinds.UNKNOWN:
                surface = proto.trainer_spec.unk_surface.encode()
            self.surfaces.append(surface)
        self.sizes = np.ones(len(self.surfaces), dtype=np.int64)
        for piece, i in self.ids.items():
            self.sizes[i] = len(piece.encode())
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        crosses = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.cut = re.compile(r"(?s).+" if crosses else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.parts = Parts(self)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model reads it, and where each of its bytes, and its end, was before."""
        data = text.encode("utf-8", "replace")
        end = len(data)
        places = np.arange(end, dtype=np.int32)
        if self.map:
            data, places = self.map.replace(data)
        if self.spec.remove_extra_whitespaces:
            blank = np.frombuffer(data, dtype=np.uint8) == 32
            drop = blank & np.append(True, blank[:-1])[: len(blank)]
            kept = len(data.rstrip(b" "))
            if kept < len(data):
                end = int(places[kept])
            drop[kept:] = True
            data = np.frombuffer(data, dtype=np.uint8)[~drop].tobytes()
            places = places[~drop]
        if not data:
            return "", np.array([end], dtype=np.int32)
        # A space takes one byte, its sign three.
        places = np.repeat(places, np.where(np.frombuffer(data, dtype=np.uint8) == 32, 3, 1))
        normal = data.decode().replace(" ", SPACE)
        if self.spec.add_dummy_prefix:
            normal = SPACE + normal
            places = np.concatenate([np.repeat(places[:1], 3), places])
        return normal, np.append(places, np.int32(end))

    def merge(self, part: str) -> list[str]:
        """BPE: join the neighbours that make the best piece, the leftmost of equals, until none do."""
        symbols, rank = list(part), self.ranks.get
        pairs = [rank(a + b, math.inf) for a, b in zip(symbols, symbols[1:], strict=False)]
        while pairs and (best := min(pairs)) < math.inf:
            i = pairs.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(symbols[i - 1] + symbols[i], math.inf)
            if i < len(pairs):
                pairs[i] = rank(symbols[i] + symbols[i + 1], math.inf)
        return symbols

    def merge_long(self, part: str) -> list[str]:
        """The same for long parts: the pairs wait in a heap, so the time stays near the length."""
        symbols = list(part)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols)))
        ranks = self.ranks
        waiting = [
            (ranks[a + b], i, a + b)
            for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))
            if a + b in ranks
        ]
        heapify(waiting)
        while waiting:
            _, left, joined = heappop(waiting)
            right = after[left]
            if right == len(symbols) or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = end = after[right]
            before[end] = left
            for a, b in ((before[left], left), (left, end)):
                if a >= 0 and b < len(symbols) and (new := symbols[a] + symbols[b]) in ranks:
                    heappush(waiting, (ranks[new], a, new))
        return [symbol for symbol in symbols if symbol]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a text, and one offset more: token i stands for the bytes from offset i to i + 1."""
        normal, places = self.normalise(text)
        ids = np.frombuffer(b"".join(map(self.parts.__getitem__, self.cut.findall(normal))), dtype=np.int32)
        return ids, places[np.append(0, np.cumsum(self.sizes[ids]))]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; each byte that is no UTF-8 becomes U+FFFD."""
        surfaces = self.surfaces
        data = b"".join([surfaces[i] for i in ids])
        # The space that encoding put before the text goes again.
        first = next((i for i in ids if surfaces[i]), None)
        if self.spec.add_dummy_prefix and first in self.spaced:
            data = data[1:]
        return data.decode("utf-8", "mark_each_byte")


class Parts(dict):
    """Ids of the parts met first, which are mostly the frequent ones, as the bytes of an int32 array."""

    def __init__(self, model: PieceModel):
        self.model = model

    def __missing__(self, part: str) -> bytes:
        merge = self.model.merge if len(part) <= LONGEST_KEPT else self.model.merge_long
        ids: list[int] = []
        for piece in merge(part):
            known = self.model.ids.get(piece)
            ids += [self.model.bytes[byte] for byte in piece.encode()] if known is None else [known]
        found = np.array(ids, dtype=np.int32).tobytes()
        if len(part) <= LONGEST_KEPT and len(self) < MOST_KEPT:
            self[part] = found
        return found


@lru_cache(2)
def piece_model(model_file: bytes) -> PieceModel:
    """The model of a file's content; a Python worker keeps it between tasks."""
    return PieceModel(model_file)


def add_pieces(
    docs: DataFrame, model_file: bytes, text_column: str = "text", name: str = "pieces"
) -> DataFrame:
    """Add each whole text's tokens as a struct of arrays: ``ids`` and ``offsets``.

    Token i stands for the UTF-8 bytes of the text from offsets[i] to offsets[i + 1],
    the end excluded. ``model_file`` is the content of a model file. Texts that look
    like control symbols are ordinary text. NULL and empty texts have no ids and one
    offset. A column of the new name is replaced; all rows and other columns stay.
    """

    @F.pandas_udf("ids array<int>, offsets array<int>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        model = piece_model(model_file)
        return pd.DataFrame([model.encode(text or "") for text in texts], columns=["ids", "offsets"])

    use_small_batches(docs.sparkSession)
    # Marked so that Spark encodes once, not again for each later function of the tokens.
    return docs.withColumn(name, encode.asNondeterministic()(F.col(text_column)))


def add_text_of_pieces(
    docs: DataFrame, model_file: bytes, ids_column: str = "ids", name: str = "decoded"
) -> DataFrame:
    """Add the text that each array of token ids stands for; NULL gives an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = piece_model(model_file)
        return pd.Series([model.decode(()) if some is None else model.decode(some) for some in ids])

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, decode(F.col(ids_column)))
