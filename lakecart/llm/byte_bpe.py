"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is what BPE makes of its bytes exactly if every token and
every two neighbouring tokens are. So a transducer can read bytes and guess where
tokens end: it follows all guesses that agree with that rule, and emits the tokens
on which the live guesses agree. Guesses live for one token's length, so the
lookahead is bounded. Sets of live guesses become states of a deterministic
machine when the text first needs them.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import use_small_batches

#: The pattern whose matches are encoded separately, as published with the vocabulary.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


#: Pieces of more characters are encoded anew each time.
LONGEST_KEPT = 64


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file: on each line a token in base64 and its rank."""
    lines = map(bytes.split, rank_file.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class State(dict):
    """A set of live guesses, and for each byte read so far in it the next state and its output.

    A guess is (tokens not yet emitted, last token, bytes of the unfinished token).
    """

    __slots__ = ("guesses", "rest")

    def __init__(self, guesses: tuple):
        self.guesses = guesses
        self.rest = next((waiting for waiting, _, begun in guesses if not begun), ())


class Transducer:
    """Encodes pieces of text by a table of ranks.

    States and pairs are kept until there are ``memo`` of them, then forgotten, and
    twice as many finished pieces are kept at most, which bounds the memory.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, memo: int = 200_000):
        self.ranks = ranks
        self.memo = memo
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [bytes([i]) for i in range(256)]
        self.states: dict[tuple, State] = {}
        self.start = State((((), None, b""),))
        self.split = regex.compile(pattern)
        self.pieces = Pieces(self)

    def _merge(self, data: bytes, least: int = 1) -> list[int]:
        """BPE by its definition: join the neighbours of lowest rank, leftmost first, until ``least`` tokens are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > least:
            joined = [self.ranks.get(a + b, len(self.ranks) + 256) for a, b in zip(parts, parts[1:], strict=False)]
            if (best := min(joined)) >= len(self.ranks) + 256:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _last_merge(self, token: int) -> tuple[int, int]:
        """The two tokens that BPE joins last to make a token; a single byte stands for both of its own."""
        halves = self.halves.get(token)
        if halves is None:
            data = self.tokens[token]
            parts = self._merge(data, 2) if len(data) > 1 else [token, token]
            halves = self.halves[token] = parts[0], parts[-1]
        return halves

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two tokens that it makes as neighbours.

        Their merges are undone, latest first. The two stay apart if at no time a merge
        across their border came before the one undone. That needs tokens to rank after
        their parts, as in every trained vocabulary; others are merged in full.
        """
        first, second, limit = left, right, len(self.ranks) + 256
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < limit:
                return False
            on_left = len(self.tokens[left]) > 1 and (left > right or len(self.tokens[right]) == 1)
            undone = left if on_left else right
            if len(self.tokens[undone]) == 1:
                return True
            halves = self._last_merge(undone)
            if max(halves) >= undone:
                return self._merge(self.tokens[first] + self.tokens[second]) == [first, second]
            # Of equal merges the left one comes first, so it is before one across, which is before the right one.
            if on_left:
                left, limit = halves[1], undone
            else:
                right, limit = halves[0], undone + 1

    def _fits(self, last: int | None, token: int) -> bool:
        """Whether BPE leaves these neighbours apart; without a last token, whether it makes the token."""
        known = self.pairs.get((last, token))
        if known is None:
            if len(self.pairs) >= self.memo:
                self.pairs.clear()
            if last is None:
                known = self._merge(self.tokens[token]) == [token]
            else:
                known = self._stay_apart(last, token)
            self.pairs[last, token] = known
        return known

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Work out the state after one more byte, and the tokens that are certain then."""
        live = []
        own, prefixes, ranks, pairs = self.bytes[byte], self.prefixes, self.ranks, self.pairs
        for waiting, last, begun in state.guesses:
            begun += own
            if begun in prefixes:
                live.append((waiting, last, begun))
            token = ranks.get(begun)
            if token is None:
                continue
            # Most answers are known, so they are looked up here before they are worked out.
            fits = pairs.get((None, token))
            if fits is None:
                fits = self._fits(None, token)
            if fits and last is not None:
                fits = pairs.get((last, token))
                if fits is None:
                    fits = self._fits(last, token)
            if fits:
                live.append(((*waiting, token), token, b""))
        certain = 0
        shortest = min((guess[0] for guess in live), key=len)
        while certain < len(shortest) and all(g[0][certain] == shortest[certain] for g in live):
            certain += 1
        guesses = tuple((waiting[certain:], last, begun) for waiting, last, begun in live)
        after = self.states.get(guesses)
        if after is None:
            if len(self.states) >= self.memo:
                self.states.clear()
                self.start.clear()
            after = self.states[guesses] = State(guesses)
        state[byte] = known = after, shortest[:certain]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        state, out = self.start, []
        for byte in piece:
            state, certain = state.get(byte) or self._step(state, byte)
            if certain:
                out += certain
        return [*out, *state.rest]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        pieces = map(self.pieces.__getitem__, self.split.findall(text))
        return np.fromiter(chain.from_iterable(pieces), dtype=np.int32)


class Pieces(dict):
    """Ids of the pieces met first, which are mostly the frequent ones."""

    def __init__(self, machine: Transducer):
        self.machine = machine

    def __missing__(self, piece: str) -> list[int]:
        found = self.machine.encode_piece(piece.encode("utf-8", "surrogatepass"))
        if len(piece) <= LONGEST_KEPT and len(self) < 2 * self.machine.memo:
            self[piece] = found
        return found


@lru_cache(2)
def transducer(rank_file: bytes, pattern: str = PATTERN) -> Transducer:
    """The machine for a vocabulary; a Python worker keeps it, and what it learnt, between tasks."""
    return Transducer(read_ranks(rank_file), pattern)


@lru_cache(2)
def token_bytes(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each id. Decoding needs no more of a vocabulary, which saves memory."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decode_stream(tokens: dict[int, bytes], ids: Iterable[int], at_once: int = 4096) -> Iterator[str]:
    """Decode ids into pieces of text as they come.

    A character may be spread over several tokens: its first bytes wait in the
    UTF-8 decoder's state until the rest comes. Bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, at_once):
        yield decoder.decode(b"".join(map(tokens.__getitem__, some)))
    yield decoder.decode(b"", final=True)


def add_token_ids(
    docs: DataFrame,
    rank_file: bytes,
    pattern: str = PATTERN,
    text_column: str = "text",
    name: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each whole text as an array of int.

    ``rank_file`` is the content of a vocabulary's rank file. Text that looks like a
    special token is encoded as ordinary text. NULL and empty texts have no ids. A
    column of the new name is replaced; all rows and other columns stay.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        machine = transducer(rank_file, pattern)
        return pd.Series([machine.encode(text or "") for text in texts])

    use_small_batches(docs.sparkSession)
    # Marked so that Spark encodes once, not again for each later function of the ids.
    return docs.withColumn(name, encode.asNondeterministic()(F.col(text_column)))


def add_decoded_text(
    docs: DataFrame, rank_file: bytes, ids_column: str = "token_ids", name: str = "decoded"
) -> DataFrame:
    """Add the text that each array of token ids stands for; NULL gives an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        tokens = token_bytes(rank_file)
        # As a list, since looking up NumPy's numbers one by one is slow.
        return pd.Series(["".join(decode_stream(tokens, () if x is None else x.tolist())) for x in ids])

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, decode(F.col(ids_column)))


def digest_of_ids(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
