"""Which tokens byte-level BPE leaves as neighbours, against merging them in full."""

from __future__ import annotations

from itertools import product

import pytest

from lakecart.llm.byte_bpe import Transducer

# Small vocabularies made up for the test. In the last one a token ranks before its part.
TOKENS = [
    ["a", "b", "c", "ab", "bc", "aa", "abc", "aaa", "aab", "ca", "cab"],
    ["a", "b", "aa", "aaaa", "ba", "aaa", "bab", "ab", "abab"],
    ["a", "b", "c", "abc", "ab", "ca", "bca"],
]


@pytest.mark.parametrize("tokens", TOKENS, ids=["mixed", "repeats", "unordered"])
def test_neighbours_agree_with_full_merges(tokens):
    machine = Transducer({token.encode(): rank for rank, token in enumerate(tokens)})
    made = [rank for rank in machine.tokens if machine._merge(machine.tokens[rank]) == [rank]]
    for left, right in product(made, made):
        merged = machine._merge(machine.tokens[left] + machine.tokens[right])
        assert machine._fits(left, right) == (merged == [left, right])
    letters = sorted({letter for token in tokens for letter in token})
    for word in map("".join, product(letters, repeat=6)):
        assert machine.encode_piece(word.encode()) == machine._merge(word.encode())
