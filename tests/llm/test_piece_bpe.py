"""SentencePiece encoding against the library that defines it."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from lakecart.llm.piece_bpe import PieceModel, add_pieces, add_text_of_pieces

BITS = [
    "a", "th", "the ", "ing", " ", "   ", "▁", "\n", "\t", "\0", "é", "é", "ﬁ", "①", "Ａ", "　", "​",
    "漢", "한", "한", "🙂", "<s>", "<0x41>", "2023", "�",
]


@pytest.fixture(scope="module")
def model_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_character_map(model_file: bytes, trim: bool) -> bytes:
    """The same model with the library's usual character map (NFKC and more)."""
    usual = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model = formats.ModelProto.FromString(model_file)
    model.normalizer_spec.precompiled_charsmap = formats.ModelProto.FromString(usual).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trim
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["as it is", "mapped", "mapped and trimmed"])
def test_ids_offsets_and_texts_equal_the_library(model_file, kind):
    if kind != "as it is":
        model_file = with_character_map(model_file, trim="trimmed" in kind)
    own, library = PieceModel(model_file), sentencepiece.SentencePieceProcessor(model_proto=model_file)
    pick = random.Random(4)
    for _ in range(3000):
        text = "".join(pick.choices(BITS, k=pick.randrange(20)))
        ids, offsets = own.encode(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [piece.id for piece in pieces]
        assert own.decode(ids) == library.decode(ids.tolist())
        # The library gives a character's last byte token all its bytes; here each has its own.
        for piece, begin, end in zip(pieces, offsets[:-1], offsets[1:], strict=True):
            if not piece.piece.startswith("<0x"):
                assert (piece.begin, piece.end) == (begin, end)


def test_decoding_any_ids_equals_the_library(model_file):
    own, library = PieceModel(model_file), sentencepiece.SentencePieceProcessor(model_proto=model_file)
    pick = random.Random(6)
    for _ in range(3000):
        ids = [pick.choice([0, 35, 68, 132, 229, 259, 28705, pick.randrange(3, 32000)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


def test_long_parts_merge_as_short_ones(model_file):
    own = PieceModel(model_file)
    pick = random.Random(7)
    for _ in range(500):
        part = "".join(pick.choices(["a", "b", "th", "e", "1", "é", "漢", "ing"], k=40))
        assert own.merge(part) == own.merge_long(part)


def test_pieces_name_the_bytes_they_stand_for(spark, model_file):
    rows = [(1, "Two  words, ein Wört 🙂"), (2, None), (3, ""), (4, "x" * 100_000), (4, "\t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS pieces")
    encoded = add_pieces(docs, model_file)
    decoded = add_text_of_pieces(encoded.select("doc_id", "text", "pieces.*"), model_file).collect()
    assert [row.decoded for row in decoded] == [text or "" for _, text in rows]
    for row in decoded:
        assert row.offsets[0] == 0 and row.offsets[-1] == len((row.text or "").encode())
        assert len(row.offsets) == len(row.ids) + 1
    first = decoded[0]
    data = first.text.encode()
    cut = [data[a:b] for a, b in zip(first.offsets, first.offsets[1:], strict=False)]
    assert b"".join(cut) == data and b" words" in cut
    assert add_pieces(docs.where("doc_id > 9"), model_file).collect() == []
