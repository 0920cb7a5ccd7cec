"""Pieces of texts against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pytest
from headway.llm.pieces import PieceModel, encode_documents, piece_digests
from headway.llm.queries import read_piece_model
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

# All texts are made up for the tests.
LETTERS = "  ab̀́é①ﬁ㌔▁　\t\nÉ𝄞ж‍½ｱﾞ<s>¨\x00\x7f😀漢"
TEXTS = ["", " ", "  a  b ", "hello  world", "\x7f", "x" * 5000 + " " * 5000, "<s>a</s> <0x41>"]


def random_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(30))) for _ in range(n)]


def with_rules(model, **rules):
    """The model with the library's own character map and other rules of normalisation."""
    spec = ModelProto.FromString(model)
    known = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = known.normalizer_spec.precompiled_charsmap
    for name, value in rules.items():
        setattr(spec.normalizer_spec, name, value)
    return spec.SerializeToString()


@pytest.mark.parametrize("rules", [None, {}, {"remove_extra_whitespaces": True},
                                   {"remove_extra_whitespaces": True, "add_dummy_prefix": False}])
def test_ids_equal_the_librarys(rules):
    model = read_piece_model()
    if rules is not None:
        model = with_rules(model, **rules)
    ours, library = PieceModel(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS + random_texts(1500):
        ids, bounds = ours.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert bounds[0] == 0 and bounds[-1] == len(text.encode()) and (np.diff(bounds.astype(int)) >= 0).all()


def test_pieces_stand_for_their_bytes():
    model = read_piece_model()
    ours, library = PieceModel(model), SentencePieceProcessor(model_proto=model)
    for text in random_texts(200):
        data = text.encode()
        ids, bounds = ours.encode(text)
        for i, a, b in zip(ids.tolist()[1:-1], bounds[1:], bounds[2:]):
            piece = library.id_to_piece(i)
            expected = bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()
            got = data[a:b].replace("▁".encode(), b" ")
            assert got == expected or (a == 0 and b" " + got == expected)
    mapped, text = PieceModel(with_rules(model)), "ﬁne ①"
    ids, bounds = mapped.encode(text)
    assert mapped.decode(ids) == "fine 1" and text.encode()[bounds[-3]:bounds[-2]] == "①".encode()


def test_documents(spark):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (None, None, "x"), (3, "", None), (4, "naïve " * 20_000, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = read_piece_model()
    library = SentencePieceProcessor(model_proto=model)
    got = sorted(map(tuple, piece_digests(table, model).collect()), key=str)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert got == sorted(expected, key=str)
    assert encode_documents(table.limit(0), model).count() == 0
