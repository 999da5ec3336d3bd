"""Encoding by other kinds of SentencePiece models equals the library's.

The models are made for the test from a byte-pair model: the same pieces with other weights and rules.
"""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from panelkit.llm.sentence_pieces import PieceTransducer, default_model


def _model(**changes):
    with open(default_model(), "rb") as file:
        spec = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    for name, value in changes.items():
        part = spec.trainer_spec if hasattr(spec.trainer_spec, name) else spec.normalizer_spec
        setattr(part, name, value)
    return spec


def _texts():
    rng = random.Random(8)
    parts = ["a", "the", "ing", "station", " ", "  ", "\n", "é", "中", "😀", "19", "ﬁ", "Ａ", "½", "…"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)] + [" ", "", "zzzz"]


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "byte pairs"])
@pytest.mark.parametrize("rules", ["identity", "nfkc"])
def test_encoding_is_the_librarys(kind, rules):
    spec = _model(model_type=kind)
    rng = random.Random(1)
    if kind == 1:
        for piece in spec.pieces:  # weights such as a unigram model has
            piece.score = -rng.randrange(1, 1 << 12) / 256
    if rules == "nfkc":
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
        spec.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec)
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = True
    model = spec.SerializeToString()
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    for text in _texts():
        assert ours.encode(text).tolist() == library.encode(text), text


@pytest.mark.parametrize("changes", [{"model_type": 3}, {"model_type": 4}, {"byte_fallback": False}], ids=["words", "characters", "no bytes"])
def test_other_models_are_refused(changes):
    with pytest.raises(ValueError, match="can't be compiled|can be compiled"):
        PieceTransducer(_model(**changes).SerializeToString())
