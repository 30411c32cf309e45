import os
import pathlib

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from epiframe.llm.sentencepiece_codec import decode_texts, encode_texts
from tests.llm.made_up import ODD_TEXTS, documents, words

TEXTS = [*ODD_TEXTS, " ".join(words(1, 300)), "  two  spaces   three ", "▁ marker", "tabs\tand\nlines", "<s> </s> <unk> <0x41>", "日本語 text"]


def bpe_model() -> bytes:
    return pathlib.Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def unigram_model() -> bytes:
    """A unigram model with a handful of pieces, written by hand for the test."""
    proto = sentencepiece_model_pb2.ModelProto()
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{i:02X}>", 0, 6) for i in range(256))]
    pieces += [(p, -1.0 - i / 7, 1) for i, p in enumerate(["▁", "▁w1", "▁w", "1", "2", "12", "a", "b", "ab", "▁ab", "t", "e"])]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


@pytest.mark.parametrize("model", [bpe_model, unigram_model])
def test_encodes_as_the_sentencepiece_library(spark, model):
    encoded = encode_texts(documents(spark, TEXTS), model())
    found = encoded.orderBy("doc_id").collect()
    library = SentencePieceProcessor(model_proto=model())
    assert [r["token_ids"] for r in found] == [library.encode(t or "") for t in TEXTS]
    assert [r["n_tokens"] for r in found] == [len(r["token_ids"]) for r in found]
    decoded = [r["text"] for r in decode_texts(encoded, model()).orderBy("doc_id").collect()]
    assert decoded == [library.decode(r["token_ids"]) for r in found]
    assert [r["round_trip"] for r in found] == [a == (b or "") for a, b in zip(decoded, TEXTS)]


def test_null_ids_and_empty_table(spark):
    ids = spark.createDataFrame([(1, None), (2, []), (3, [28705, 28708])], "doc_id long, token_ids array<int>")
    assert [r["text"] for r in decode_texts(ids, bpe_model()).orderBy("doc_id").collect()] == [None, "", "a"]
    assert encode_texts(documents(spark, ["a"]).limit(0), bpe_model()).count() == 0
