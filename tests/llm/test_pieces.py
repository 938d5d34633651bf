"""The piece transducer against the tokenizer library and as a round trip."""

import os
import random

import pytest
import sentencepiece

from muniflow.llm.pieces import PieceTransducer, encode_pieces
from tests.llm.rows import SCHEMA, corpus, frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return PieceTransducer(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.mark.parametrize("text", [
    "", " ", "  ", "a  b", "a   b", "x" + " " * 33 + "y", "\n\n a", "😀\0", "\t a\r\n b", "é" * 50, "a" * 17, "-" * 22,
    "▁a b▁", "x" + " " * 50_000 + "y", "1234567 89", "<s> <0x0A> </s>", "Straße, café!\nDas Ende."])
def test_unusual_texts_encode_as_in_the_library(pieces, text):
    own, library = pieces
    assert own.encode(text).tolist() == library.encode(text)


def test_random_texts_encode_as_in_the_library_and_come_back(pieces):
    own, library = pieces
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("aeeiinorst  tthhlmd.,\nüé0👍") for _ in range(rng.randint(1, 80)))
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text


def test_rows(spark, pieces):
    rows = corpus(8)
    got = encode_pieces(frame(spark, rows), PATH).collect()
    key = lambda x: repr(x)
    assert sorted(((r.doc_id, r.ids) for r in got), key=key) == sorted(((i, pieces[1].encode(t or "")) for i, t, *_ in rows), key=key)
    assert all(r.restored and r.n_tokens == len(r.ids) for r in got)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), PATH).count() == 0
