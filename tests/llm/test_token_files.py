"""Token files against direct encoding, other readers and damaged data."""

import io
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from muniflow.llm.token_files import TokenFile, byte_pair_cache, read_token_files, write_frames, write_token_files
from tests.llm.rows import SCHEMA, corpus, frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def direct(text):
    tokenizer = Tokenizer.from_file(PATH)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "", " ", "a", " a  b", "a \n b\n\nc ", "it's we'll  've\tx \t y", "x\0 y", "end <|endoftext|> go", "a<|endoftext|>b <|endoftext|>\n", " a   b  c\x85 d",
    "\n", "a\n", "ß é\n  \n😀 1234 !!??", "a" * 3000, "\x1c b \x1f\n c", "\r\n a\r\nb"])
def test_words_encode_like_whole_texts(text):
    assert np.frombuffer(byte_pair_cache(PATH).encode(text), "<u4").tolist() == direct(text)


def test_words_met_before_encode_like_whole_texts():
    cache = byte_pair_cache(PATH)
    for text in ("The ß café\nThe end", "end of The\x85", " café 12 The  end", "The ß café ", "of\nThe 12 new café!!"):
        assert np.frombuffer(cache.encode(text), "<u4").tolist() == direct(text)


def test_files_hold_all_documents_in_order(spark, tmp_folder):
    rows = corpus(7)
    got = read_token_files(write_token_files(frame(spark, rows), PATH, tmp_folder)).orderBy("start").collect()
    want = [(i, [*direct(t), 0]) for i, t, *_ in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in want)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    ids = [2**63 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)


def test_no_documents(spark, tmp_folder):
    assert read_token_files(write_token_files(spark.createDataFrame([], SCHEMA), PATH, tmp_folder)).count() == 0


def test_single_documents_other_readers_and_damage(tmp_folder):
    documents = [(i, bytes([i]) * 4 * i) for i in range(50)]
    path = os.path.join(tmp_folder, "x.zst")
    with open(path, "wb") as out:
        assert write_frames(out, documents) == (50, sum(len(t) for _, t in documents))
    assert list(TokenFile(path).read(17, 19)) == [t for _, t in documents[17:19]]
    with open(path, "rb") as file:
        data = file.read()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(t for _, t in documents)
    with open(path, "wb") as out:
        out.write(data[:20] + bytes([data[20] ^ 1]) + data[21:])
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(TokenFile(path).read(0, 50))
