"""SentencePiece encoding and decoding as a weighted transducer.

A model file is compiled into arcs: one for every piece, and one for the bytes of
every character that no piece covers.  A boundary between two pieces weighs
nothing if the model's merges leave it alone and infinity if they would merge
across it.  The encoding of a text is its only path of finite weight, so the search
may follow long pieces first and stop at the first path that gets through; it does
not weigh all arcs.  No piece continues over a white space, so texts are composed
word by word and words are remembered.  Words with several spaces in a row are
merged directly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from muniflow.llm.corpus import keyed, public_id, read
from muniflow.llm.words import WordCache

SPACE = "▁"
NORMAL, BYTE = 1, 6
INFINITE = float("inf")
# Bounds of what a task remembers, and of the rows that it hands back at once.
KNOWN_WORDS, KNOWN_WEIGHTS, ROWS = 400_000, 500_000, 500


class PieceTransducer:
    """Encodes and decodes with the pieces, bytes and normaliser of one model file."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only merge models that keep texts as they are can be compiled")
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self._codes = {piece: i.to_bytes(4, "little") for piece, i in self._ids.items()}
        self._scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self._ids):
            raise ValueError("pieces of this model reach over white space")
        # An arc per piece, as a trie over their characters.
        self._arcs = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._ids:
            self._arcs.add_word(piece)
        self._longest = max(map(len, self._ids))
        self._bytes = [0] * 256
        self._texts = [b""] * len(model.pieces)
        for i, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self._bytes[value], self._texts[i] = i, bytes([value])
            elif piece.type == NORMAL:
                self._texts[i] = piece.piece.replace(SPACE, " ").encode()
        self._prefix = " " if rules.add_dummy_prefix else ""
        self._weights: dict[str, dict[str, float]] = {}
        self._weighed = 0
        self._words = WordCache(lambda words: map(self._compose, words), KNOWN_WORDS)

    def _merge(self, text: str) -> list[str]:
        """Merge the neighbours in ``text`` that form the best piece, the first of equals, until none do."""
        symbols, scores, size = list(text), self._scores, len(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                piece = symbols[left] + symbols[after[left]]
                if piece in scores:
                    heappush(waiting, (-scores[piece], left, piece))

        for i in range(size):
            offer(i)
        while waiting:
            _, left, piece = heappop(waiting)
            right = after[left]
            if symbols[left] and right < size and symbols[left] + symbols[right] == piece:
                symbols[left], symbols[right], after[left] = piece, "", after[right]
                if after[left] < size:
                    before[after[left]] = left
                offer(before[left])
                offer(left)
        return [s for s in symbols if s]

    def _boundary(self, left: str, right: str) -> float:
        """The weight of ``right`` after ``left``."""
        stays = self._merge(left + right) == ([left, right] if left else [right])
        weight = 0.0 if stays else INFINITE
        if self._weighed < KNOWN_WEIGHTS:
            self._weights[left][right] = weight
            self._weighed += 1
        return weight

    def _shortest_path(self, word: str) -> list[str]:
        """The pieces and uncovered characters on the only path through ``word`` of finite weight.

        Long pieces are tried first.  Only one piece can end a path of finite weight
        at a position, so a position that leads nowhere is left for good.
        """
        path, dead, start, size = [""], set(), 0, len(word)
        reach = self._arcs.longest_prefix
        while start < size:
            left = path[-1]
            weights = self._weights.setdefault(left, {})
            rest = word[start:start + self._longest]
            for n in range(reach(rest), 0, -1):
                piece = rest[:n]
                if piece in self._ids and start + n not in dead:
                    weight = weights.get(piece)
                    if not (self._boundary(left, piece) if weight is None else weight):
                        break
            else:
                piece = rest[0]
                if piece in self._ids or start + 1 in dead:
                    dead.add(start)
                    start -= len(path.pop())
                    continue
            path.append(piece)
            start += len(piece)
        return path[1:]

    def _compose(self, word: str) -> bytes:
        """The ids of ``word``."""
        word = word.replace(" ", SPACE)
        # Runs of spaces are pieces of equal rank, which only merging in order can tell apart.
        path = self._merge(word) if SPACE * 2 in word else self._shortest_path(word)
        return b"".join([self._codes[p] if p in self._codes else self._spelled(p) for p in path])

    def _spelled(self, char: str) -> bytes:
        """The ids of the bytes of a character that no piece covers."""
        return np.array([self._bytes[b] for b in char.encode("utf-8", "surrogatepass")], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._words.encode(self._prefix + text) if text else b"", "<i4")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self._prefix)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, n_tokens, restored`` per row of ``docs``, with the model file at ``model``.

    ``restored`` tells whether decoding the ids gives the text back; the one
    character that cannot be is the model's own sign for a space.  Null and empty
    texts have no ids and count as restored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = PieceTransducer(model)
        for rows in (batch.iloc[i:i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            ids = [pieces.encode(t) for t in rows["_text"]]
            yield pd.DataFrame({"_id": rows["_id"], "ids": ids, "n_tokens": [len(i) for i in ids],
                                "restored": [pieces.decode(i) == t for i, t in zip(ids, rows["_text"], strict=True)]})

    return keyed(docs).select("_id", "_text").mapInPandas(encode, "_id long, ids array<int>, n_tokens long, restored boolean").select(
        public_id(), "ids", "n_tokens", "restored")


def piece_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every row of ``documents``."""
    return encode_pieces(read(spark, folder, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
