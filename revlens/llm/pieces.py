"""SentencePiece encoding and decoding with an automaton over the vocabulary.

An Aho-Corasick automaton reports, in one pass over a text, every piece that ends at each
character; each report may raise the best score of reaching that place.  The best way to the
end, followed back, is the segmentation with the highest total score.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revlens.llm.tables import table
from revlens.llm.words import slices

SPACE = "▁"
#: Stands for a SPACE sign that a text holds itself; valid text has no lone surrogates.
WRITTEN_SPACE = "\udc81"
#: A character without a piece of its own costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose segmentation a worker remembers at most: about 100 MB.
REMEMBERED = 400_000


def zipf_scores(pieces: int) -> np.ndarray:
    """Log-probabilities of pieces by rank, when the n-th is n times rarer than the first.

    Models made by merging pairs store merge ranks in place of log-probabilities; sums of ranks would
    break every frequent word into short pieces.
    """
    shares = 1 / np.arange(1, pieces + 1)
    return np.log(shares / shares.sum())


class PieceCodec(dict):
    """Maps a word (with the spaces before it) to its ids, as 32-bit numbers; words are segmented when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.text[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {i: model.get_score(i) for i in plain}
        if np.mean([self.scores[i] == -rank for rank, i in enumerate(plain)]) > 0.9:
            self.scores = dict(zip(plain, zipf_scores(len(plain)).tolist()))
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.unknown_id = model.unk_id()
        self.raw = [self.text[i].replace(SPACE, " ").encode() if i in self.scores else b"" for i in range(size)]
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        # Characters that only occur inside longer pieces can stand alone at the price of an unknown one.
        single = {self.text[i]: (self.scores[i], i) for i in plain}
        self.alphabet = frozenset(chain.from_iterable(self.text[i] for i in plain))
        self.automaton = ahocorasick.Automaton()
        for text, (score, i) in (dict.fromkeys(self.alphabet, (self.unknown, -1)) | single).items():
            self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        # Where no piece runs from a word into the next space, words can be segmented one by one.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", self.text[i]) for i in plain)
        self.words = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __missing__(self, word: str) -> bytes:
        if self.alphabet.issuperset(word):
            ids = self.segment(word)
        else:
            ids = [i for known, part in groupby(word, self.alphabet.__contains__)
                   for i in (self.segment("".join(part)) if known else chain.from_iterable(map(self.bytes_of, part)))]
        self[word] = packed = array("i", ids).tobytes()
        return packed

    def bytes_of(self, char: str) -> list[int]:
        """Ids that stand for a character without piece: its UTF-8 bytes, or the unknown id if the model has no bytes."""
        data = (SPACE if char == WRITTEN_SPACE else char).encode()
        return [self.byte_ids[b] for b in data] if self.byte_ids else [self.unknown_id]

    def segment(self, word: str) -> list[int]:
        """Ids of the best-scoring segmentation of a word in the alphabet."""
        best = [0.0] + [-1e300] * len(word)
        back = [(0, 0)] * len(best)
        for end, (length, score, i) in self.automaton.iter(word):
            end += 1
            score += best[end - length]
            if score > best[end]:
                best[end] = score
                back[end] = length, i
        ids, place = [], len(word)
        while place:
            length, i = back[place]
            ids += (i,) if i >= 0 else reversed(self.bytes_of(word[place - 1]))
            place -= length
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, a space put before it."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self) > REMEMBERED:
            self.clear()
        written = SPACE + text.replace(SPACE, WRITTEN_SPACE).replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(written))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space put before it."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, built once in each worker."""
    return PieceCodec(path)


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in slices(batches, 1):
            rows = [codec.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))], ["doc_id", "ids"])
    return run


def _decoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [None if ids is None else codec.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), part.column(1)], ["doc_id", "text", "ids"])
    return run


def encode_texts(docs: DataFrame, model: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text: ``doc_id`` and ``ids``.

    Null and empty texts have no ids.  Characters outside the vocabulary, and the space sign of the
    vocabulary where a text holds it itself, become bytes, so that decoding restores any text.
    ``model`` is a SentencePiece model file, by default the one in the folder TOKENIZER_DIR names.
    """
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(_encoded(model_path(model)), "doc_id long, ids array<int>"))


def decode_ids(encoded: DataFrame, model: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Texts of piece ids: ``doc_id``, ``text`` and, with ``keep_ids``, the ``ids``; null ids give a null text."""
    texts = encoded.select("doc_id", "ids").mapInArrow(_decoded(model_path(model)), "doc_id long, text string, ids array<int>")
    return texts if keep_ids else texts.drop("ids")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, their number, and the text that the ids decode to."""
    return decode_ids(encode_texts(table(spark, folder, "documents")), keep_ids=True).select("doc_id", "ids", F.size("ids").alias("n_ids"), "text")
