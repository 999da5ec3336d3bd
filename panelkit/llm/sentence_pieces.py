"""Encode texts into SentencePiece ids and back with a weighted transducer.

The transducer is compiled from a model file. It has three parts: the normaliser, which marks spaces and adds one in
front; the pieces, as a trie whose every end gives out an id; and byte fallback for characters without a piece.
Composed with an input it is a lattice of pieces, and the encoding is the shortest path through it in the
tropical semiring. The model's kind gives the weights:

* Unigram: a piece weighs its score with the sign turned, a character without a piece more than any piece.
* Byte pairs: two pieces may stand side by side only if merging their characters by the model's scores would leave
  them apart. Such a step costs 0, all others are infinitely far, which leaves exactly one finite path.

Either way it is the library's own encoding. (The library adds up unigram scores in single precision, so two paths of
nearly equal weight may change places.) Rules that a model has for replacing characters are applied by the
library. Models of other kinds, without byte fallback or with pieces defined by users are refused.

Paths never cross from a word into the next space, so each distinct word is composed once per worker and then
remembered. Null texts encode as null, empty ones as no ids. Decoding gives back the text, but for U+2581, which
the format itself reads as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SPACE = "▁"
#: Words that a worker remembers at most; it then begins anew.
REMEMBERED = 300_000


class PieceTransducer:
    """Compiled from the bytes of a model file."""

    def __init__(self, model: bytes):
        self.normalise, self.paths = self._rules(model)
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        pieces = library.id_to_piece(list(ids))
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: library.get_score(i) for i in plain}
        self.unknown = 10 - min(self.scores.values())
        self.bytes = {int(pieces[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self.spelled = [b""] * len(pieces)
        for i in plain:
            self.spelled[i] = pieces[i].replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.trie: dict = {}
        for piece in self.ids:
            node = self.trie
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = piece
        # Where no piece has a line break, it parts words as well, which makes them fewer.
        apart = "" if any("\n" in p for p in self.ids) else "\n"
        self.words = re.compile(f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + "|\n+" * bool(apart))
        self.beside = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _rules(self, model: bytes) -> tuple[Callable[[str], str], Callable[[str], bytes]]:
        """How the model's texts are normalised, and how their paths are weighed."""
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, rules = spec.trainer_spec, spec.normalizer_spec
        paths = {trainer.UNIGRAM: self._lightest, trainer.BPE: self._path}.get(trainer.model_type)
        if paths is None:
            raise ValueError("only unigram and byte-pair models can be compiled")
        if not trainer.byte_fallback or any(p.type == p.USER_DEFINED for p in spec.pieces):
            raise ValueError("models without byte fallback, or with pieces defined by users, can't be compiled")
        marks_spaces_only = rules.add_dummy_prefix and rules.escape_whitespaces and not (
            rules.precompiled_charsmap or rules.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix)
        if marks_spaces_only:
            return lambda text: SPACE + text.replace(" ", SPACE), paths
        return sentencepiece.SentencePieceProcessor(model_proto=model).normalize, paths

    def _merged(self, text: str) -> list[str]:
        """Characters merged in the order of the scores, the best first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether the step from one piece to the next is free; an empty first piece is the start."""
        if len(self.neighbours) > 4 * REMEMBERED:
            self.neighbours.clear()
        free = self.neighbours[pair] = self._merged(pair[0] + pair[1]) == [p for p in pair if p]
        return free

    def _lightest(self, word: str) -> bytes:
        """The ids on the shortest path of a unigram model through the word's lattice."""
        weight, last = [0.0] + [np.inf] * len(word), [""] * (len(word) + 1)
        for i, letter in enumerate(word):
            steps = [] if letter in self.ids else [(letter, self.unknown)]
            node = self.trie
            for j in range(i, len(word)):
                if (node := node.get(word[j])) is None:
                    break
                if piece := node.get(""):
                    steps.append((piece, -self.scores[piece]))
            for piece, step in steps:
                if weight[i] + step < weight[i + len(piece)]:
                    weight[i + len(piece)], last[i + len(piece)] = weight[i] + step, piece
        return self._ids_along(last)

    def _path(self, word: str) -> bytes:
        """The ids on the shortest path of a byte-pair model through the word's lattice."""
        last: list[str | None] = [None] * (len(word) + 1)  # the piece by which each place is reached at no cost
        last[0] = ""
        known = self.neighbours.get
        for i in range(len(word)):
            if (before := last[i]) is None:
                continue
            node = self.trie
            for j in range(i, len(word)):
                if (node := node.get(word[j])) is None:
                    break
                if last[j + 1] is None and (piece := node.get("")):
                    pair = before, piece
                    if (free := known(pair)) or free is None and self._apart(pair):
                        last[j + 1] = piece
            if last[i + 1] is None and word[i] not in self.ids:
                last[i + 1] = word[i]
        return self._ids_along(last)

    def _ids_along(self, last: list[str]) -> bytes:
        """The ids of the path that reaches each place by the piece in ``last``; bytes for a character without a piece."""
        path, at = [], len(last) - 1
        while at:
            piece = last[at]
            path += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return np.array(path[::-1], np.int32).tobytes()

    def _learn(self, word: str) -> None:
        """Remember a word's ids. It is cut where two characters meet that no piece has side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.beside]
        parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
        for part in parts:
            if part not in self.known:
                self.known[part] = self.paths(part)
        self.known[word] = b"".join(map(self.known.__getitem__, parts))

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(self.normalise(text))
        if new := set(words).difference(self.known):
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(words)
            for word in new:
                self._learn(word)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text, without the space that encoding adds in front."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


_compiled: dict[int, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """One for each model and worker, so that words stay remembered from task to task."""
    key = hash(model)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = PieceTransducer(model)
    return _compiled[key]


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids", same: str = "round_trip") -> DataFrame:
    """Adds the ids, and whether decoding them gives the text back. The driver reads the model file."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.drop(ids, same).withColumn("_encoded_text", F.col(text).cast("string"))
    schema = source.drop("_encoded_text").schema.add(ids, ArrayType(IntegerType())).add(same, "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _transducer(model.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column("_encoded_text").to_pylist()
                found = [None if t is None else pieces.encode(t) for t in texts]
                again = [None if t is None else pieces.decode(f) == t for t, f in zip(texts, found)]
                ends = np.cumsum([0] + [0 if f is None else len(f) for f in found]).astype(np.int32)
                values = np.concatenate([f for f in found if f is not None] or [np.zeros(0, np.int32)])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=pa.array([f is None for f in found]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(again, pa.bool_())], schema.names)

    return source.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """Adds the text that the ids spell; null for null."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def spell(rows: pd.Series) -> pd.Series:
        pieces = _transducer(model.value)
        return rows.map(lambda r: None if r is None else pieces.decode(np.asarray(r)))

    return encoded.withColumn(text, spell(ids))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """All documents as piece ids. The model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model_file or default_model()).drop("text")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
