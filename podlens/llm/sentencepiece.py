"""Encode texts with a SentencePiece model, and decode ids again.

The model marks each space with ``▁``.  When none of its pieces continues
past such a mark, a text's segmentation is the segmentations of its marked
words side by side.  Each task therefore keeps a table of the distinct marked
words it has met with their ids, segments only new ones, and joins the ids
back by position.  The table is emptied when it holds
``TABLE_BYTES``, which bounds its memory and changes no result.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from podlens.llm.words import list_column, text_blocks

SPACE = "▁"
TABLE_BYTES = 24_000_000
#: What Python keeps for an entry besides its characters and ids.
ENTRY_BYTES = 170
RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceModel:
    """A model file's bytes, and what is derived from them in each task."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self):
        return PieceModel, (self.content,)

    @cached_property
    def spec(self):
        return sentencepiece_model_pb2.ModelProto.FromString(self.content)

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def segmenter(self) -> SentencePieceProcessor:
        """The same model for parts of a text: it adds no space of its own."""
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.content)
        spec.normalizer_spec.add_dummy_prefix = False
        return SentencePieceProcessor(model_proto=spec.SerializeToString())

    @cached_property
    def crossing(self) -> bool:
        """Whether a piece or the normaliser can join characters across a space."""
        normal = self.spec.normalizer_spec
        return bool(normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix
                    or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in self.spec.pieces))

    def words(self, text: str) -> list[str]:
        """The marked words of a text, each without its first mark."""
        words = text.split(" ")
        if "" in words or SPACE in text:  # a run of marks belongs to the word after it
            return [] if not text else [w[1:] for w in RUNS.findall(f"{SPACE}{text.replace(' ', SPACE)}")]
        return words

    @cached_property
    def table(self) -> dict[str, bytes]:
        """Ids of each distinct word met so far, as packed 32-bit integers."""
        self.held = 0
        return {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, followed by the end id."""
        if self.crossing:
            raise ValueError("pieces of this model can cross spaces, so its words can't be segmented alone")
        marked = [self.words(text) for text in texts]
        words = set().union(*marked)
        new = list(words - self.table.keys())
        if self.table and self.held + sum(map(len, new)) + ENTRY_BYTES * len(new) > TABLE_BYTES:
            self.table.clear()
            self.held, new = 0, list(words)
        for at in range(0, len(new), 10_000):
            part = new[at: at + 10_000]
            ids = self.segmenter.encode([SPACE + word for word in part], num_threads=1)
            self.table.update((word, struct.pack(f"{len(own)}i", *own)) for word, own in zip(part, ids, strict=True))
            self.held += sum(len(word) + 4 * len(own) + ENTRY_BYTES for word, own in zip(part, ids, strict=True))
        end = struct.pack("i", self.spec.trainer_spec.eos_id)
        return [b"".join(map(self.table.__getitem__, words)) + end for words in marked]

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The UTF-8 text of each id: its characters, one byte, or nothing for control ids."""
        text = {2: lambda p: self.spec.trainer_spec.unk_surface, 3: lambda p: "", 5: lambda p: ""}
        return [bytes([int(p.piece[3:-1], 16)]) if p.type == p.BYTE
                else text.get(p.type, lambda p: p.piece.replace(SPACE, " "))(p).encode() for p in self.spec.pieces]

    def decode(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self.surfaces.__getitem__, ids)).decode()
        except UnicodeDecodeError:  # ids that no text gives: the library marks broken characters
            return self.library.decode(ids)
        return text.removeprefix(" ")


def read_model(path: str) -> PieceModel:
    """The model of a local file; its bytes travel with the job, so executors need no copy."""
    return PieceModel(Path(path).read_bytes())


def _id_lists(model: PieceModel, texts: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.list_(pa.int32()))]
    for block in text_blocks(texts):
        rows = model.encode([text.decode() for text in block])
        counts = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        parts.append(list_column(pa.array(np.frombuffer(b"".join(rows), np.int32)), counts))
    return pa.concat_arrays(parts)


def _texts(model: PieceModel, ids: pa.Array) -> pa.Array:
    return pa.array((model.decode(row.values.tolist()) if row.is_valid else None for row in ids), pa.string())


def encode(text: Column | str, model: PieceModel) -> Column:
    """``array<int>``: the ids of a text and the end id; a null text is an empty one."""

    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _id_lists(model, column)

    return F.arrow_udf(ids, "array<int>").asNondeterministic()(text)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """``string``: the text of a list of ids; null stays null."""

    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _texts(model, column)

    return F.arrow_udf(texts, "string").asNondeterministic()(ids)


def encode_and_decode(text: Column | str, model: PieceModel) -> Column:
    """``struct<ids,decoded>``: both steps in one Python process, which then holds the model once."""

    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            ids = _id_lists(model, column)
            yield pa.StructArray.from_arrays([ids, _texts(model, ids)], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids:array<int>,decoded:string>").asNondeterministic()(text)
