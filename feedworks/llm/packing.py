"""Sequence packing by harmonic classes.

A training sequence has room for a fixed number of tokens.  Class ``k`` holds
pieces of one k-th of that room, so exactly ``k`` pieces of the class fill a
sequence and no class ever waits for another.  A document gives whole
sequences first; what is left is cut to the largest slot that it fills, and so
is the rest of it, which shrinks so fast that few cuts are needed.  A last
rest below ``smallest`` tokens joins the unfinished sequences.

Every task packs its own documents.  Pieces that don't fill a sequence of
their class by the task's end are laid end to end and cut where a sequence is
full, so a task leaves at most one sequence unfilled.

Null and empty texts are a document of its end token alone.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedworks.llm.batches import slices
from feedworks.sources import tables

ROOM = 2048
END_TOKEN = 1
SMALLEST = 32
VOCABULARY = "byte_bpe_50k"
# How this public byte-level vocabulary splits a text into words, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary from its rank file, one for all tasks that a worker process runs."""
    ranks = {}
    with open(f"{path}.tiktoken", "rb") as lines:
        for line in lines:
            token, rank = line.split()
            ranks[base64.b64decode(token)] = int(rank)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary for texts that the faster encoding can't split."""
    return Tokenizer.from_file(f"{path}.json")


def token_ids(text: str | None, path: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit numbers."""
    try:
        ids = encoding(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # very long runs of white space exceed its stack
        ids = np.array(patient_tokenizer(path).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


def cuts(tokens: int, room: int = ROOM, smallest: int = SMALLEST) -> list[int]:
    """Piece lengths of a document: whole sequences, then ever smaller slots, then the rest."""
    found = [room] * (tokens // room)
    rest = tokens % room
    while rest >= smallest:
        found.append(room // -(-room // rest))
        rest -= found[-1]
    return found + [rest] * (rest > 0)


class Packer:
    """Fills the sequences of one task.  A piece is (document, start, ids, document's tokens)."""

    def __init__(self, first_sequence: int, room: int, smallest: int):
        self.sequence, self.room, self.smallest = first_sequence, room, smallest
        self.waiting: dict[int, list[tuple]] = {}

    def _place(self, pieces: Sequence[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset, ids
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Rows of the sequences that this document completes."""
        tokens, start = len(ids) // 4, 0
        for size in cuts(tokens, self.room, self.smallest):
            piece = (doc_id, start, ids[4 * start : 4 * (start + size)], tokens)
            start += size
            fit = self.room // size if size >= self.smallest else 0
            own = self.waiting.setdefault(fit, [])
            own.append(piece)
            if fit and len(own) == fit:
                yield from self._place(self.waiting.pop(fit))
            elif not fit and len(own) == self.room:
                yield from self._lay_out(self.waiting.pop(fit), False)

    def _lay_out(self, pieces: list[tuple], last: bool) -> Iterator[tuple]:
        """Lays pieces end to end, cut where a sequence is full; keeps an unfilled one unless ``last``."""
        filled, used = [], 0
        for doc_id, start, ids, tokens in pieces:
            while ids:
                part = ids[: 4 * (self.room - used)]
                filled.append((doc_id, start, part, tokens))
                start, used, ids = start + len(part) // 4, used + len(part) // 4, ids[len(part) :]
                if used == self.room:
                    yield from self._place(filled)
                    filled, used = [], 0
        if last and filled:
            yield from self._place(filled)
        elif filled:
            self.waiting[0] = filled

    def finish(self) -> Iterator[tuple]:
        """Rows of all that still waits."""
        yield from self._lay_out([p for k in sorted(self.waiting) for p in self.waiting[k]], True)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    room: int = ROOM,
    end_token: int = END_TOKEN,
    smallest: int = SMALLEST,
    with_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``vocabulary`` is the path of the rank file and of the tokenizer file,
    without their endings.  ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, or null if ``with_ids`` is off.  Sequence ids are unique but not
    consecutive.
    """
    schema = pa.schema(
        [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (f.split() for f in PIECES.split(", "))]
    )

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
        if not with_ids:
            columns[-1] = [None] * len(rows)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_token], dtype="<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 40, room, smallest)
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.extend(packer.add(doc_id, token_ids(text, vocabulary) + end))
            yield table(rows)
        yield table(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def packing_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack_documents(docs, vocabulary, with_ids=False).drop("ids")


def run_packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing_report(tables.load(spark, tables_dir, "documents"), path)
