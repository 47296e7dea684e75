"""Packing tokenized examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. Each task keeps a pool of examples and fills one sequence after the
other: of the examples that still fit, it takes the one whose demands point
most in the direction of the room left (the dot product of the two vectors).
What no whole example can fill, the beginning of one does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

POOL = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Packer:
    """Fills sequences from a pool of examples. Positions count ids from an example's start."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.examples: list = []
        self.begin, self.end, self.prompt = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, examples: list, sizes, prompts) -> None:
        """Put examples of ``sizes`` ids into the pool; their first ``prompts`` ids bear no loss."""
        self.examples += examples
        self.begin = np.r_[self.begin, np.zeros(len(examples), np.int64)]
        self.end, self.prompt = np.r_[self.end, sizes], np.r_[self.prompt, prompts]

    def sequence(self) -> list[tuple]:
        """The next sequence: (example, first id, end of ids) for each piece.

        It holds as many tokens as the limit allows. When the pool has fewer
        left, it holds the largest power of two of them, so that batches of
        equal lengths need no padding at the end either.
        """
        limits, pieces = self.limits, []
        size = min(limits.tokens, 1 << int((self.end - self.begin).sum()).bit_length() - 1)
        room, loss_room = size, limits.loss_tokens
        while room and len(pieces) < limits.segments and len(self.examples):
            tokens = self.end - self.begin
            loss = self.end - np.maximum(self.begin, self.prompt).clip(max=self.end)
            fits = (tokens <= room) & (loss <= loss_room)
            if fits.any() and (pieces or tokens.max() < size):
                score = (tokens * (room / limits.tokens ** 2) + loss * (loss_room / limits.loss_tokens ** 2)
                         + (limits.segments - len(pieces)) / limits.segments ** 2)
                best = int(np.argmax(np.where(fits, score, -1)))
                taken = int(tokens[best])
            else:  # ids up to the room, and up to the loss room behind the prompt
                prefix = np.minimum(np.minimum(tokens, room), tokens - loss + loss_room)
                best = int(np.argmax(prefix))
                taken = int(prefix[best])
            if not taken:
                break
            first = int(self.begin[best])
            pieces.append((self.examples[best], first, first + taken))
            room -= taken
            loss_room -= max(0, first + taken - max(first, int(self.prompt[best])))
            if taken == tokens[best]:
                self._remove(best)
            else:
                self.begin[best] += taken
        return pieces

    def _remove(self, at: int) -> None:
        self.examples[at] = self.examples[-1]
        self.examples.pop()
        for column in (self.begin, self.end, self.prompt):
            column[at] = column[-1]
        self.begin, self.end, self.prompt = self.begin[:-1], self.end[:-1], self.prompt[:-1]


def pack(examples: DataFrame, limits: Limits = Limits(), example_id: str = "doc_id", ids: str = "ids",
         prompt_tokens: str | None = None) -> DataFrame:
    """Pieces of all examples, each id in exactly one piece, with their place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit ids; the first ``prompt_tokens``
    of them bear no loss (none of them without that column, or if null). Null or
    empty ``ids`` give no piece. Columns: the example's id, start (ids of the
    example before the piece), length, ids, example_tokens, sequence_id and
    offset. Each task packs its own examples with bounded memory, unshuffled;
    examples with equal or null ids are packed as different ones.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit of a sequence has to be at least 1")
    prompt = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0).cast("long")
    source = examples.select(F.col(example_id).alias("id"), F.col(ids).alias("ids"), prompt.alias("prompt"))
    schema = StructType([StructField(example_id, source.schema["id"].dataType), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType()),
                         StructField("example_tokens", LongType()), StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def fill(batches):
        packer, number = Packer(limits), TaskContext.get().partitionId() << 40
        columns: list[list] = [[] for _ in schema]
        id_type = None

        def rows(until: int):
            nonlocal number, columns
            while len(packer.examples) > until:
                offset = 0
                for (own_id, data), first, end in packer.sequence():
                    row = (own_id, first, end - first, data[4 * first:4 * end], len(data) // 4, number, offset)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += end - first
                number += 1
                if len(columns[0]) >= 2000:
                    yield batch_of(columns)
                    columns = [[] for _ in schema]

        def batch_of(columns):
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            id_type = batch.schema.field("id").type
            for low in range(0, len(batch), POOL):
                part = batch.slice(low, POOL)
                found = [(key, data, start) for key, data, start in zip(*(c.to_pylist() for c in part.columns)) if data]
                sizes = np.array([len(data) // 4 for _, data, _ in found], np.int64)
                packer.add([(key, data) for key, data, _ in found], sizes,
                           np.array([start for *_, start in found], np.int64).clip(0, sizes))
                yield from rows(POOL)
        yield from rows(0)
        if columns[0]:
            yield batch_of(columns)

    return source.mapInArrow(fill, schema)
