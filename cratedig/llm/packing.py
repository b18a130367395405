"""Order-preserving packing of token streams into training sequences.

Documents keep their order. Where a sequence ends is chosen by dynamic
programming over the possible cuts (document ends, sentence ends, and a coarse
grid inside long sentences), minimising padding plus a penalty for each cut
inside a document. The best earlier cut within one sequence length comes from a
monotone queue, so the cost is linear in the number of cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from cratedig.llm.batches import bound_batches
from cratedig.llm.token_files import crc32_of_ids
from cratedig.llm.tokens import TokenCoder, default_tokenizer

#: Padding tokens that avoiding a cut is worth: at a sentence end, and inside a sentence.
SENTENCE_CUT, WORD_CUT = 4, 64
_GRID = 128


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int, final: bool) -> list[int]:
    """Ends of the sequences over a stream that starts at 0. `places` ascend,
    at most `length` apart. Unless `final`, the stream goes on after the last
    place, and the last cut is the cheapest within one length of it."""
    costs, back = [0.0], [-1]
    at = [0, *places.tolist()]
    queue = deque([(0.0, 0)])  # (cost plus place, index), ascending
    for i, (place, penalty) in enumerate(zip(at[1:], penalties.tolist()), 1):
        while at[queue[0][1]] < place - length:
            queue.popleft()
        reach, j = queue[0]
        cost = reach + length - place + penalty
        costs.append(cost)
        back.append(j)
        reach = cost + place
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, i))
    i = len(at) - 1
    if not final:
        i = min((j for j in range(len(at)) if at[j] > at[-1] - length), key=costs.__getitem__, default=i)
    cuts = []
    while i > 0:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


class _Stream:
    """Documents of one task that are not packed yet."""

    def __init__(self, length: int, sentence_ends: np.ndarray):
        self.length, self.sentence_ends, self.sequence = length, sentence_ends, TaskContext.get().partitionId() << 32
        self.names, self.ids, self.starts, self.totals = None, np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def add(self, names: pa.Array, coded: list[np.ndarray]) -> None:
        sizes = np.array([len(c) for c in coded], np.int64)
        self.names = names if self.names is None else pa.concat_arrays([self.names, names])
        self.ids = np.concatenate([self.ids, *coded])
        self.starts = np.concatenate((self.starts, np.zeros(len(sizes), np.int64)))
        self.totals, self.sizes = np.concatenate((self.totals, sizes)), np.concatenate((self.sizes, sizes))

    def pack(self, final: bool) -> list[pa.Array]:
        """Columns of the pieces of all sequences that can be closed."""
        penalties = np.full(len(self.ids) + 1, np.inf)
        penalties[_GRID::_GRID] = WORD_CUT
        penalties[1:][self.sentence_ends[self.ids]] = SENTENCE_CUT
        ends = np.cumsum(self.sizes)
        penalties[ends] = 0
        places = np.flatnonzero(penalties[1:] < np.inf) + 1
        cuts = np.array(choose_cuts(places, penalties[places], self.length, final), np.int64)
        done = cuts[-1] if len(cuts) else 0
        begin = np.unique(np.concatenate(([0], cuts, ends)))
        begin = begin[begin < done]
        document = np.searchsorted(ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right")
        first = np.concatenate(([0], cuts))[sequence]
        within = self.starts[document] + begin - (ends - self.sizes)[document]
        edges = np.append(begin, done)
        columns = [self.names.take(pa.array(document)), pa.array(within), pa.array(np.diff(edges)),
                   pa.array(self.totals[document]), pa.array(self.sequence + sequence), pa.array(begin - first),
                   pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(self.ids[:done]))]
        self.sequence += len(cuts)
        rest = int(np.searchsorted(ends, done, side="right"))
        if rest < len(ends):
            cut = done - (ends - self.sizes)[rest]
            self.starts, self.sizes = self.starts[rest:].copy(), self.sizes[rest:].copy()
            self.starts[0] += cut
            self.sizes[0] -= cut
        else:
            self.starts, self.sizes = self.starts[rest:], self.sizes[rest:]
        self.names, self.totals, self.ids = self.names.slice(rest), self.totals[rest:], self.ids[done:]
        return columns


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pieces of sequences of at most `length` ids, in the order of the rows
    of `docs`: doc_id, start (ids of its document before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence) and ids.

    A null or empty text is only its end id; repeated rows are packed each;
    an empty table gives no pieces; other columns are dropped. Each partition
    of `docs` is packed by itself, in memory for one batch of texts, and leaves
    at most one sequence that is not full."""
    bound_batches(docs.sparkSession)
    coder = TokenCoder(tokenizer)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = StructType([rows.schema["doc_id"], *(StructField(n, LongType()) for n in numbers), StructField("ids", ArrayType(IntegerType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(length, coder.sentence_ends())
        for batch in batches:
            stream.add(batch.column(0), coder.encode(batch.column(1), end_id))
            yield pa.RecordBatch.from_arrays(stream.pack(final=False), schema.names)
        if len(stream.ids):
            yield pa.RecordBatch.from_arrays(stream.pack(final=True), schema.names)

    return rows.mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; each piece with its
    place and the checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, tokenizer or default_tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", crc32_of_ids("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
