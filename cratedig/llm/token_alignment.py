"""How the tokens of two tokenizers correspond, document by document.

Both tokenizers cover the same bytes. Where both end a token, the text is cut;
the tokens between two cuts form a group, and every pair of ids in a group is
linked. Each task works on whole Arrow tables: ids are flattened, their byte
lengths summed up, shared token ends found by a hash join, and pairs counted
by `group_by`. Spark merges the counts and hands each batch of documents the
corpus-wide counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches
from cratedig.llm.tokens import TokenCoder, byte_alphabet, default_tokenizer
from cratedig.session import new_work_dir

_SPACE = "▁"
#: Ids of the second vocabulary are below this; a pair of ids is a * _PAIR + b.
_PAIR = 1 << 20
#: A group with more links than this is counted by its distinct ids.
_LARGE = 64
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = pa.schema([
    ("batch", pa.int64()), *((n, pa.int64()) for n in _NUMBERS), ("groups_sha256", pa.string()),
    ("slots", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])
_ALIGNED_SQL = ("batch bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                "slots array<int>, times array<bigint>, pairs array<bigint>, docs array<bigint>")


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_SPACE, " ").encode()


class _Side:
    """One tokenizer: the bytes of each id, and each id in decimal followed by
    what may stand after it in a written group list."""

    def __init__(self, texts: list[bytes]):
        self.bytes = pa.array(texts, pa.binary())
        self.written = pa.array([f"{i}{after}" for after in (",", "|", ";", "") for i in range(len(texts))])


class _Pair:
    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.coder = TokenCoder(byte_level, plain=True)
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names, alphabet = Tokenizer.from_file(byte_level), byte_alphabet()
        words = map(names.id_to_token, range(names.get_vocab_size()))
        self.a = _Side([bytes(map(alphabet.get, w)) if alphabet.keys() >= set(w) else w.encode() for w in words])
        self.b = _Side([_piece_bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())])

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of both tokenizers; none for a text that is null, empty or that
        a tokenizer doesn't give back byte for byte."""
        known = [text or "" for text in texts.to_pylist()]
        want = [b" " + text.encode() if text else b"" for text in known]
        a = self.coder.encode(pa.array([" " + text if text else "" for text in known], pa.string()))
        b = [np.array(ids, np.int32) for ids in self.model.encode(known, num_threads=1)]
        kept = np.logical_and(_gives_back(self.a, a, want), _gives_back(self.b, b, want))
        return tuple(_id_lists([ids if keep else ids[:0] for ids, keep in zip(side, kept)]) for side in (a, b))


@lru_cache(2)
def _pair(byte_level: str, pieces: str) -> _Pair:
    return _Pair(byte_level, pieces)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))


def _gives_back(side: _Side, ids: list[np.ndarray], want: list[bytes]) -> list[bool]:
    """Whether the bytes of each text's ids are those of the text."""
    spelled = side.bytes.take(pa.array(np.concatenate(ids)))
    offsets, data = np.frombuffer(spelled.buffers()[1], np.int32), memoryview(spelled.buffers()[2] or b"").cast("B")
    at = offsets[np.cumsum([0, *map(len, ids)])].tolist() if len(spelled) else [0] * (len(ids) + 1)
    return [data[start:end] == text for start, end, text in zip(at, at[1:], want)]


def _tokens(ids: pa.ListArray, side: _Side) -> pa.Table:
    """One row a token: its document, id and where it ends. Ends count on
    through the batch, so an end also tells the document."""
    flat = pc.list_flatten(ids)
    ends = pc.cumulative_sum(pc.binary_length(side.bytes.take(flat)).cast(pa.int64()))
    return pa.table({"doc": pc.list_parent_indices(ids), "id": flat, "end": ends})


def _digests(a: pa.Table, b: pa.Table, pair: _Pair, rows: int) -> list[str]:
    """SHA-256 of each document's groups, written `a1,a2|b1;a3|b2,b3`."""
    parts = []
    for side, table, last in ((0, a, 1), (1, b, 2)):
        group, doc = table["group"].to_numpy(), table["doc"].to_numpy()
        closes = np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
        after = np.where(closes, last, 0)
        if side and len(doc):
            after[np.append(doc[1:] != doc[:-1], True)] = 3
        vocabulary = pair.b if side else pair.a
        parts.append((group * 2 + side, doc, vocabulary.written.take(pa.array(after * len(vocabulary.bytes) + table["id"].to_numpy()))))
    order = np.argsort(np.concatenate([parts[0][0], parts[1][0]]), kind="stable")
    text = pa.concat_arrays([parts[0][2], parts[1][2]]).take(pa.array(order))
    doc = np.concatenate([parts[0][1], parts[1][1]])[order]
    offsets, data = np.frombuffer(text.buffers()[1], np.int32), memoryview(text.buffers()[2] or b"")
    at = offsets[np.searchsorted(doc, np.arange(rows + 1))].tolist()
    return [hashlib.sha256(data[start:end]).hexdigest() if end > start else "" for start, end in zip(at, at[1:])]


def _repeats(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens as (group, id, times), equal ids of a large group as one."""
    times = np.ones(len(group), np.int64)
    if large.any():
        many = large[group]
        key, count = np.unique(group[many] * _PAIR + ids[many], return_counts=True)
        group, ids = np.append(group[~many], key // _PAIR), np.append(ids[~many], key % _PAIR)
        order = np.argsort(group, kind="stable")
        group, ids, times = group[order], ids[order], np.append(times[~many], count)[order]
    return group, ids.astype(np.int64), times


def _links(a: pa.Table, b: pa.Table, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links as (group, pair of ids, times), in order of the groups."""
    size = lambda group: np.bincount(group, minlength=groups)
    ga, gb = a["group"].to_numpy(), b["group"].to_numpy()
    large = size(ga) * size(gb) > _LARGE
    ga, ia, na = _repeats(ga, a["id"].to_numpy(), large)
    gb, ib, nb = _repeats(gb, b["id"].to_numpy(), large)
    partners = size(gb)
    left = np.repeat(np.arange(len(ga)), partners[ga])
    # Each token of A meets the tokens of B in its group, which stand together.
    begin = (np.cumsum(partners) - partners)[ga] - (np.cumsum(partners[ga]) - partners[ga])
    right = np.arange(len(left)) + begin[left]
    return ga[left], ia[left] * _PAIR + ib[right], na[left] * nb[right]


def align_batch(texts: pa.Array, pair: _Pair) -> dict[str, pa.Array]:
    """Alignment of a batch of texts: counts and digest of each, its distinct
    pairs as places in the batch's list of pairs with the links of each, and
    in the first row that list with the number of documents that hold each."""
    rows = len(texts)
    ids_a, ids_b = pair.encode(texts)
    a, b = _tokens(ids_a, pair.a), _tokens(ids_b, pair.b)
    shared = a.select(["doc", "end"]).join(b.select(["end"]), "end", join_type="inner", use_threads=False).sort_by("end")
    cuts, doc_of = shared["end"].to_numpy(), shared["doc"].to_numpy()
    a, b = (t.append_column("group", pa.array(np.searchsorted(cuts, t["end"].to_numpy()))) for t in (a, b))
    group, pairs, times = _links(a, b, len(cuts))
    coded = pa.array(pairs).dictionary_encode()
    # One number for document and pair; equal ones are a document's repeated links.
    known = max(len(coded.dictionary), 1)
    links = pa.table({"key": doc_of[group].astype(np.int64) * known + coded.indices.to_numpy(), "n": times})
    links = links.group_by("key", use_threads=False).aggregate([("n", "sum")]).sort_by("key")
    doc, slot = np.divmod(links["key"].to_numpy(), known)
    offsets = pa.array(np.searchsorted(doc, np.arange(rows + 1)), pa.int32())
    held = np.bincount(slot, minlength=len(coded.dictionary))
    first = lambda values: pa.array([values if i == 0 else None for i in range(rows)], pa.list_(pa.int64()))
    return {
        "n_a": pc.list_value_length(ids_a).cast(pa.int64()), "n_b": pc.list_value_length(ids_b).cast(pa.int64()),
        "n_groups": pa.array(np.bincount(doc_of, minlength=rows)),
        "n_links": pa.array(np.bincount(doc, links["n_sum"].to_numpy(), rows).astype(np.int64)),
        "groups_sha256": pa.array(_digests(a, b, pair, rows)), "slots": pa.ListArray.from_arrays(offsets, pa.array(slot, pa.int32())),
        "times": pa.ListArray.from_arrays(offsets, links["n_sum"].combine_chunks()),
        "pairs": first(coded.dictionary.to_numpy()), "docs": first(held)}


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over each document's links of the counts of their pairs."""
    counts = counts.sort_by("slot")
    n, best = counts["n"].to_numpy(), counts["best"].to_numpy(zero_copy_only=False)
    slots, times = docs["slots"].combine_chunks(), docs["times"].combine_chunks()
    doc, at, times = (x.to_numpy() for x in (pc.list_parent_indices(slots), pc.list_flatten(slots), pc.list_flatten(times)))
    total = np.zeros((2, docs.num_rows), np.int64)
    if len(at):
        starts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        total[:, doc[starts]] = [np.add.reduceat(times * best[at], starts), np.add.reduceat(times * n[at], starts)]
    columns = [docs["doc_id"], *(docs[c] for c in _NUMBERS), pa.array(total[0]), pa.array(total[1]), docs["groups_sha256"]]
    return pa.table(columns, ["doc_id", *_NUMBERS, "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`, how the tokens of its whole text by the
    byte-level vocabulary file `byte_level` (A) and the piece model `pieces`
    (B) correspond. Both see the text behind one space.

    n_a, n_b: tokens; n_groups: groups between shared token ends; n_links:
    linked pairs of tokens; n_best: links whose pair of ids is held by as many
    documents as any pair of its A id; count_sum: those numbers of documents,
    summed over the links; groups_sha256: digest of the groups.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty digest. Repeated rows are rows of their own and count
    as documents each. An empty table gives no rows; other columns are dropped.
    The aligned batches are written to the shared working folder."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "aligned-tokens")
    bound_batches(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, batch = _pair(byte_level, pieces), TaskContext.get().partitionId() << 32
        for rows in batches:
            if rows.num_rows:
                found = align_batch(rows.column(1), pair) | {"batch": pa.array([batch] * rows.num_rows)}
                yield pa.RecordBatch.from_arrays([rows.column(0), *(found[n] for n in _ALIGNED.names)], ["doc_id", *_ALIGNED.names])
                batch += 1

    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(align, f"doc_id {id_type}, {_ALIGNED_SQL}").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)

    parts = spark.read.parquet(path).where("pairs is not null").select("batch", F.posexplode(F.arrays_zip("pairs", "docs")).alias("slot", "p"))
    parts = parts.select("batch", "slot", "p.pairs", "p.docs")
    counts = parts.groupBy("pairs").agg(F.sum("docs").alias("n"))
    best = F.max("n").over(Window.partitionBy(F.shiftright("pairs", 20)))  # at most one row for each B id
    counts = counts.select("pairs", "n", (F.col("n") == best).alias("best"))
    answers = parts.join(counts, "pairs").select("batch", "slot", "n", "best")

    numbers = ", ".join(f"{n} bigint" for n in (*_NUMBERS, "n_best", "count_sum"))
    return aligned.drop("pairs", "docs").groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _score, f"doc_id {id_type}, {numbers}, groups_sha256 string")


def alignment_report(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align both tokenizers over all documents of a folder. The vocabulary
    files default to those in the folder TOKENIZER_DIR."""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), byte_level or default_tokenizer(), pieces)
