"""SentencePiece encoding and decoding through a table of distinct chunks.

When no piece of the vocabulary has a white-space marker behind another character, a
text's pieces never reach from one marked word into the next.  Each distinct marked word
that a task meets is then segmented once, and the ids of a text are its words' entries
put together by position.  Vocabularies with such pieces have whole texts segmented.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from sellerlake.llm.text import DistinctTable, byte_set, map_texts, split_segments, sums, text_bytes

MARKER = "▁"


class ChunkEncoder:
    """Finds the entries of texts' chunks in a table of distinct chunks, each segmented once.

    The table's columns are a chunk's ids, its decoded bytes and its ids written out.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        plain = self.model.normalize(" a  b\tＡ ") == " a  b\tＡ ".replace(" ", MARKER).join([MARKER, ""])
        self.separable = plain and not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces)
        self.names = [b"%d " % i for i in range(len(pieces))]
        self.lead = self.model.encode("a")
        self.table = DistinctTable(self.segment if self.separable else self.segment_whole)

    def segment(self, chunks: list[bytes]) -> list[pa.Array]:
        """Entries of chunks that begin with a space, which the library adds itself in front of a text."""
        ids = self.model.encode([c[1:].decode() for c in chunks], num_threads=1)
        for i in (i for i, c in enumerate(chunks) if c == b" "):  # the library adds none to an empty text
            ids[i] = self.model.encode("a ")[len(self.lead):]
        # Decoding drops the space before the first word: a word in front keeps the chunk's own.
        decoded = self.model.decode([self.lead + i for i in ids], num_threads=1)
        return self.columns(ids, [d[1:].encode() for d in decoded])

    def segment_whole(self, texts: list[bytes]) -> list[pa.Array]:
        ids = self.model.encode([t.decode() for t in texts], num_threads=1)
        return self.columns(ids, [self.model.decode(i).encode() for i in ids])

    def columns(self, ids: list[list[int]], decoded: list[bytes]) -> list[pa.Array]:
        names = self.names
        return [pa.array(ids, pa.large_list(pa.int32())), pa.array(decoded, pa.large_binary()),
                pa.array([b"".join([names[i] for i in chunk]) for chunk in ids], pa.large_binary())]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """First chunk of each text, and the table row of each chunk."""
        texts = pc.fill_null(texts, "")
        if not self.separable:
            return np.arange(len(texts) + 1), self.table.codes(texts.cast(pa.large_binary()))
        # A marker in a text is what a space becomes, and the library puts one before every text that isn't empty.
        marked = pc.replace_substring(texts, MARKER, " ")
        marked = pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise(" ", marked, ""))
        first, chunks = split_segments(*text_bytes(marked), byte_set(b" "))
        return first, self.table.codes(chunks)


def _joined(column: pa.Array, codes: np.ndarray, first: np.ndarray) -> tuple[pa.Array | memoryview, np.ndarray]:
    """The column's entries that ``codes`` names in one run, and where each text begins and ends in it."""
    found = column.take(pa.array(codes))
    at = np.frombuffer(found.buffers()[1], np.int64)[first] if len(codes) else np.zeros(len(first), np.int64)
    return (found.values if pa.types.is_large_list(found.type) else memoryview(found.buffers()[2] or b"")), at


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     end_id: bool = True) -> DataFrame:
    """(id, ids, decoded) of every row.

    ``ids`` are those that the library gives for the whole text, with the end id behind
    them if asked for; ``decoded`` is what it makes of the ids again.  A null text counts
    as empty.  Repeated rows, null ids and other columns change nothing: there is one row
    for each row of ``docs``.
    """
    def work():
        encoder = ChunkEncoder(model)
        end = [encoder.model.eos_id()] if end_id else []
        strip = int(encoder.separable)

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            first, codes = encoder.find(batch.column(1))
            ids, at = _joined(encoder.table.columns[0], codes, first)
            text, begins = _joined(encoder.table.columns[1], codes, first)
            ids = ids.to_numpy(zero_copy_only=False)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([np.append(ids[a:b], end).astype(np.int32) for a, b in zip(at, at[1:])]),
                 pa.array([bytes(text[min(a + strip, b):b]).decode() for a, b in zip(begins, begins[1:])])],
                ["id", "ids", "decoded"])
        return each

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema[0].dataType.simpleString()
    return map_texts(chosen, "text", work, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every row, without building lists of ids.

    The digests are of the ids in decimal with one space between, the end id last, and of
    the decoded text.  Rows and nulls are treated as in ``encode_documents``.
    """
    def work():
        encoder = ChunkEncoder(model)
        end = b"%d" % encoder.model.eos_id()
        strip = int(encoder.separable)

        def sha(data: memoryview, tail: bytes = b"") -> str:
            digest = hashlib.sha256(data)
            digest.update(tail)
            return digest.hexdigest()

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            first, codes = encoder.find(batch.column(1))
            lengths, decoded, written = encoder.table.columns
            lengths = pc.list_value_length(lengths).to_numpy(zero_copy_only=False)
            ids, at = _joined(written, codes, first)
            text, begins = _joined(decoded, codes, first)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums(lengths[codes], first) + 1),
                 pa.array([sha(ids[a:b], end) for a, b in zip(at, at[1:])]),
                 pa.array([sha(text[min(a + strip, b):b]) for a, b in zip(begins, begins[1:])])],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
        return each

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema[0].dataType.simpleString()
    return map_texts(chosen, "text", work, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                     ).withColumnRenamed("id", id_col)
