"""Token counts of a byte-level BPE tokenizer without building any list of ids.

Its split pattern never joins a character to white space behind it, so a text falls into
segments (white space, then other characters) that are tokenised alike wherever they
stand.  Pieces are counted once per distinct segment that a task meets, and a text's count
is the sum over its segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sellerlake.llm.text import WORD_BREAKS, DistinctTable, byte_set, map_texts, split_segments, sums, text_bytes

#: White space outside ASCII, which may join a run of ASCII white space behind it.
OTHER_SPACES = "[\u0085   -     　]"


def token_counts(docs: DataFrame, tokenizer_json: str, max_tokens: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, as the tokenizers library counts whole texts.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file.  No begin or end
    tokens are added; special strings inside a text are single tokens, the library's
    default.  A null text is empty and has no tokens.  Texts with white space outside ASCII
    are counted whole.  There is one row for each row of ``docs``, repeated ones included.
    """
    def work():
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spaces = byte_set(WORD_BREAKS)

        def count(values: list[str]) -> np.ndarray:
            found = np.zeros(len(values), np.int64)
            for a in range(0, len(values), 20_000):
                part = tokenizer.encode_batch_fast(values[a:a + 20_000], add_special_tokens=False)
                found[a:a + len(part)] = [len(e) for e in part]
            return found

        table = DistinctTable(lambda segments: [pa.array(count([s.decode() for s in segments]))])

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = pc.fill_null(batch.column(1), "")
            whole = pc.match_substring_regex(texts, OTHER_SPACES)
            data, bounds = text_bytes(pc.if_else(whole, "", texts))
            first, segments = split_segments(data, bounds, spaces)
            codes = table.codes(segments)
            n = sums(table.columns[0].to_numpy()[codes], first)
            n[whole.to_numpy(zero_copy_only=False)] = count(texts.filter(whole).to_pylist())
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > max_tokens)],
                ["id", "n_bytes", "n_tokens", "over_limit"])
        return each

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema[0].dataType.simpleString()
    return map_texts(chosen, "text", work, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
                     ).withColumnRenamed("id", id_col)
