"""Quality rules: word and repetition counts, and perplexity bands per language.

Perplexity comes from interpolated modified Kneser-Ney models: of words and the words before
them, and of the letters by which rare words are spelled.  Letters are folded into a small set
of symbols, so the number of their n-grams has a fixed bound however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.backoff import Backoff, discounts
from sellerlake.llm.tables import free_name
from sellerlake.llm.text import (binary_array, byte_set, encode, keep_fields, map_texts, mix, slices, split_words, sums,
                                 text_bytes)
from sellerlake.llm.word_model import WordModel, fit_words
from sellerlake.session import work_root

ORDER = 4
EDGE, CAPITAL, DIGIT, PUNCTUATION, OTHER, LEAD, FOLLOW = 0, 27, 28, 29, 30, 31, 32
SYMBOLS = FOLLOW + 16  # bytes behind the first of a letter outside ASCII keep their last four bits
SYMBOL_CHARS = b"[#*$%&|<>]"
#: Quartiles of log10 perplexity count as so far apart at least, so that texts much alike don't shut out all others.
LEAST_DISTANCE = 0.01


def _symbols() -> np.ndarray:
    table = np.full(256, OTHER, np.int64)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[ord("0"):ord("9") + 1] = DIGIT
    table[list(b".,;:!?'\"()-")] = PUNCTUATION
    table[0xC0:] = LEAD
    table[0x80:0xC0] = FOLLOW + np.arange(64) % 16
    return table


_TABLE = _symbols()


def letter_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram that ends at each letter and at the end of each word, and where each word's begin.

    Letters before a word's first count as its edge, so a word's n-grams are the same wherever it stands.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    first = offsets - offsets[0] + np.arange(len(offsets))
    letters = np.full(first[-1], EDGE, np.int64)
    within = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    inner = np.ones(len(letters), bool)
    inner[first[1:] - 1] = False
    letters[inner] = _TABLE[data]
    packed = letters.copy()
    for back in range(1, ORDER):
        packed[back:] += np.where(within[back:] >= back, letters[:-back], EDGE) * SYMBOLS**back
    return packed, first


def count_ngrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(ngram, count) over all texts; each task adds up its own counts before the shuffle."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, words = encode(split_words(*text_bytes(part.column(0))).values)
                if len(words):
                    packed, first = letter_ngrams(words)
                    times = np.repeat(np.bincount(codes, minlength=len(words)), np.diff(first))
                    total += np.bincount(packed, times, len(total)).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["ngram", "n"])

    counted = docs.select(docs[text_col].alias("text")).mapInArrow(task, "ngram bigint, n bigint")
    return counted.groupBy("ngram").agg(F.sum("n").alias("count"))


def kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> Backoff:
    """Interpolated modified Kneser-Ney probabilities from the counts of the longest n-grams, sorted by n-gram."""
    levels = []
    for order in range(ORDER, 0, -1):
        levels.append((ngrams, counts))
        # Below the longest, an n-gram counts once for each symbol that stands before it.
        ngrams, counts = np.unique(ngrams % SYMBOLS**(order - 1), return_counts=True)
    model = Backoff(SYMBOLS)
    for keys, n in reversed(levels):
        contexts, at = np.unique(keys // SYMBOLS, return_inverse=True)
        cut, total = discounts(np.bincount(np.minimum(n, 5), minlength=6))[np.minimum(n, 3)], np.bincount(at, n)
        rest = np.bincount(at, cut) / total
        shorter = 10**model.score(keys % SYMBOLS**len(model.levels))
        model.add_level(keys, np.log10((n - cut) / total[at] + rest[at] * shorter), contexts, np.log10(rest))
    return model


def fit_perplexity(docs: DataFrame, text_col: str = "text") -> tuple[Backoff, WordModel] | None:
    """The models of the letters and of the words of all texts; none if there are no words.

    At most SYMBOLS ** ORDER counts of letters reach the driver, whatever the size of the corpus.
    """
    counts = count_ngrams(docs, text_col).orderBy("ngram").toArrow()
    if not len(counts):
        return None
    return kneser_ney(counts["ngram"].to_numpy(), counts["count"].to_numpy()), fit_words(docs, text_col)


def _repeated_words(codes: np.ndarray, first: np.ndarray, span: int = 3) -> np.ndarray:
    """Marks the words inside windows of ``span`` words that a document has twice or more."""
    covered = np.zeros(len(codes), bool)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(len(codes)) + span <= first[doc + 1])
    key = mix(doc[starts].astype(np.uint64))
    for k in range(span):
        key = mix(key ^ codes[starts + k].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    for k in range(span):
        covered[starts[order[1:][same]] + k] = covered[starts[order[:-1][same]] + k] = True
    return covered


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Number of each document's lines that have a word and equal an earlier line."""
    feeds = np.flatnonzero(data == ord("\n"))
    starts, ends = np.sort(np.append(bounds[:-1], feeds + 1)), np.sort(np.append(bounds[1:], feeds))
    codes, distinct = encode(binary_array(data[data != ord("\n")], np.append(0, np.cumsum(ends - starts))))
    wordy = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    doc = np.searchsorted(bounds, starts[wordy], "right") - 1
    keys, n = np.unique(doc * max(1, len(distinct)) + codes[wordy], return_counts=True)
    return np.bincount(keys // max(1, len(distinct)), n - 1, len(bounds) - 1).astype(np.int64)


def measure(docs: DataFrame, model: tuple[Backoff, WordModel] | None, text_col: str = "text",
            out_col: str = "quality") -> DataFrame:
    """``docs`` with a struct ``out_col``: counts of words and repeats, and log10 perplexities.

    ``perplexity`` is that of each word behind the one before it, ``spelling`` that of each letter within its word.  Both
    are null for a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    symbols = byte_set(SYMBOL_CHARS[1:-1])
    fields = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "perplexity double, spelling double")

    def work():
        known = np.full(SYMBOLS**ORDER, np.nan, np.float32)  # each n-gram is looked up once per task

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text_col)))
            first, values = split_words(data, bounds)
            codes, distinct = encode(values)
            n_words = np.diff(first)
            packed, begin = letter_ngrams(distinct)
            new = np.unique(packed[np.isnan(known[packed])])
            by_word = by_letter = np.zeros(len(batch))
            if len(distinct):
                letter_model, word_model = shared.value
                known[new] = letter_model.score(new)
                spelled = sums(known[packed].astype(float), begin)
                by_letter, by_word = sums(spelled[codes], first), sums(word_model.score(codes, distinct, first, spelled), first)
            letters = sums(np.diff(begin)[codes], first)
            head = (data & 0xC0) != 0x80  # the first byte of each character
            blank = byte_set(b" \t\n\x0b\x0c\r")[data]
            inside = ~blank
            starts = inside.copy()
            starts[1:] &= blank[:-1]
            cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
            starts[cuts] = inside[cuts]
            found = [n_words, sums(head & inside, bounds), sums(symbols[data], bounds),
                     _repeated_lines(data, bounds, np.flatnonzero(starts)), sums(_repeated_words(codes, first), first)]
            ppl = [pa.array(-score / np.maximum(n, 1), mask=n_words == 0) for score, n in ((by_word, n_words), (by_letter, letters))]
            quality = pa.StructArray.from_arrays([*(pa.array(f.astype(np.int64)) for f in found), *ppl],
                                                 [f.split()[0] for f in fields.split(", ")])
            return pa.RecordBatch.from_arrays([*batch.columns, quality], [*batch.schema.names, out_col])
        return each

    return map_texts(docs, text_col, work, keep_fields(docs, f"{out_col} struct<{fields.replace(' ', ':').replace(',:', ',')}>"))


def perplexity_bands(measured: DataFrame, text: str, language: str, perplexity: str, below: float,
                     above: float) -> dict[str, tuple[float, float]]:
    """Lowest and highest accepted perplexity of each language, from the quartiles of its distinct texts.

    One row per language code reaches the driver.
    """
    distinct = (measured.groupBy(F.coalesce(F.col(language), F.lit("")).alias("language"), F.xxhash64(text).alias("text"))
                .agg(F.max(perplexity).alias("perplexity")))
    rows = (distinct.groupBy("language").agg(F.percentile_approx("perplexity", [0.25, 0.75], 10_000).alias("q"))
            .where("q IS NOT NULL").collect())
    distance = {r.language: max(LEAST_DISTANCE, r.q[1] - r.q[0]) for r in rows}
    return {r.language: (r.q[0] - below * distance[r.language], r.q[1] + above * distance[r.language]) for r in rows}


def quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", out_col: str = "quality",
                  min_words: int = 50, max_repeat_percent: int = 50, below: float = 4.0, above: float = 3.0) -> DataFrame:
    """``docs`` with a struct ``out_col`` that holds the measures, ``base_failed`` and the verdict ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in three-word windows that it repeats.  Others are
    kept if their spelling lies inside their language's band of perplexity, which reaches ``below`` and
    ``above`` times the distance of the quartiles beyond them, and the perplexity of their words is
    not above its band; below it lie copied texts, which the model knows.  The models come from all
    documents, the bands from each distinct text once.  A null text has no words and fails; documents without a language
    are a language of their own; repeated rows are judged alike.  ``out_col`` must be no
    column of ``docs``.
    """
    work_root(docs.sparkSession)  # names the checkpoint folder
    model = fit_perplexity(docs, text_col)
    measured = F.col(out_col)
    failed = (measured["n_words"] < min_words) | (
        100 * measured["n_repeat_words"] > max_repeat_percent * measured["n_words"])
    small = (measure(docs.select(text_col, lang_col), model, text_col, out_col).where(~failed)
             .select(F.xxhash64(text_col).alias("text"), F.col(lang_col).alias("language"), measured["perplexity"].alias("perplexity"),
                     measured["spelling"].alias("spelling")).checkpoint())
    inside = F.lit(True)
    for name in ("perplexity", "spelling"):
        bands = perplexity_bands(small, "text", "language", name, below, above)
        if not bands:
            inside = F.lit(False)
            break
        language = F.coalesce(F.col(lang_col), F.lit(""))
        low, high = (F.create_map(*(F.lit(x) for code, band in bands.items() for x in (code, band[i]))) for i in (0, 1))
        fits = measured[name] <= high[language]
        inside &= F.coalesce(fits & (measured[name] >= low[language]) if name == "spelling" else fits, F.lit(False))
    return (measure(docs, model, text_col, out_col)
            .withColumn(out_col, measured.withField("base_failed", failed).withField("kept", ~failed & inside)))


def drop_low_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", **rules) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps."""
    verdict = free_name(docs, "quality")
    judged = quality_rules(docs, text_col, lang_col, verdict, **rules)
    return judged.where(F.col(verdict)["kept"]).select(docs.columns)
