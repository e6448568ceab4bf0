"""The main text of web pages, chosen block by block by a linear-chain conditional random field.

Each leaf block of a page is main text or not.  Its score comes from the elements around it
and from its text, and each choice also depends on the one before, as main text stands
together.  The weights are learned from pages whose main text is known, and the best
sequence of choices for a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.html_blocks import Block, leaf_blocks
from sellerlake.llm.tables import sample_rows
from sellerlake.llm.text import map_texts

#: Labelled pages that the weights are fitted on, at most, and blocks taken from each.
TRAINING_PAGES, TRAINING_BLOCKS = 4000, 200


class Model(NamedTuple):
    """Weights for main text against other text: by feature, by previous choice (other, main), and for a first block."""

    features: dict[str, float]
    follow: np.ndarray  # follow[a, b]: score of choice b behind choice a
    first: np.ndarray


def path_features(path: tuple[str, ...]) -> list[str]:
    """What the elements around a block say: their tags, the words of their names, and the innermost two tags."""
    tags = [element.split(" ", 1)[0] for element in path]
    words = {f"named {word}" for element in path for word in element.split(" ")[1:]}
    return [*{f"in {tag}" for tag in tags}, *words, f"leaf {' '.join(tags[-1:])}", f"leaf {' '.join(tags[-2:])}"]


def text_features(block: Block) -> list[str]:
    """What a block's own text says: its length, its share of links, and how it ends."""
    return [f"length {min(len(block.text), 2000).bit_length()}", f"linked {round(4 * block.linked)}",
            "ends a sentence" if block.text[-1] in ".!?…。！？\"”»" else "ends openly", "always"]


def label_blocks(blocks: list[Block], main: str) -> list[bool]:
    """Which blocks are the lines of the main text, taken in order."""
    lines, at, out = main.split("\n"), 0, []
    for block in blocks:
        out.append(at < len(lines) and block.text == lines[at])
        at += out[-1]
    return out


def fit(sequences: list[tuple[list[list[str]], list[bool]]], rounds: int = 150, penalty: float = 0.1) -> Model:
    """The model with the greatest penalised likelihood for (features of each block, labels) sequences.

    All sequences are worked on at once, block by block; every weight has a step of its own,
    which grows while its gradient keeps its sign.  Without any sequence all weights are zero.
    """
    sequences = sorted((s for s in sequences if s[1]), key=lambda s: -len(s[1]))
    names = {name: i for i, name in enumerate(sorted({f for s in sequences for block in s[0] for f in block}))}
    if not sequences:
        return Model({}, np.zeros((2, 2)), np.zeros(2))
    sizes = np.array([len(s[1]) for s in sequences])
    longest = sizes[0]
    place = [(t, s) for s, size in enumerate(sizes) for t in range(size)]
    row = np.repeat(np.arange(len(place)), [len(sequences[s][0][t]) for t, s in place])
    feature = np.array([names[f] for t, s in place for f in sequences[s][0][t]])
    t, s = np.array(place).T
    truth = np.zeros((longest, len(sizes)), np.int64)
    truth[t, s] = [sequences[b][1][a] for a, b in place]
    active = [int((sizes > a).sum()) for a in range(longest)]  # sequences are sorted: the longer ones come first
    first_seen = np.bincount(truth[0], minlength=2)
    follow_seen = np.zeros((2, 2))
    for a in range(1, longest):
        np.add.at(follow_seen, (truth[a - 1, :active[a]], truth[a, :active[a]]), 1)

    weights = np.zeros(len(names) + 6)
    step, before = np.full(len(weights), 0.1), np.zeros(len(weights))
    for _ in range(rounds):
        follow, first = weights[-6:-2].reshape(2, 2), weights[-2:]
        score = np.zeros((longest, len(sizes), 2))
        score[t, s, 1] = np.bincount(row, weights[feature], len(place))
        ahead, behind = score.copy(), np.zeros_like(score)
        ahead[0] += first
        for a in range(1, longest):
            n = active[a]
            ahead[a, :n] += np.logaddexp.reduce(ahead[a - 1, :n, :, None] + follow, axis=1)
        for a in range(longest - 2, -1, -1):
            n = active[a + 1]
            behind[a, :n] = np.logaddexp.reduce(follow + (score[a + 1, :n] + behind[a + 1, :n])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[0] + behind[0], axis=1)
        chance = np.exp(ahead + behind - total[:, None])
        expected = np.zeros((2, 2))
        for a in range(1, longest):
            n = active[a]
            expected += np.exp(ahead[a - 1, :n, :, None] + follow + (score[a, :n] + behind[a, :n])[:, None, :]
                               - total[:n, None, None]).sum(axis=0)
        gradient = np.concatenate([np.bincount(feature, (truth[t, s] - chance[t, s, 1])[row], len(names)),
                                   (follow_seen - expected).ravel(), first_seen - chance[0].sum(axis=0)]) - penalty * weights
        same = np.sign(gradient * before)
        step = np.clip(step * np.where(same > 0, 1.2, np.where(same < 0, 0.5, 1.0)), 1e-6, 1.0)
        before = np.where(same < 0, 0.0, gradient)
        weights += np.sign(before) * step
    return Model(dict(zip(names, weights.tolist())), weights[-6:-2].reshape(2, 2), weights[-2:])


def train(labelled: DataFrame, html_col: str = "html", text_col: str = "text", pages: int = TRAINING_PAGES) -> Model:
    """Fit a model on at most ``pages`` pages whose main text is known, one block a line.

    The pages are chosen by a hash of their content, so reruns agree.  Spark finds the blocks
    and their features; the driver gets those of the chosen pages, TRAINING_BLOCKS of each at
    most, and fits the weights.  Rows without a page or a text are left out.
    """
    known = labelled.select(F.col(html_col).alias("html"), F.col(text_col).alias("text")).dropna()
    chosen = sample_rows(known, ["html", "text"], pages)

    def work():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            features, labels = [], []
            for page, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blocks = leaf_blocks(page)
                features.append([path_features(b.path) + text_features(b) for b in blocks[:TRAINING_BLOCKS]])
                labels.append(label_blocks(blocks, text)[:TRAINING_BLOCKS])
            return pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.list_(pa.string()))), pa.array(labels, pa.list_(pa.bool_()))],
                                              ["features", "labels"])
        return each

    rows = map_texts(chosen, "html", work, "features array<array<string>>, labels array<boolean>").toArrow()
    return fit(list(zip(rows["features"].to_pylist(), rows["labels"].to_pylist())))


def choose(scores: list[float], model: Model) -> list[bool]:
    """The likeliest choices for a page's blocks, given each block's score as main text."""
    if not scores:
        return []
    (oo, om), (mo, mm) = model.follow.tolist()
    other, main = model.first.tolist()
    main += scores[0]
    back = []
    for score in scores[1:]:
        back.append((main + mo > other + oo, main + mm > other + om))
        other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
    out = [main > other]
    for from_main in reversed(back):
        out.append(from_main[out[-1]])
    return out[::-1]


def extract_main_text(pages: DataFrame, model: Model, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``out_col`` in place of its html, one block a line.

    Every row is kept, and a column that has the name of ``out_col`` is replaced.  A missing or
    empty page, and one without main text, has the empty text.
    Whole pages are read, however long, each in one task.
    """
    others = [c for c in pages.columns if c not in (html_col, out_col)]

    def work():
        known: dict[tuple[str, ...], float] = {}
        weight = model.features.get

        def main_text(page: str | None) -> str:
            blocks, scores = leaf_blocks(page or ""), []
            for block in blocks:
                if block.path not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[block.path] = sum(weight(f, 0.0) for f in path_features(block.path))
                scores.append(known[block.path] + sum(weight(f, 0.0) for f in text_features(block)))
            return "\n".join(b.text for b, main in zip(blocks, choose(scores, model)) if main)

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = pa.array([main_text(page) for page in batch.column(len(others)).to_pylist()], pa.string())
            return pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, out_col])
        return each

    fields = [pages.schema[c] for c in others]
    schema = type(pages.schema)(fields).add(out_col, "string")
    return map_texts(pages.select(*others, html_col), html_col, work, schema)
