"""Document log-likelihood under a gated recurrent language model.

Word counts cover the whole training corpus.  The most frequent words form the
model's vocabulary; a gated recurrent unit predicts each next word by first
choosing a class and then a word of that class, so a step costs two small
softmaxes.  One entry stands for all other words, which then share its
probability in proportion to their corpus counts, so every word has one.  The
model is trained on all training documents: every task runs back-propagation
through windows of time over its own rows, and the tasks' weights are averaged
after each pass.  The hidden state is carried across windows when whole
documents are scored.  Texts are split into words twice, to count them and to
store them as entries of the model; training and scoring read the entries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import Workspace

END = b" "  # no word holds a space
SMOOTHING = 0.1
CLASSES = 32
CLASS_SIZE = 32
HIDDEN = 24
WINDOW = 48
LISTED_WORDS = 120_000
PASSES = 3
SIDE_BY_SIDE = 256  # documents scored at a time, so that their states stay in the processor's cache
# A task learns from about so many tokens or more, since an average of barely trained weights is worth little.
TASK_TOKENS = 1_000_000
COUNTED_WORDS = 500_000  # different words that a task counts before it passes their counts on
PIECE = 4_096  # weights in a row when the tasks' weights are averaged


class GatedModel:
    """Recurrent unit with class-factored output over ``CLASSES * CLASS_SIZE`` entries; the last is "other".

    All weights are views of the vector ``flat``.  Output weights have a last
    row for the bias, which a state's constant 1 meets.
    """

    def __init__(self, seed: int = 0, flat: np.ndarray | None = None):
        h, entries = HIDDEN, CLASSES * CLASS_SIZE
        # The input of each entry to the update gate, reset gate and candidate, then recurrent and output weights.
        self.shapes = {"inputs": (3, entries, h), "gates": (2, h, h), "candidate": (h, h),
                       "class": (h + 1, CLASSES), "word": (CLASSES, h + 1, CLASS_SIZE)}
        self.flat = np.zeros(sum(map(math.prod, self.shapes.values())), "f4") if flat is None else flat.copy()
        self.p = self.views(self.flat)
        if flat is None:
            r, p = np.random.default_rng(seed), self.p
            scale = lambda *shape: r.standard_normal(shape) * 0.1
            p["inputs"][:] = scale(entries, 3, h).transpose(1, 0, 2)
            p["gates"][:] = scale(h, 2, h).transpose(1, 0, 2)
            p["candidate"][:], p["class"][:-1] = scale(h, h), scale(h, CLASSES)
            p["word"][:, :-1] = scale(CLASSES, h, CLASS_SIZE)

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parts of a vector that is laid out as the weights are."""
        ends = np.cumsum([math.prod(x) for x in self.shapes.values()])
        return {k: part.reshape(x) for (k, x), part in zip(self.shapes.items(), np.split(flat, ends[:-1]))}

    def run(self, entries: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Read ``entries`` (steps, rows) from ``state``; the states before and after each step and the inner values."""
        steps, rows = entries.shape
        gate_inputs, candidate_inputs = self.p["inputs"][:2].reshape(-1, HIDDEN), self.p["inputs"][2]
        gates = gate_inputs[entries[:, None] + np.array([[[0], [CLASSES * CLASS_SIZE]]])]
        candidates = candidate_inputs[entries]
        gates *= 0.5  # the logistic function is a hyperbolic tangent of half its argument
        half, inner = self.p["gates"] * np.float32(0.5), self.p["candidate"]
        states, kept = np.empty((steps + 1, rows, HIDDEN), "f4"), np.empty((steps, rows, HIDDEN), "f4")
        states[0] = before = state
        both, one = np.empty((2, rows, HIDDEN), "f4"), np.empty((rows, HIDDEN), "f4")
        for gate, candidate, held, after in zip(gates, candidates, kept, states[1:]):
            gate += np.matmul(before, half, out=both)
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            candidate += np.matmul(np.multiply(gate[1], before, out=held), inner, out=one)
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, before, out=after)
            after *= gate[0]
            after += before
            before = after
        return states, gates, candidates, kept

    def log_probability(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None):
        """Natural log-probability of each target; with ``gradients``, fills them and returns the states' too."""
        p, n = self.p, np.arange(len(targets))
        order = np.argsort(targets.astype("u2"), kind="stable")  # by class
        group, member = np.divmod(targets[order], CLASS_SIZE)
        ends = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
        inputs = np.ones((len(n), HIDDEN + 1), "f4")
        inputs[:, :-1] = states[order]
        classes, words = inputs @ p["class"], np.empty((len(n), CLASS_SIZE), "f4")
        spans = [(c, inputs[a:b], words[a:b], slice(a, b)) for c, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        for c, x, logits, _ in spans:
            np.matmul(x, p["word"][c], out=logits)
        found, ones = np.zeros(len(n), "f4"), np.ones(max(CLASSES, CLASS_SIZE), "f4")
        for logits, wanted in ((classes, group), (words, member)):
            if max(logits.max(initial=0), -logits.min(initial=0)) > 60:  # their exponentials might leave the range
                logits -= logits.max(1, keepdims=True)
            found += logits[n, wanted]
            np.exp(logits, out=logits)
            total = logits @ ones[:logits.shape[1]]
            found -= np.log(total)
            if gradients is not None:
                logits *= (1 / total)[:, None]
                logits[n, wanted] -= 1
        out = np.empty_like(found)
        out[order] = found
        if gradients is None:
            return out
        np.matmul(inputs.T, classes, out=gradients["class"])
        gradients["word"][:] = 0
        back, weights = classes @ p["class"][:-1].T, p["word"][:, :-1].transpose(0, 2, 1).copy()
        for c, x, errors, span in spans:
            np.matmul(x.T, errors, out=gradients["word"][c])
            back[span] += errors @ weights[c]
        flow = np.empty_like(back)
        flow[order] = back
        return out, flow

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each whole document, given as entries; it starts after an end mark.

        Documents of like length run side by side.
        """
        out, order = np.zeros(len(docs)), sorted(range(len(docs)), key=lambda i: -len(docs[i]))
        for first in range(0, len(order), SIDE_BY_SIDE):
            chosen = np.array(order[first:first + SIDE_BY_SIDE])
            lengths = np.array([len(docs[i]) for i in chosen])
            grid = np.zeros((lengths[0] + 1, len(chosen)), "u2")  # an end mark, then the documents
            for column, i in enumerate(chosen):
                grid[1:len(docs[i]) + 1, column] = docs[i]
            state = np.zeros((len(chosen), HIDDEN), "f4")
            for start in range(0, int(lengths[0]), WINDOW):
                live = int(np.searchsorted(-lengths, -start, "left"))
                piece = grid[start:start + WINDOW + 1, :live]
                states = self.run(piece[:-1], state[:live])[0]
                state = states[-1]
                inside = np.arange(start, start + len(piece) - 1)[:, None] < lengths[:live]
                found = self.log_probability(states[1:][inside], piece[1:][inside])
                out[chosen[:live]] += np.bincount(np.nonzero(inside)[1], found, live)
        return out

    def train(self, docs: Iterable[np.ndarray], streams: int = 64, rate: float = 0.01) -> None:
        """One pass of truncated back-propagation over parallel streams of the joined documents, with Adam updates."""
        first, second, change, scale = (np.zeros_like(self.flat) for _ in range(4))
        gradients, turn = self.views(change), 0
        for text in _portions(docs):
            rows = min(streams, -(-len(text) // WINDOW))
            # The start again fills the last stream.
            grid = np.ascontiguousarray(np.resize(text, (rows, -(-len(text) // rows))).T)
            state = np.zeros((rows, HIDDEN), "f4")
            for start in range(0, len(grid) - 1, WINDOW):
                piece = grid[start:start + WINDOW + 1]
                state = self._window(piece, state, gradients)
                turn += 1
                change /= rows * (len(piece) - 1)
                np.clip(change, -1, 1, out=change)
                first *= 0.9
                second *= 0.99
                second += np.multiply(np.multiply(change, change, out=scale), 0.01, out=scale)
                change *= 0.1
                first += change
                np.sqrt(second, out=scale)
                scale *= (1 - 0.9 ** turn) / (rate * math.sqrt(1 - 0.99 ** turn))
                scale += 1e-6 * (1 - 0.9 ** turn) / rate
                self.flat -= np.divide(first, scale, out=scale)

    def _window(self, piece: np.ndarray, state: np.ndarray, gradients: dict) -> np.ndarray:
        """Fill the gradients of one window and return the state after it."""
        p, entries = self.p, piece[:-1]
        states, gates, candidates, kept = self.run(entries, state)
        before, update, reset = states[:-1], gates[:, 0], gates[:, 1]
        _, back = self.log_probability(states[1:].reshape(-1, HIDDEN), piece[1:].reshape(-1), gradients)
        back = back.reshape(before.shape)
        # What a step's gradient is multiplied by on its way to each inner value.
        stay = 1 - update
        to_candidate = update * (1 - candidates * candidates)
        to_update, to_reset = (candidates - before) * update * stay, kept * (1 - reset)
        flows = np.empty((3, *before.shape), "f4")
        inner, (from_update, from_reset) = p["candidate"].T.copy(), p["gates"].transpose(0, 2, 1).copy()
        carried, one, two = np.zeros_like(state), np.empty_like(state), np.empty_like(state)
        for t in range(len(before) - 1, -1, -1):
            carried += back[t]
            np.matmul(np.multiply(carried, to_candidate[t], out=flows[2, t]), inner, out=one)
            np.multiply(carried, to_update[t], out=flows[0, t])
            np.multiply(one, to_reset[t], out=flows[1, t])
            carried *= stay[t]
            one *= reset[t]
            carried += one
            carried += np.matmul(flows[0, t], from_update, out=one)
            carried += np.matmul(flows[1, t], from_reset, out=two)
        flows = flows.reshape(3, -1, HIDDEN)
        np.matmul(before.reshape(-1, HIDDEN).T, flows[:2], out=gradients["gates"])
        np.matmul(kept.reshape(-1, HIDDEN).T, flows[2], out=gradients["candidate"])
        entries = entries.reshape(-1)
        order = np.argsort(entries, kind="stable")
        found, starts = np.unique(entries[order], return_index=True)
        gradients["inputs"][:] = 0
        gradients["inputs"][:, found] = np.add.reduceat(flows[:, order], starts, axis=1)
        return states[-1]


def _portions(docs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The documents joined to texts of at least ``TASK_TOKENS`` tokens; the last one may be shorter."""
    parts, size = [], 0
    for doc in docs:
        parts.append(doc)
        size += len(doc)
        if size >= TASK_TOKENS:
            yield np.concatenate(parts)
            parts, size = [], 0
    if size:
        yield np.concatenate(parts)


def tokens(column: pa.Array) -> Iterator[list[bytes]]:
    """Each text's words in UTF-8 with A-Z lowered, then the end mark; a null text has only the end mark."""
    for text in column.cast(pa.binary()):
        # Of bytes, these methods change and split at ASCII characters alone.
        yield [*(text.as_py() or b"").lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all texts of ``docs``, end marks included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "c"])

        for batch in batches:
            for words in tokens(batch.column("text")):
                counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, c bigint").groupBy("word").agg(F.sum("c").alias("c"))


def _fit(docs: DataFrame, n_tokens: int) -> GatedModel:
    """Train on the ``entries`` of all documents, ``n_tokens`` in all; weights are averaged over the tasks after each pass."""
    texts = docs.select("entries").coalesce(max(1, n_tokens // TASK_TOKENS))
    weights = GatedModel().flat

    def average(table: pa.Table) -> pa.Table:
        weights = np.frombuffer(b"".join(table.column("weights").to_pylist()), "<f4").reshape(table.num_rows, -1)
        mean = np.average(weights, 0, table.column("size").to_numpy()).astype("<f4")
        return pa.table({"piece": table.column("piece")[:1], "weights": pa.array([mean.tobytes()], pa.binary())})

    for turn in range(PASSES):
        rate = 0.01 * (1 - 0.9 * turn / (PASSES - 1))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, size = GatedModel(flat=weights), 0

            def read() -> Iterator[np.ndarray]:
                nonlocal size
                for batch in batches:
                    for entries in batch.column("entries"):
                        doc = np.roll(np.frombuffer(entries.as_py(), "<u2"), 1)  # each text follows an end mark
                        size += len(doc)
                        yield doc

            own.train(read(), rate=rate)
            if size:
                flat = own.flat.astype("<f4")
                pieces = [flat[at:at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces)), pa.int32()), pa.array([size] * len(pieces), pa.int64()),
                     pa.array(pieces, pa.binary())], names=["piece", "size", "weights"])

        learned = texts.mapInArrow(learn, "piece int, size bigint, weights binary")
        rows = sorted(learned.groupBy("piece").applyInArrow(average, "piece int, weights binary").collect())
        if rows:
            weights = np.frombuffer(b"".join(bytes(row["weights"]) for row in rows), "<f4")
    return GatedModel(flat=weights)


def score_documents(docs: DataFrame, training: Column, listed: int = LISTED_WORDS) -> DataFrame:
    """Score every whole text; rows where ``training`` holds are learned from.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (smoothed word
    frequencies) and ``score`` (the model), both as log10 of the text's
    probability.  Counts of the ``listed`` most frequent words travel to the
    tasks; those of all other words are joined.
    """
    work = Workspace(docs.sparkSession, "language-model")
    counts = work.store(word_counts(docs.filter(training)), "counts")
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("c"), "word").limit(listed).toPandas()
    frequent = frequent.sort_values("word", key=lambda w: w != END.decode(), kind="stable")  # the end mark is entry 0
    other = CLASSES * CLASS_SIZE - 1
    place = {w.encode(): i for i, w in enumerate(frequent["word"])}  # the first ``other`` places are the model's entries
    logs = np.log10(frequent["c"].to_numpy("f8") + SMOOTHING)
    # Words outside of the vocabulary, an unseen one included, share the probability of "other".
    n_other, v_other = n - int(frequent["c"][:other].sum()), v - min(len(place), other)
    share, whole = (np.log10(x + SMOOTHING * (y + 1)) for x, y in ((n_other, v_other), (n, v)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part, rows = batch.slice(at, 2_000), []
                for words in tokens(part.column("text")):
                    places = np.fromiter(map(place.get, words, repeat(-1)), "i8", len(words))
                    inside = (places >= 0) & (places < other)
                    listed_sum, inside_sum = logs[places[places >= 0]].sum(), logs[places[inside]].sum()
                    rows.append((len(words), listed_sum, -inside_sum - (len(words) - inside.sum()) * share,
                                 np.where(inside, places, other).astype("<u2").tobytes(),
                                 [words[i] for i in np.flatnonzero(places < 0)]))
                *columns, rare = zip(*rows)
                types = pa.int64(), pa.float64(), pa.float64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("learned"), *map(pa.array, columns, types),
                     pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                    names=["row", "doc_id", "learned", "n_tokens", "listed_sum", "shared", "entries", "rare"])

    parts = work.store(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                                   F.coalesce(training, F.lit(False)).alias("learned"), "text").mapInArrow(
        find, "row bigint, doc_id bigint, learned boolean, n_tokens bigint, listed_sum double, shared double, entries binary, "
              "rare array<string>"), "parts")
    model = _fit(parts.filter("learned"), n)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                scores = model.score([np.frombuffer(x.as_py(), "<u2") for x in part.column("entries")]) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in ("row", "doc_id", "n_tokens", "listed_sum")),
                     pa.array(scores + part.column("shared").to_numpy())],
                    names=["row", "doc_id", "n_tokens", "listed_sum", "gated"])

    scored = work.store(parts.select("row", "doc_id", "n_tokens", "listed_sum", "shared", "entries").mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, listed_sum double, gated double"), "scores")
    rare = (parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
                                F.sum(F.col("c").isNull().cast("bigint")).alias("unknown")))
    total = F.col("listed_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"), (total - F.col("n_tokens") * float(whole)).alias("base_score"),
        (total + F.col("gated")).alias("score"))
