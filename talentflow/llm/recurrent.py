"""Language-model scores of whole documents.

A small gated recurrent network reads each document word by word and carries
its state from window to window, so that every word is predicted from all
words before it.  The output is factored: first the word's class, then the
word within its class.  Frequent words have classes of equal size in which
the network chooses; all other words are grouped by their last letter and
follow their frequency in the whole training text.  The probabilities of all
known words and one unseen word per such group add up to one.

The network learns from all training texts: each Spark task from those of its
partition, starting from the same weights, which are then averaged.
Word counts cover the whole training text and stay distributed: tasks get the
most frequent words, and the others are looked up with a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.shared import ids_and_bytes, settled, share_of_rows, word_runs

END = b" "  # closes each document; no word holds a blank
GROUPS = 32  # of words outside the network's vocabulary, by last letter
CLASS_WORDS = 32
FLUSH = 400_000
SYMBOL = np.int32  # in stored texts
HALF = math.log10(0.5)
# Training in tasks: words per step of learning, texts read side by side, and how fast weights change.
TASK_WORDS, TASK_STREAMS, TASK_RATE = 500_000, 256, 0.002
AVERAGED_AT_ONCE = 64  # tasks' weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_shares(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log softmax over the rows of ``x``, which it overwrites: of each column's chosen row."""
    x -= x.max(axis=0)
    own = x[chosen, np.arange(x.shape[1])]
    return own - np.log(np.exp(x, out=x).sum(axis=0))


def _errors(x: np.ndarray, chosen: np.ndarray, scale: np.floating) -> np.ndarray:
    """Gradient of the loss with respect to ``x``, which it overwrites: softmax over rows less the chosen row."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x *= scale / x.sum(axis=0)
    x[chosen, np.arange(x.shape[1])] -= scale
    return x


class RecurrentNetwork:
    """A GRU over symbols, with output classes; trained by truncated backpropagation.

    Symbols below ``words`` are frequent words, in classes of CLASS_WORDS;
    the other symbols stand for the GROUPS groups of remaining words.
    """

    def __init__(self, frequencies: np.ndarray, words: int, hidden: int = 24, seed: int = 6):
        random, self.words, self.hidden = np.random.default_rng(seed), words, hidden
        self.classes = words // CLASS_WORDS
        smoothed = np.log(frequencies + 0.5)
        inside = smoothed[:words].reshape(self.classes, CLASS_WORDS)
        of_class = np.concatenate([np.log(np.exp(inside).sum(axis=1)), smoothed[words:]])

        def start(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape)

        self.weights = {
            "input": start(len(frequencies), 3 * hidden), "gates": start(hidden, 2 * hidden),
            "candidate": start(hidden, hidden), "class": start(hidden, len(of_class)),
            "class_bias": of_class - of_class.max(), "word": start(self.classes, hidden, CLASS_WORDS),
            "word_bias": inside - inside.max(axis=1, keepdims=True)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after reading ``symbols``, and what backpropagation needs."""
        w, h = self.weights, self.hidden
        read = w["input"].take(symbols, axis=0)
        gates = _sigmoid(read[:, :2 * h] + state @ w["gates"])
        update, reset = gates[:, :h], gates[:, h:]
        candidate = np.tanh(read[:, 2 * h:] + (reset * state) @ w["candidate"])
        return state + update * (candidate - state), (state, symbols, update, reset, candidate)

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.words, symbols // CLASS_WORDS, symbols - self.words + self.classes)

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray, slice_rows: int = 1 << 15) -> np.ndarray:
        """Natural log probability of each next symbol, given the state before it; some thousand rows at a time."""
        return np.concatenate([self._log_probabilities(states[i:i + slice_rows], symbols[i:i + slice_rows])
                               for i in range(0, max(1, len(symbols)), slice_rows)])

    def _by_class(self, kinds: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order that sorts words by class, and each class's part of it."""
        order = np.argsort(kinds.astype(np.int16), kind="stable")
        edges = np.searchsorted(kinds[order], np.arange(self.classes + 1)).tolist()
        return order, [(c, slice(i, j)) for c, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]

    # Scores have one column per word read: sums over few classes are fast along the first axis.
    def _log_probabilities(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        w, kinds = self.weights, self.class_of(symbols)
        order, parts = self._by_class(kinds)
        states, kinds, places = states.take(order, axis=0), kinds[order], symbols[order] % CLASS_WORDS
        found = _log_shares(w["class"].T @ states.T + w["class_bias"][:, None], kinds)
        for c, at in parts:
            found[at] += _log_shares(w["word"][c].T @ states[at].T + w["word_bias"][c][:, None], places[at])
        out = np.empty_like(found)
        out[order] = found
        return out

    def _output_gradients(self, states: np.ndarray, symbols: np.ndarray, grads: dict) -> np.ndarray:
        """Gradient of the mean loss with respect to the states; adds those of the output weights."""
        w, kinds, scale = self.weights, self.class_of(symbols), states.dtype.type(1 / len(symbols))
        order, parts = self._by_class(kinds)
        states, kinds, places = states.take(order, axis=0), kinds[order], symbols[order] % CLASS_WORDS
        wrong = _errors(w["class"].T @ states.T + w["class_bias"][:, None], kinds, scale)
        grads["class"] += (wrong @ states).T
        grads["class_bias"] += wrong.sum(axis=1)
        found = wrong.T @ w["class"].T
        for c, at in parts:
            wrong = _errors(w["word"][c].T @ states[at].T + w["word_bias"][c][:, None], places[at], scale)
            grads["word"][c] += (wrong @ states[at]).T
            grads["word_bias"][c] += wrong.sum(axis=1)
            found[at] += wrong.T @ w["word"][c].T
        back = np.empty_like(found)
        back[order] = found
        return back

    def train(self, text: np.ndarray, boundary: int, streams: int = 64, window: int = 32,
              passes: int = 2, rate: float = 0.005) -> None:
        """Read ``text`` in parallel streams; gradients reach back ``window`` steps, the state further.

        ``boundary`` is the symbol after which a new document starts.
        """
        w, h = self.weights, self.hidden
        streams = max(1, min(streams, len(text) // window))
        length = (len(text) - 1) // streams
        if length < 1:
            return
        rows = text[:streams * length].reshape(streams, length)
        after = text[1:streams * length + 1].reshape(streams, length)
        first = {name: np.zeros_like(x) for name, x in w.items()}
        second, turn = {name: np.zeros_like(x) for name, x in w.items()}, 0
        for _ in range(passes):
            state = np.zeros((streams, h), np.float32)
            for at in range(0, length, window):
                kept, states, end = [], [], min(at + window, length)
                for t in range(at, end):
                    state = state * (rows[:, t] != boundary)[:, None]
                    state, memory = self.step(state, rows[:, t])
                    kept.append(memory)
                    states.append(state)
                grads = {name: np.zeros_like(x) for name, x in w.items()}
                back = self._output_gradients(np.concatenate(states), after[:, at:end].T.ravel(), grads)
                self._backwards(kept, back.reshape(end - at, streams, h), boundary, grads)
                turn += 1
                for name, x in w.items():  # Adam
                    g = np.clip(grads[name], -1, 1)
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.001 * (g * g - second[name])
                    x -= rate * (first[name] / (1 - 0.9 ** turn)) / (
                        np.sqrt(second[name] / (1 - 0.999 ** turn)) + 1e-8)

    def _backwards(self, kept: list[tuple], back: np.ndarray, boundary: int, grads: dict) -> None:
        w, h, carried = self.weights, self.hidden, np.zeros_like(back[0])
        state, symbols, update, reset, candidate = (np.stack(x) for x in zip(*kept))
        # How errors of the next state reach the inputs of its parts; only the errors depend on later steps.
        to_candidate, to_update = update * (1 - candidate * candidate), (candidate - state) * update * (1 - update)
        held, kept_share, same = reset * state, 1 - update, (symbols != boundary)[:, :, None]
        to_reset = held * (1 - reset)
        read = np.empty((*back.shape[:2], 3 * h), back.dtype)
        gates_back, candidate_back = np.ascontiguousarray(w["gates"].T), np.ascontiguousarray(w["candidate"].T)
        for t in range(len(kept) - 1, -1, -1):
            total, errors = back[t] + carried, read[t]
            d_candidate = total * to_candidate[t]
            d_held = d_candidate @ candidate_back
            errors[:, 2 * h:] = d_candidate
            np.multiply(total, to_update[t], out=errors[:, :h])
            np.multiply(d_held, to_reset[t], out=errors[:, h:2 * h])
            total *= kept_share[t]
            d_held *= reset[t]
            total += d_held
            total += errors[:, :2 * h] @ gates_back
            carried = total * same[t]
        read, symbols = read.reshape(-1, 3 * h), symbols.ravel()
        grads["candidate"] += held.reshape(-1, h).T @ read[:, 2 * h:]
        grads["gates"] += state.reshape(-1, h).T @ read[:, :2 * h]
        order = np.argsort(symbols.astype(np.int16), kind="stable")
        seen, starts = np.unique(symbols[order], return_index=True)
        grads["input"][seen] += np.add.reduceat(read.take(order, axis=0), starts)

    def score(self, documents: list[np.ndarray], boundary: int, window: int = 64) -> np.ndarray:
        """Natural log probability of each whole document; the longest are read first.

        Documents are read side by side, ``window`` words at a time, and each
        keeps its state until its end.
        """
        order = np.argsort([-len(d) for d in documents], kind="stable")
        lengths = np.array([len(documents[i]) for i in order], np.int64)
        starts = np.cumsum(lengths) - lengths
        text = np.concatenate([documents[i] for i in order]) if len(order) else np.empty(0, np.int64)
        totals, state = np.zeros(len(order)), np.zeros((len(order), self.hidden), np.float32)
        read = np.full(len(order), boundary)
        for at in range(0, int(lengths.max(initial=0)), window):
            states, symbols, rows = [], [], []
            for t in range(at, min(at + window, int(lengths[0]))):
                active = int(np.searchsorted(-lengths, -t, "left"))
                state, _ = self.step(state[:active], read[:active])
                read = text[starts[:active] + t]
                states.append(state)
                symbols.append(read)
                rows.append(np.arange(active))
            found = self.log_probabilities(np.concatenate(states), np.concatenate(symbols))
            totals += np.bincount(np.concatenate(rows), weights=found, minlength=len(totals))
        out = np.empty(len(order))
        out[order] = totals
        return out


class Places(dict):
    """Places of the most frequent words; those of other words follow, one for each group."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + (word[-1] & 31)


@dataclass
class LanguageScorer:
    """What tasks need: the most frequent words, totals of the others, and the network."""

    places: Places  # the network's own words first
    counts: np.ndarray
    network: RecurrentNetwork
    group_logs: np.ndarray  # log10 of each group's normalizer

    def symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The network's symbols, and places among the most frequent words (-1 for other words)."""
        size = len(self.counts)
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        rare = at >= size
        symbols = np.where(rare, at - size + self.network.words, self._symbol_of(at))
        return symbols, np.where(rare, -1, at)

    def _symbol_of(self, at: np.ndarray) -> np.ndarray:
        return self.table[np.minimum(at, len(self.table) - 1)]

    def __post_init__(self) -> None:
        own = self.network.words
        self.table = np.array([i if i < own else own + (w[-1] & 31) for w, i in self.places.items()], np.int64)


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, count) over all texts, each with its closing END; summed per task before the shuffle."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()),
                                               pa.array(list(seen.values()), pa.int64())], ["word", "count"])
        seen: Counter = Counter()
        for part in parts:
            for text in part.column(0).to_pylist():
                seen[END] += 1
                for words in word_runs(text or b""):
                    seen.update(words)
                if len(seen) > FLUSH:
                    yield sent(seen)
                    seen = Counter()
        yield sent(seen)

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(batches, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _most_frequent(counts: DataFrame, number: int) -> tuple[DataFrame, Column]:
    """The words above a frequency that at most ``number`` words reach, and the condition for the others."""
    step = F.floor(F.log2("count") * 16)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # some hundred rows
    lowest, total = math.inf, 0
    for at, words in steps:
        total += words
        if total > number:
            break
        lowest = at
    frequent = step >= F.lit(lowest) if lowest < math.inf else F.lit(False)
    return counts.where(frequent | (F.col("word") == END)), ~frequent & (F.col("word") != END)


def _pack(weights: dict[str, np.ndarray]) -> bytes:
    return np.concatenate([w.ravel() for w in weights.values()]).tobytes()


def _unpack(packed: bytes, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([w.size for w in like.values()])[:-1]
    parts = np.split(np.frombuffer(packed, np.float32), cuts)
    return {name: part.reshape(w.shape).copy() for part, (name, w) in zip(parts, like.items())}


def _averaged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One (words, weights) row from many, each counting by the words it was learned from."""
    words, total = 0, None
    for batch in rows:
        for number, packed in zip(batch.column(0), batch.column(1)):
            part = np.frombuffer(packed.as_py(), np.float32).astype(np.float64) * number.as_py()
            words, total = words + number.as_py(), part if total is None else total + part
    if words:
        yield pa.RecordBatch.from_arrays([pa.array([words], pa.int64()),
                                          pa.array([(total / words).astype(np.float32).tobytes()])], ["words", "weights"])


def _as_symbols(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), SYMBOL).astype(np.int64)


def _learn_everywhere(network: RecurrentNetwork, training: DataFrame) -> None:
    """Improve the network on all ``symbols``: each task learns from its own, then weights are averaged."""
    sent = training.sparkSession.sparkContext.broadcast(network)

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, read, held, total = deepcopy(sent.value), [], 0, 0
        for part in parts:
            for text in part.column(0):
                read.append(_as_symbols(text))
                held += len(read[-1])
                if held >= TASK_WORDS:
                    own.train(np.concatenate(read), 0, TASK_STREAMS, passes=1, rate=TASK_RATE)
                    read, held, total = [], 0, total + held
        if held:
            own.train(np.concatenate(read), 0, TASK_STREAMS, passes=1, rate=TASK_RATE)
        if total + held:
            yield pa.RecordBatch.from_arrays([pa.array([total + held], pa.int64()), pa.array([_pack(own.weights)])],
                                             ["words", "weights"])

    schema = "words long, weights binary"
    learned = settled(training.select("symbols").mapInArrow(learn, schema))
    number = learned.count()
    while number > 1:
        number = -(-number // AVERAGED_AT_ONCE)
        learned = learned.repartition(number).mapInArrow(_averaged, schema)
    for row in learned.collect():  # one at most
        network.weights = _unpack(row.weights, network.weights)


def fit_scorer(training: DataFrame, counts: DataFrame, text_col: str = "text", key_col: str = "doc_id",
               common_words: int = 200_000, network_words: int = 1024,
               fit_documents: int = 2_000, fit_words: int = 1_000_000) -> tuple[LanguageScorer, DataFrame]:
    """The scorer with the weights that tasks start to learn from, and the counts of all other words.

    These weights come from about ``fit_documents`` documents, chosen by a
    hash of the key, and at most ``fit_words`` of their words.
    """
    known, others = _most_frequent(counts, common_words)
    known = known.toArrow()
    top = sorted(zip(known["word"].to_pylist(), known["count"].to_pylist()),
                 key=lambda x: (x[0] != END, -x[1], x[0]))
    own = max(CLASS_WORDS, min(network_words, len(top) // CLASS_WORDS * CLASS_WORDS))
    # With very few words, unused places keep the class full.
    top += [(b"\x00 %d" % i, 0) for i in range(own - len(top))]
    rest = counts.where(others)
    group = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int").bitwiseAND(31)
    totals, kinds = np.zeros(GROUPS), np.zeros(GROUPS)
    for g, words, total in rest.groupBy(group).agg(F.count("*"), F.sum("count")).collect():
        totals[g], kinds[g] = total, words
    for word, count in top[own:]:
        totals[word[-1] & 31] += count
        kinds[word[-1] & 31] += 1
    numbers = np.array([c for _, c in top], np.float64)
    network = RecurrentNetwork(np.concatenate([numbers[:own], totals]), own)
    scorer = LanguageScorer(Places((w, i) for i, (w, _) in enumerate(top)), numbers, network,
                            np.log10(totals + 0.5 * (kinds + 1)))

    number = training.count()
    sample = training.where(share_of_rows(F.col(key_col), min(1.0, fit_documents / max(1, number)), seed=6))
    read, held = [], 0
    for (text,) in sample.select(F.col(text_col).cast("binary")).toLocalIterator():
        for words in word_runs(bytes(text or b"")):
            read.append(scorer.symbols(words)[0])
            held += len(words)
        read.append(scorer.symbols([END])[0])
        if held >= fit_words:
            break
    if read:
        network.train(np.concatenate(read)[:fit_words], boundary=0)
    return scorer, rest


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    **options) -> DataFrame:
    """Log10 probability of every whole document, learned from rows where ``held_out`` is false.

    Columns: id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Tokens are the words with A-Z in lower case and one closing token.
    ``base_score`` adds log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens,
    with their count c, all N and different V tokens in the training rows.
    ``score`` is the network's.  A null text has the closing token only; rows
    that repeat an id are scored on their own.  Without training rows, nothing
    is known.
    """
    split = docs.withColumn("_held_out", F.coalesce(held_out, F.lit(False)))
    training = split.where(~F.col("_held_out"))
    counts = settled(word_counts(training, text_col))
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scorer, rest = fit_scorer(training, counts, text_col, id_col, **options)
    sent = docs.sparkSession.sparkContext.broadcast(scorer)
    network = scorer.network
    id_type = docs.schema[id_col].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        logs = np.log10(model.counts + 0.5)
        for part in parts:
            texts, tokens, known, base, fixed, rare = [], [], [], [], [], []
            for _, text in ids_and_bytes(part):
                read, others, sums = [], [], np.zeros(3)
                for words in [*word_runs(text), [END]]:
                    symbols, at = model.symbols(words)
                    read.append(symbols)
                    common = at[at >= 0]
                    others += [words[i] for i in np.flatnonzero(at < 0)]
                    in_group = symbols >= model.network.words
                    sums += ((model.counts[common] > 0).sum(), logs[common].sum(),
                             logs[at[in_group & (at >= 0)]].sum()
                             - model.group_logs[symbols[in_group] - model.network.words].sum())
                symbols = np.concatenate(read)
                texts.append(symbols.astype(SYMBOL).tobytes())
                tokens.append(len(symbols))
                known.append(int(sums[0]))
                # Words looked up later count as unseen for now.
                base.append(sums[1] + HALF * len(others))
                fixed.append(sums[2] + HALF * len(others))
                rare.append(others)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(fixed, pa.float64()), pa.array(rare, pa.list_(pa.binary())),
                 pa.array(texts, pa.binary())],
                ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "symbols"])

    def with_scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = trained.value.score([_as_symbols(text) for text in part.column("symbols")], boundary=0) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-2], pa.array(found + part.column("score").to_numpy())], part.schema.names[:-1])

    read = settled(split.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"), "_held_out")
                   .mapInArrow(batches, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base double, "
                                        "score double, rare array<binary>, symbols binary")
                   .withColumn("row", F.monotonically_increasing_id()))
    _learn_everywhere(network, read.where("not held_out"))
    trained = docs.sparkSession.sparkContext.broadcast(network)
    looked_up = (read.select("row", "id", F.explode("rare").alias("word")).join(rest, "word")
                 .select("row", "id", F.lit(1).cast("long").alias("n"), (F.log10(F.col("count") + 0.5) - HALF).alias("more")))
    scored = read.select("row", "id", "held_out", "n_tokens", "n_known", "base", "score", "symbols").mapInArrow(
        with_scores, f"row long, id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double")
    none = F.lit(None)
    parts = scored.unionByName(looked_up.select(
        "row", "id", none.cast("boolean").alias("held_out"), none.cast("long").alias("n_tokens"),
        F.col("n").alias("n_known"), F.col("more").alias("base"), F.col("more").alias("score")))
    normalizer = math.log10(total + 0.5 * (different + 1))
    return (parts.groupBy("row", "id")
            .agg(F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                 F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score"))
            .select("id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * normalizer).alias("base_score"), "score"))
