"""A toxicity score from misspelling-tolerant matches of learned terms, weighed by their context.

The lexicon.  Words that labelled toxic texts use far more often than others
become terms, each with the log ratio as its weight.  Terms form a trie.  All
their Levenshtein automata run over it together: a state holds the places in the
trie that a word may have reached with up to ``EDITS`` inserted, deleted,
replaced or swapped characters.  States are made when first needed and
remembered, so most words cost one look-up per character.  Words near a term that
other texts use as well are ordinary words, not misspellings.

The context.  Within ``WINDOW`` characters of a hit, quotation marks around it and
words of reporting lower its weight; words that address somebody raise it.

The score.  A logistic model turns the weighed hits of a text into a probability.
It and the lexicon are fitted on at most ``FIT_ROWS`` labelled documents of either
class, chosen by a hash of their id; all documents are scored.  NULL and empty
texts have no hits and get a score like any other text without one.  If either
class has no labelled document, every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_model import held_out
from tessera.llm.textbatch import PIECE_BYTES
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

FIT_ROWS = 20_000
MOST_TERMS = 5_000
FEWEST_TEXTS = 3
LEAST_RATIO = 6.0
LEAST_EVIDENCE = 12.0
EDITS = 1
SHORTEST_MISSPELT = 5
WINDOW = 60
MOST_REMEMBERED = 1 << 20
THRESHOLD = 0.3
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile("[\"“”„«»]")
REPORTING = frozenset("said says called calls wrote word term phrase quote quoted insult insults sagte nannte wort zitat "
                      "beleidigung dit appelle mot terme citation insulte dijo llama palabra cita insulto".split())
ADDRESS = frozenset("you your youre u du dich dir ihr euch tu toi vous votre te usted eres ustedes".split())


@dataclass
class Lexicon:
    """Weighted terms in a trie, searched by all their Levenshtein automata at once."""

    weights: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    edits: int = EDITS
    children: list[dict[str, int]] = field(init=False, repr=False)
    ends: dict[int, str] = field(init=False, repr=False)

    def __post_init__(self):
        self.children, self.ends = [{}], {}
        for term in self.weights:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self._forget()

    def __getstate__(self):
        return self.weights, self.ordinary, self.edits

    def __setstate__(self, state):
        self.weights, self.ordinary, self.edits = state
        self.__post_init__()

    def _forget(self):
        self.numbers, self.states, self.found, self.steps, self.words = {}, [], [], {}, {}
        self.first = self._state({(0, 0, "")})

    def _state(self, places: set[tuple[int, int, str]]) -> int:
        """The number of a set of places: node, edits so far, and the letter that a swap still owes."""
        todo = list(places)
        for node, edits, owed in todo:
            if not owed and edits < self.edits:
                for child in self.children[node].values():
                    if (child, edits + 1, "") not in places:
                        places.add((child, edits + 1, ""))
                        todo.append((child, edits + 1, ""))
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            ends = [(edits, -self.weights[self.ends[node]], self.ends[node]) for node, edits, owed in key
                    if not owed and node in self.ends and (not edits or len(self.ends[node]) >= SHORTEST_MISSPELT)]
            self.found.append((min(ends)[2], min(ends)[0]) if ends else None)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits, owed in self.states[state]:
            if owed:
                if owed == letter:
                    places.add((node, edits, ""))
                continue
            children = self.children[node]
            if letter in children:
                places.add((children[letter], edits, ""))
            if edits < self.edits:
                places.add((node, edits + 1, ""))
                for other, child in children.items():
                    places.add((child, edits + 1, ""))
                    if letter in self.children[child] and other != letter:
                        places.add((self.children[child][letter], edits + 1, other))
        return self._state(places) if places else -1

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term within the allowed edits (the weightiest of several), and the edits."""
        if word in self.words:
            return self.words[word]
        if len(self.words) + len(self.steps) > MOST_REMEMBERED:
            self._forget()
        state = self.first
        for letter in word:
            following = self.steps.get((state, letter))
            if following is None:
                following = self.steps[state, letter] = self._step(state, letter)
            state = following
            if state < 0:
                break
        found = self.found[state] if state >= 0 else None
        if found and found[1] and word in self.ordinary:
            found = None
        self.words[word] = found
        return found


def parts(text: str, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of parts of about ``most`` characters that end at white space."""
    space, at = re.compile(r"\s"), 0
    while at < len(text):
        stop = space.search(text, at + most)
        end = stop.start() if stop else len(text)
        yield at, end
        at = end


def context_score(text: str, start: int, end: int) -> float:
    """How much a term at this place counts, above 0 and at most 1: least when quoted in a report."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    around = set(WORD.findall(before) + WORD.findall(after))
    quoted = len(QUOTES.findall(before.rsplit("\n", 1)[-1])) % 2 and QUOTES.search(after.split("\n", 1)[0])
    return (1.0 if around & ADDRESS else 0.8) * (0.3 if quoted else 1.0) * (0.5 if around & REPORTING else 1.0)


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """Weighed exact and misspelt hits, their kinds, their density, and the length of one text."""
    text = text.lower()
    exact, misspelt, terms, hits, n_words = 0.0, 0.0, {}, 0.0, 0
    for start, end in parts(text):
        words = WORD.findall(text, start, end)
        n_words += len(words)
        found = {word: hit for word in set(words) if (hit := lexicon.match(word))}
        if not found:
            continue
        for place in WORD.finditer(text, start, end):
            if place.group() in found:
                term, edits = found[place.group()]
                score = context_score(text, *place.span())
                hits += score
                terms[term, edits] = max(terms.get((term, edits), 0.0), score)
    for (term, edits), score in terms.items():
        if edits:
            misspelt += score * lexicon.weights[term]
        else:
            exact += score * lexicon.weights[term]
    return [math.log1p(exact), math.log1p(misspelt), math.sqrt(hits / max(n_words, 1)), math.log1p(n_words),
            math.log1p(exact + misspelt) * math.log1p(n_words)]


N_FEATURES = 5


@dataclass
class ToxicityModel:
    """The lexicon, and a logistic model on standardised features."""

    lexicon: Lexicon
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(x))
        z = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        return 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))


def fit_logistic(z: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model with an intercept in the first column, by Newton's method."""
    penalty = ridge * np.diag([1e-3] + [1.0] * (z.shape[1] - 1))
    fit = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ fit, -30, 30)))
        slope = z.T @ (weight * (p - y)) + penalty @ fit
        step = np.linalg.solve((z * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ z + penalty, slope)
        fit -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return fit


def labelled_texts(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[DataFrame, dict[int, int]]:
    """Different texts of at most about ``fit_rows`` documents per class, as text and toxic, and all labels per class."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    bound = F.lit(0)
    for toxic, size in sizes.items():
        bound = F.when(F.col("toxic") == toxic, F.lit(int(min(1.0, fit_rows / size) * (1 << 30)))).otherwise(bound)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < bound)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").where("text is not null").select("text", "toxic").distinct(), sizes


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Terms that mark the toxic ones of ``texts`` (text, toxic), and ordinary words near them."""
    counts = pa.schema([("word", pa.string()), ("bad", pa.int64()), ("good", pa.int64())])

    def count(batches):
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                text, words = text.as_py().lower(), set()
                for start, end in parts(text):
                    words.update(WORD.findall(text, start, end))
                seen[toxic].update(words)
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *[
                pa.array([side[w] for w in words], pa.int64()) for side in (seen[1], seen[0])]], schema=counts)

    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Lexicon({})
    words = cut_lineage(texts.select("text", "toxic").mapInArrow(count, "word string, bad long, good long").groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    share, bad, good = size[1] / (size[0] + size[1]), F.col("bad"), F.col("good")
    ratio = F.log((bad + 0.5) / (size[1] + 1)) - F.log((good + 0.5) / (size[0] + 1))
    all_ = bad + good
    evidence = 2 * (bad * F.log(bad / (all_ * share)) + F.when(good > 0, good * F.log(good / (all_ * (1 - share)))).otherwise(0))
    terms = words.where(bad >= FEWEST_TEXTS).select("word", ratio.alias("ratio"), evidence.alias("evidence")).where(
        (F.col("ratio") >= math.log(LEAST_RATIO)) & (F.col("evidence") >= LEAST_EVIDENCE)).orderBy(
        F.desc("evidence"), "word").limit(MOST_TERMS).collect()
    lexicon = Lexicon({r.word: r.ratio for r in terms})
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def near(batches):
        for batch in batches:
            lexicon = shared.value
            yield pa.RecordBatch.from_pydict({"word": pa.array(
                [w for w in batch.column(0).to_pylist() if (lexicon.match(w) or ("", 0))[1]], pa.string())})

    ordinary = words.where("good > 0").select("word").mapInArrow(near, "word string").collect()
    return Lexicon(lexicon.weights, frozenset(r.word for r in ordinary))


def labelled_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """toxic and the array x of features of every row of ``texts`` (text, toxic)."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches):
        for batch in batches:
            rows = [text_features(text.as_py(), shared.value) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    return texts.select("toxic", "text").mapInArrow(measure, "toxic int, x array<double>")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the documents that have a ``toxic`` of 0 or 1 in ``labels`` (doc_id, toxic)."""
    texts, sizes = labelled_texts(docs, labels, fit_rows)
    texts = cut_lineage(texts)
    lexicon = learn_lexicon(texts)
    rows = labelled_features(texts, lexicon).collect() if lexicon.weights else []
    if not rows:
        return ToxicityModel(lexicon, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    x, y = np.array([r.x for r in rows]), np.array([r.toxic for r in rows], float)
    spread = x.std(axis=0)
    model = ToxicityModel(lexicon, x.mean(axis=0), np.where(spread > 1e-9, spread, 1.0))
    share = np.where(y == 1, sizes[1] / max(y.sum(), 1), sizes[0] / max((1 - y).sum(), 1))
    z = np.column_stack([np.ones(len(x)), (x - model.mean) / model.scale])
    model.weights = fit_logistic(z, y, share / share.mean())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted (1 from ``THRESHOLD`` on) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            model = shared.value
            x = np.array([text_features(text.as_py() or "", model.lexicon) for text in batch.column(1)]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")
