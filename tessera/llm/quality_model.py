"""A learned quality score: kernel ridge regression on document statistics, calibrated to probabilities.

Every text is reduced to a few statistics (lengths, symbols, repetition,
capitals).  Random Fourier features turn them into an approximation of a
Gaussian kernel, so a linear fit can follow curved boundaries.  Each partition
sums its own normal equations; the driver adds the small matrices and solves
them.  Isotonic regression then maps the fitted values to the observed share of
good documents.

At most ``FIT_ROWS`` labelled documents, chosen by a hash of their id, are used
for the fit; all documents are scored.  Texts are read once: fitting and scoring
work on the stored statistics.  NULL and empty texts have statistics of zero and
get a score like any other.  Without any labelled row every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_rules import Measures
from tessera.llm.textbatch import pieces
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

FIT_ROWS = 200_000
FEATURES = 200
WIDTH = 3.0
RIDGE = 1e-4
BINS = 500
THRESHOLD = 0.3


def statistics(m: Measures) -> np.ndarray:
    """A row of statistics per text."""
    words, letters = np.maximum(m.n_words, 1), np.maximum(m.n_capitals + m.n_small, 1)
    shares = [m.n_symbols / words, m.n_dup_lines / np.maximum(m.n_lines, 1), m.n_repeat_words / words,
              m.n_stutters / words, m.n_capitals / letters, m.n_lines / words]
    return np.column_stack([np.log1p(m.n_words), m.word_chars / words, *[np.sqrt(s) for s in shares]])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array x of its text's statistics."""
    schema = pa.schema([("doc_id", pa.int64()), ("x", pa.list_(pa.float64()))])

    def measure(batches):
        for batch in batches:
            rows = [statistics(Measures(texts)) for _, _, texts in pieces(batch.column(1))]
            values = [r for part in rows for r in part.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, schema.types[1])], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Random features, their weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(size=(x.shape[1], FEATURES)) / WIDTH
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.column_stack([np.ones(len(z)), np.sqrt(2 / FEATURES) * np.cos(z @ directions + shifts)])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), 0.5)
        return np.clip(np.interp(self.raw(x), *self.curve), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            total = pools[-1][1] + w
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / total, total, pools[-1][2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _partition_sums(rows: DataFrame, sums) -> np.ndarray:
    """Add up, over all partitions of x and y, what ``sums`` makes of a batch: an array of one fixed size."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.astype("<f8").tobytes()]})

    parts = rows.mapInArrow(add, "total binary").collect()
    return np.sum([np.frombuffer(p.total, "<f8") for p in parts], axis=0) if parts else np.zeros(0)


def chosen_labels(labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """doc_id and label y of about ``fit_rows`` documents with a non-NULL ``quality``, of all if there are no more."""
    known = labels.where("quality is not null and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("double").alias("y"))
    share = min(1.0, fit_rows / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit_quality_model(stats: DataFrame, chosen: DataFrame) -> QualityModel:
    """Fit on the rows of ``stats`` (doc_id, x) that have a label in ``chosen`` (doc_id, y)."""
    # Short rows of numbers, so sixteen partitions hold them with ease and send back sixteen small matrices.
    rows = cut_lineage(stats.join(chosen, "doc_id").select("x", "y").repartition(16))
    moments = _partition_sums(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if not len(moments):
        return QualityModel(np.zeros(1), np.ones(1))
    n, width = moments[0], (len(moments) - 1) // 2
    mean = moments[1:1 + width] / n
    spread = np.sqrt(np.maximum(moments[1 + width:] / n - mean ** 2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0))

    def equations(x, y):
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    sums = _partition_sums(rows, equations)
    size = FEATURES + 1
    gram = sums[:size * size].reshape(size, size) + RIDGE * n * np.diag([1e-6] + [1.0] * FEATURES)
    model.weights = np.linalg.solve(gram, sums[size * size:])
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def histogram(x, y):
        place = np.clip(np.searchsorted(edges, model.raw(x)) - 1, 0, BINS - 1)
        return np.concatenate([np.bincount(place, minlength=BINS), np.bincount(place, y, BINS)])

    counts = _partition_sums(rows, histogram)
    seen = np.flatnonzero(counts[:BINS])
    middle = (edges[:-1] + edges[1:]) / 2
    model.curve = (middle[seen], isotonic(counts[BINS:][seen] / counts[:BINS][seen], counts[:BINS][seen]))
    return model


def score_documents(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, 0 to 1, for every row of ``stats``."""
    def score(batches):
        for batch in batches:
            scores = model.score(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is kept from training, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score and predicted (1 from ``THRESHOLD`` on), learned from labels outside the held-out fifth."""
    stats = cut_lineage(document_statistics(docs))
    model = fit_quality_model(stats, chosen_labels(labels.where(~held_out(F.col("doc_id"), 5, 0))))
    return score_documents(stats, model).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``chosen``, whose few ids go to the texts, so that no text is shuffled."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good, with all their columns.

    Each row is judged by its own text, whatever its id.  Only documents chosen for
    the fit are measured for it.
    """
    chosen = chosen_labels(labels.where(~held_out(F.col("doc_id"), 5, 0)))
    model = fit_quality_model(cut_lineage(document_statistics(labelled_texts(docs, chosen))), chosen)
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def judge(batches):
        for batch in batches:
            good = [shared.value.score(statistics(Measures(texts))) >= THRESHOLD for _, _, texts in pieces(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate(good))) if good else batch

    return docs.mapInArrow(judge, docs.schema)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    scores = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
