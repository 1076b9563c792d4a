"""Grades documents by ordinal regression on hashed words and word shapes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text
from ledgerlens.llm.samples import hashed_sample, texts_of
from ledgerlens.llm.text_arrays import letters_only, mix, prefix_hash, span_hash, text_chunks, word_spans

# Graded documents that a fit reads at most, and in how many of them a feature must occur.
SAMPLE = 6_000
LEAST_DOCUMENTS = 5


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of all texts: each distinct word once, and the share of words of each shape.

    A word counts by its letters alone.  Shapes are: the last character if it
    is no letter, capitals only, no letters, and the same word as before.
    """
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    letters, first, last = letters_only(data, starts, ends)
    words = span_hash(prefix_hash(letters), first, last)
    final = data[ends - 1]
    symbol = ~((final >= 128) | ((final | 32) >= ord("a")) & ((final | 32) <= ord("z")))
    small = np.r_[0, np.cumsum((data >= ord("a")) & (data <= ord("z")))]
    capitals = (small[ends] == small[starts]) & (last - first > 1) & (data[starts] < 128)
    again = np.r_[False, (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])]
    shape_rows = np.concatenate([rows[symbol], rows[capitals], rows[last == first], rows[again]])
    shapes = np.concatenate([final[symbol].astype(np.uint64), np.full(capitals.sum(), 256, np.uint64),
                             np.full((last == first).sum(), 257, np.uint64), np.full(again.sum(), 258, np.uint64)])
    lengths = np.bincount(rows, minlength=len(offsets) - 1)

    def distinct(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((feature, row))
        row, feature = row[order], feature[order]
        new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (feature[1:] != feature[:-1])][:len(row)])
        return row[new], feature[new], np.diff(np.r_[new, len(row)])

    word_row, word, _ = distinct(rows, words)
    shape_row, shape, count = distinct(shape_rows, shapes)
    return (np.r_[word_row, shape_row], np.r_[word, mix(shape)], np.r_[np.ones(len(word)), 10 * count / lengths[shape_row]])


@dataclass
class GradeModel:
    """P(grade > k) = 1 / (1 + exp(thresholds[k] - score)), with one score for all thresholds."""

    names: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, feature, value = features(data, offsets)
        if not len(row) or not len(self.names):
            return np.zeros(len(offsets) - 1)
        at = np.minimum(np.searchsorted(self.names, feature), len(self.names) - 1)
        weight = np.where(self.names[at] == feature, self.weights[at], 0)
        return np.bincount(row, weight * value, minlength=len(offsets) - 1)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) per text and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_grades(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray, count: int,
               sparsity: float = 3e-4, steps: int = 400, rate: float = 0.3) -> GradeModel:
    """Cumulative-link regression by adaptive gradient steps; ``sparsity`` sets weak weights to zero.

    ``count`` grades are numbered from 0.  Thresholds stay ordered because they
    are a first one plus positive gaps.
    """
    names, place, found = np.unique(feature, return_inverse=True, return_counts=True)
    often = found >= LEAST_DOCUMENTS
    enough = often[place]
    names, row, value, place = names[often], row[enough], value[enough], (np.cumsum(often) - 1)[place[enough]]
    weights, weight_sum = np.zeros(len(names)), np.full(len(names), 1e-8)
    free = np.r_[-1.0, np.zeros(count - 2)]
    free_sum = np.full(count - 1, 1e-8)
    rows = np.arange(len(grades))
    for _ in range(steps):
        gaps = np.exp(free[1:])
        thresholds = np.cumsum(np.r_[free[0], gaps])
        score = np.bincount(row, weights[place] * value, minlength=len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        edge = np.concatenate([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))], axis=1)
        chance = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-12)
        slope = edge * (1 - edge)
        score_gradient = -(slope[rows, grades] - slope[rows, grades + 1]) / chance / len(grades)
        own = np.zeros((len(grades), count + 1))
        own[rows, grades] += slope[rows, grades] / chance / len(grades)
        own[rows, grades + 1] -= slope[rows, grades + 1] / chance / len(grades)
        by_threshold = own[:, 1:-1].sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.r_[later[0], later[1:] * gaps]
        free_sum += gradient ** 2
        free -= rate * gradient / np.sqrt(free_sum)
        gradient = np.bincount(place, score_gradient[row] * value, minlength=len(names))
        weight_sum += gradient ** 2
        pace = rate / np.sqrt(weight_sum)
        weights -= pace * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
    used = weights != 0
    return GradeModel(names[used], weights[used], np.cumsum(np.r_[free[0], np.exp(free[1:])]))


def fit_on(documents: DataFrame, graded: DataFrame, count: int, sample: int = SAMPLE, id_column: str = "doc_id",
           text_column: str = "text") -> GradeModel:
    """A model fitted on up to ``sample`` rows of ``graded`` (``id_column``, grade)."""
    chosen = hashed_sample(graded.where("grade is not null").select(F.col(id_column).alias("id"), "grade"), "id", sample)
    texts = texts_of(documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text")), chosen, "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(0)):
                row, feature, value = features(data, offsets)
                grade = batch.column(1).slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False)
                columns = [grade.astype(np.int32), row.astype(np.int32), feature, value.astype(np.float32)]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns], names)

    names = ["grades", "rows", "features", "values"]
    parts = texts.select("text", "grade").mapInArrow(extract, ", ".join(f"{n} binary" for n in names)).collect()
    if not parts:
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.linspace(-1, -0.5, count - 1))
    grades = [np.frombuffer(p.grades, np.int32) for p in parts]
    before = np.cumsum([0] + [len(g) for g in grades[:-1]])
    row = np.concatenate([np.frombuffer(p.rows, np.int32) + b for p, b in zip(parts, before)])
    feature = np.concatenate([np.frombuffer(p.features, np.uint64) for p in parts])
    value = np.concatenate([np.frombuffer(p["values"], np.float32) for p in parts])
    return fit_grades(row, feature, value, np.concatenate(grades), count)


def grade_documents(documents: DataFrame, graded: DataFrame, count: int = 3, least_chance: float = 0.5,
                    sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Expected grade and chance of the best grade for every document.

    The model learns from ``graded`` (``id_column``, grade from 0 to
    ``count`` - 1, null: not used).  Returns ``id_column``, expected_grade,
    best_chance and kept (``best_chance`` is ``least_chance`` or more), one row
    per input row.  Null texts count as empty; texts without words have the
    score 0.  With nothing to learn from, every document is kept.
    """
    model = fit_on(documents, graded, count, sample, id_column, text_column)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.above(model.scores(data, offsets)) for _, data, offsets in text_chunks(batch.column(1))]
            above = np.concatenate(parts) if parts else np.zeros((0, count - 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                                             ["id", "expected_grade", "best_chance"])

    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    return (texts.mapInArrow(grade, f"id {id_type}, expected_grade double, best_chance double")
            .withColumn("kept", F.col("best_chance") >= least_chance).withColumnRenamed("id", id_column))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for toxic documents, 1 for other poor ones, 2 for good ones, null where a label is missing."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") + F.col("toxic") == 0, 1)
                         .when(F.col("quality") + F.col("toxic") == 1, 2).cast("int").alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of all documents, learned from the labelled ones."""
    return grade_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           grades_from_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are more likely good than poor or toxic."""
    model = fit_on(docs, grades_from_labels(spark.read.parquet(f"{data_dir}/labels.parquet")), 3)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            parts = [model.above(model.scores(data, offsets))[:, -1] for _, data, offsets in text_chunks(texts)]
            yield batch.filter(pa.array(np.concatenate(parts) >= 0.5 if parts else np.zeros(0, bool)))

    return docs.mapInArrow(keep, docs.schema)
