"""Identifies languages word by word with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text
from ledgerlens.llm.samples import hashed_sample, texts_of
from ledgerlens.llm.text_arrays import letters_only, mix, prefix_hash, span_hash, text_chunks, word_spans

# Documents that a fit reads at most, rows of the table of weights, and words of one chain.
SAMPLE = 1500
WEIGHTS = 2 ** 18
CHAIN = 64
# Words of one document in a row when chains for the fit are put together, so that they switch languages.
RUN = 16


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row of each word with letters, its features, and its three-letter strings as (word, feature).

    The features are the word itself (the lexicon), its first and last one to
    three bytes, as places in the table of weights.
    """
    starts, ends, rows = word_spans(data, offsets)
    letters, first, last = letters_only(data, starts, ends)
    some = last > first
    rows, first, last = rows[some], first[some], last[some]
    sums = prefix_hash(letters)
    kinds = [span_hash(sums, first, last)]
    for n in (1, 2, 3):
        kinds.append(span_hash(sums, first, np.minimum(first + n, last)) + np.uint64(2 * n - 1))
        kinds.append(span_hash(sums, np.maximum(last - n, first), last) + np.uint64(2 * n))
    table = np.stack([(mix(k) % np.uint64(WEIGHTS)).astype(np.int32) for k in kinds], axis=1)
    counts = np.maximum(last - first - 2, 0)
    word = np.repeat(np.arange(len(first)), counts)
    at = first[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = np.zeros(len(at), np.uint64)
    for i in range(3):
        grams = (grams << np.uint64(8)) | letters[at + i].astype(np.uint64)
    return rows, table, word, (mix(grams + np.uint64(1 << 32)) % np.uint64(WEIGHTS)).astype(np.int32)


def chain_places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chain and place in it of each word; a chain ends with its text or after ``CHAIN`` words."""
    new = np.r_[True, np.diff(rows) != 0][:len(rows)]
    first = np.flatnonzero(new)
    place = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
    place %= CHAIN
    return np.cumsum(place == 0) - 1, place


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, table: np.ndarray, word: np.ndarray, grams: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(table), len(self.languages)))
        for column in table.T:
            scores += self.weights[column]
        counts = np.maximum(np.bincount(word, minlength=len(table)), 1)
        for k in range(len(self.languages)):
            scores[:, k] += np.bincount(word, self.weights[grams, k], minlength=len(table)) / counts
        return scores

    def marginals(self, scores: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(language) of each word by forward-backward, and the expected number of each transition."""
        size = len(self.languages)
        local = np.ones((int(place.max()) + 1, int(chain.max()) + 1, size))
        local[place, chain] = np.exp(scores - scores.max(axis=1, keepdims=True))
        there = np.zeros(local.shape[:2], bool)
        there[place, chain] = True
        step = np.exp(self.transitions - self.transitions.max())
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            forward[t] = (forward[t - 1] @ step) * local[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        pairs = np.zeros((size, size))
        for t in range(len(local) - 2, -1, -1):
            ahead = local[t + 1] * backward[t + 1]
            back = ahead @ step.T
            total = (forward[t] * back).sum(axis=1, keepdims=True)
            pairs += step * ((forward[t] / total * there[t + 1][:, None]).T @ ahead)
            # Behind the last word of a chain nothing is known.
            backward[t] = np.where(there[t + 1][:, None], back / back.sum(axis=1, keepdims=True), 1)
        both = (forward * backward)[place, chain]
        return both / both.sum(axis=1, keepdims=True), pairs


def fit_languages(texts: list[str], labels: list[str], steps: int = 40, rate: float = 0.5, decay: float = 1e-4) -> LanguageModel:
    """A field fitted by adaptive gradient steps on words that have their document's language.

    Runs of words of different documents are joined to chains, so that the
    transitions learn what it costs to switch.
    """
    languages = sorted(set(labels))
    column = pa.array(texts, pa.large_string())
    (_, data, offsets), = text_chunks(column, most_bytes=1 << 40)
    rows, table, word, grams = word_features(data, offsets)
    truth = np.array([languages.index(x) for x in labels])[rows]
    model = LanguageModel(languages, np.zeros((WEIGHTS, len(languages))), np.zeros((len(languages),) * 2))
    if not len(rows):
        return model

    within = chain_places(rows)[1]
    run = np.cumsum(within % RUN == 0) - 1
    dealt = np.random.default_rng(7).permutation(run[-1] + 1)[run]
    offset = within % RUN
    # Chains of CHAIN / RUN runs; short runs leave no gap, as places are counted anew.
    order = np.lexsort((offset, dealt))
    chain_of = dealt[order] // (CHAIN // RUN)
    chain, place = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    chain[order], place[order] = chain_places(chain_of)
    counts = np.maximum(np.bincount(word, minlength=len(rows)), 1)
    known = np.eye(len(languages))[truth]
    following = (np.diff(chain[order]) == 0)
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (truth[order][:-1][following], truth[order][1:][following]), 1)
    weight_sum, transition_sum = np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)
    for _ in range(steps):
        chances, pairs = model.marginals(model.word_scores(table, word, grams), chain, place)
        error = (chances - known) / len(rows)
        gradient = decay / WEIGHTS * model.weights
        for k in range(len(languages)):
            for part in table.T:
                gradient[:, k] += np.bincount(part, error[:, k], minlength=WEIGHTS)
            gradient[:, k] += np.bincount(grams, (error[:, k] / counts)[word], minlength=WEIGHTS)
        weight_sum += gradient ** 2
        model.weights -= rate * gradient / np.sqrt(weight_sum)
        gradient = (pairs - seen) / len(rows)
        transition_sum += gradient ** 2
        model.transitions -= rate * gradient / np.sqrt(transition_sum)
    return model


def identify_languages(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The main language of every whole text.

    The model learns from up to ``sample`` rows of ``labelled`` (``id_column``,
    lang).  Returns ``id_column``, lang_pred (the language with the largest
    mean probability over all words) and score (that mean), one row per input
    row.  Texts that are null or have no letter get ``und`` with the score 0,
    as do all if there is nothing to learn from.
    """
    chosen = hashed_sample(labelled.where("lang is not null").select(F.col(id_column).alias("id"), F.col("lang").alias("known")), "id", sample)
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    rows = texts_of(texts, chosen, "id").select("text", "known").collect()
    model = fit_languages([r.text for r in rows], [r.known for r in rows]) if rows else None
    has_letter = texts.select("id", "text", F.col("text").rlike(r"\p{L}").alias("has_letter"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                count = len(offsets) - 1
                mean = np.zeros((count, 1))
                if model:
                    row, table, word, grams = word_features(data, offsets)
                    if len(row):
                        chances, _ = model.marginals(model.word_scores(table, word, grams), *chain_places(row))
                        words = np.maximum(np.bincount(row, minlength=count), 1)
                        mean = np.stack([np.bincount(row, c, minlength=count) / words for c in chances.T], axis=1)
                best = mean.argmax(axis=1)
                known = batch.column(2).slice(first, count).to_numpy(zero_copy_only=False) & (mean.max(axis=1) > 0)
                names = [model.languages[b] if k else "und" for b, k in zip(best, known)]
                score = np.where(known, np.minimum(mean.max(axis=1), 1), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), pa.array(names, pa.string()),
                                                  pa.array(score)], ["id", "lang_pred", "score"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return has_letter.mapInArrow(label, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def held_out(key: Column) -> Column:
    """Every fourth row by checksum, kept from the fit to measure accuracy."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from those that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(documents, documents.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
