"""Quality classifier: ordinal regression on graded ratings.

One weight vector over hashed text features gives each document a single score, and ordered
thresholds cut that score into grades (the cumulative link model): the chance of a grade above k is
the logistic function of score minus threshold k.  From it follow the expected grade and the chance
of the best grade, by which documents are selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import saved, table
from orderlake.llm.words import SPACED, chunks, mix, text_bytes, word_spans, hashed_words

RATED_ROWS = 20_000  # documents that the model is fitted on; more ratings are sampled by hash
WORDS = 1 << 20  # slots for hashed words
STEMS = 1 << 18  # slots for the first letters of words
STEM = 5  # bytes
ENDINGS = 1 << 14  # slots for the way words end and begin
FEATURES = WORDS + STEMS + ENDINGS + 1
# A feature has a weight if its correlation with grades above a threshold is so many standard errors from none,
# which of a million features without any bearing a few dozen reach.
SCREEN = 4.0
EPOCHS, BATCH, STEP, SHRINK = 30, 500, 0.1, 3e-4
# Grades of a rating: toxic texts are worst, then poor ones, then good ones.
GRADE = "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end"
GRADES = 3


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of everything the model sees in whole texts: which words and
    word stems occur, how often words begin and end in some way, and how often a word repeats the one before."""
    raw, at = text_bytes(column)
    begins, ends, first = word_spans(raw, at, SPACED)
    words, _ = hashed_words(column, SPACED)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    size = np.maximum(np.diff(first), 1)
    word = np.unique(doc * WORDS + (words & np.uint64(WORDS - 1)).astype(np.int64))
    stem = np.zeros(len(begins), np.uint64)
    for j in range(STEM):
        at = np.minimum(begins + j, ends)
        upper = (raw[at] >= 65) & (raw[at] <= 90)
        stem = stem * np.uint64(256) + raw[at] + np.uint64(32) * upper
    stem = np.unique(doc * STEMS + (mix(stem) & np.uint64(STEMS - 1)).astype(np.int64))
    upper = (raw[begins] >= 65) & (raw[begins] <= 90)
    upper = upper.astype(np.uint64) + ((raw[ends] >= 65) & (raw[ends] <= 90))
    before = raw[np.maximum(ends - 1, begins)].astype(np.uint64)
    look = mix((raw[ends].astype(np.uint64) << np.uint64(16)) + (before << np.uint64(8)) + upper)
    look, n = np.unique(doc * ENDINGS + (look & np.uint64(ENDINGS - 1)).astype(np.int64), return_counts=True)
    again = np.bincount(doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])], minlength=len(size))
    texts = np.r_[word // WORDS, stem // STEMS, look // ENDINGS, np.arange(len(size))]
    kinds = np.r_[word % WORDS, WORDS + stem % STEMS, WORDS + STEMS + look % ENDINGS, np.full(len(size), FEATURES - 1)]
    return texts, kinds, np.r_[np.ones(len(word) + len(stem)), 4 * n / size[look // ENDINGS], 4 * again / size]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Weights of the features and the thresholds between grades, lowest first."""

    def __init__(self, grades: int):
        self.weights = np.zeros(FEATURES)
        self.thresholds = np.linspace(-1, 1, grades - 1)

    def fit(self, first: np.ndarray, kind: np.ndarray, value: np.ndarray, grade: np.ndarray) -> OrdinalModel:
        """Stochastic gradient descent with a step per feature.  `first` is the index of each
        text's first feature, and one more entry closes the last text."""
        place = np.zeros(FEATURES, np.int32)
        place[kind] = 1
        used = np.flatnonzero(place)
        place[used] = np.arange(len(used))
        column = place[kind]
        # the distances between thresholds are exponentials, which keeps them in order
        weights, cuts = np.zeros(len(used)), np.r_[self.thresholds[0], np.log(np.diff(self.thresholds))]
        squares, cut_squares = np.full(len(used), 1e-6), np.full(len(cuts), 1e-6)
        draw = np.random.default_rng(7)
        for epoch in range(EPOCHS):
            for rows in np.array_split(draw.permutation(len(grade)), max(1, len(grade) // BATCH)):
                sizes = first[rows + 1] - first[rows]
                at = np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                doc = np.repeat(np.arange(len(rows)), sizes)
                score = np.bincount(doc, weights[column[at]] * value[at], len(rows))
                bounds = np.r_[-np.inf, np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])]), np.inf]
                high, low = _logistic(bounds[grade[rows] + 1] - score), _logistic(bounds[grade[rows]] - score)
                slope = (1 - high - low) / len(rows)
                change = np.bincount(column[at], slope[doc] * value[at], len(used)) + SHRINK * weights
                squares += change**2
                weights -= STEP * change / np.sqrt(squares)
                gap = np.maximum(high - low, 1e-9) * len(rows)
                pull = np.bincount(grade[rows] + 1, -high * (1 - high) / gap, len(bounds)) + np.bincount(grade[rows], low * (1 - low) / gap, len(bounds))
                pull = np.cumsum(pull[1:-1][::-1])[::-1] * np.r_[1, np.exp(cuts[1:])]
                cut_squares += pull**2
                cuts -= STEP * pull / np.sqrt(cut_squares)
        self.weights[used] = weights
        self.thresholds = np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])
        return self

    def above(self, text: np.ndarray, kind: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
        """Chance that each text's grade lies above each threshold."""
        score = np.bincount(text, self.weights[kind] * value, texts)
        return _logistic(score[:, None] - self.thresholds)


def _telling(rows: DataFrame, grades: int) -> np.ndarray:
    """Which features of `rows` (grade, kinds, values) pass the SCREEN for some threshold."""
    above = [F.col("grade") > k for k in range(grades - 1)]
    n, *shares = rows.agg(F.count("*"), *(F.avg(x.cast("int")) for x in above)).first()
    value = F.col("x.values").cast("double")
    sums = (
        rows.select("grade", F.explode(F.arrays_zip("kinds", "values")).alias("x"))
        .groupBy(F.col("x.kinds").alias("kind"))
        .agg(F.sum(value).alias("sum"), F.sum(value * value).alias("squares"), *(F.sum(F.when(x, value).otherwise(0)).alias(f"above{k}") for k, x in enumerate(above)))
    )
    spread = F.sqrt(F.greatest(F.col("squares") / n - F.pow(F.col("sum") / n, F.lit(2)), F.lit(1e-12)))
    passed = F.lit(False)
    for k, share in enumerate(shares):
        if share and share < 1:
            common = F.abs(F.col(f"above{k}") - share * F.col("sum")) / n / (share * (1 - share)) ** 0.5
            passed = passed | (common * n**0.5 >= SCREEN * spread)
    out = np.zeros(FEATURES, bool)
    out[[row.kind for row in sums.where(passed).select("kind").collect()]] = True
    return out


def fitted(documents: DataFrame, ratings: DataFrame, grades: int) -> OrdinalModel | None:
    """A model of `ratings` (doc_id, grade from 0) over the texts of `documents` (doc_id, text), or
    None if no rated document exists.  At most RATED_ROWS ratings are used, chosen by hash."""
    sample = saved(ratings.where("grade is not null").select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(RATED_ROWS), "ratings")

    def read(batches):
        for batch in chunks(batches, "text"):
            text, kind, value = features(batch.column("text"))
            order = np.argsort(text, kind="stable")
            cuts = pa.array(np.searchsorted(text[order], np.arange(len(batch) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order].astype(t))) for x, t in ((kind, np.int32), (value, np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), *lists], ["grade", "kinds", "values"])

    rated = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("grade").cast("int"))
    found = saved(rated.mapInArrow(read, "grade int, kinds array<int>, values array<float>"), "rated-features")
    if found.isEmpty():
        return None
    telling = documents.sparkSession.sparkContext.broadcast(_telling(found, grades))

    def thin(batches):
        for batch in batches:
            kinds, values = (batch.column(c).flatten().to_numpy() for c in ("kinds", "values"))
            keep = telling.value[kinds]
            ends = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(batch.column("kinds").value_lengths().to_numpy())]]
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x[keep])) for x in (kinds, values)]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), *lists], ["grade", "kinds", "values"])

    rows = found.mapInArrow(thin, found.schema).toArrow().combine_chunks()
    grade, kinds, values = (rows.column(c).combine_chunks() for c in ("grade", "kinds", "values"))
    if isinstance(kinds, pa.ChunkedArray):
        kinds, values, grade = kinds.chunk(0), values.chunk(0), grade.chunk(0)
    first = kinds.offsets.to_numpy().astype(np.int64)
    return OrdinalModel(grades).fit(first - first[0], kinds.flatten().to_numpy(), values.flatten().to_numpy(), grade.to_numpy())


def graded(documents: DataFrame, ratings: DataFrame, grades: int = GRADES) -> DataFrame:
    """One row per row of `documents` (doc_id, text): doc_id, expected_grade, best_chance (that of
    the highest grade) and selected (best_chance of at least a half).

    An empty or null text is graded by the thresholds alone.  Without any usable rating, grade and
    chance are null and everything is selected.  Repeated rows get a row each; other columns are
    ignored.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(fitted(documents, ratings, grades))

    def grade(batches):
        for batch in chunks(batches, "text"):
            n = len(batch)
            if model.value is None:
                result = [pa.nulls(n, pa.float64()), pa.nulls(n, pa.float64()), pa.array(np.ones(n, bool))]
            else:
                above = model.value.above(*features(batch.column("text")), n)
                result = [pa.array(above.sum(1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= 0.5)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *result], ["doc_id", "expected_grade", "best_chance", "selected"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(grade, f"doc_id {kind}, expected_grade double, best_chance double, selected boolean")


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").select("doc_id", F.expr(GRADE).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The grade that the raters' judgements lead to expect for every document."""
    return graded(table(spark, folder, "documents"), _ratings(spark, folder))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that most likely deserve the best grade."""
    model = spark.sparkContext.broadcast(fitted(docs, _ratings(spark, folder), GRADES))

    def keep(batches):
        for batch in chunks(batches, "text"):
            if model.value is None:
                yield batch
            else:
                above = model.value.above(*features(batch.column("text")), len(batch))
                yield batch.filter(pa.array(above[:, -1] >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
