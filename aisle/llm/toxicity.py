"""Toxicity of texts, read through the disguises that writers use.

Insults are often written so that a word list misses them: digits and signs for letters,
doubled letters, spaces between letters.  The writer is seen as a noisy channel.  For every
disguised stretch, each sign may stand for itself, for some letters or for nothing, and a
Viterbi search finds the letters that are likeliest under a character model of the corpus.
The restored text is scored with word stems that were learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.language import _lowered, held_out
from aisle.llm.tables import with_results, written
from aisle.llm.words import NO_LETTER, Words, as_array, blocks, mix, split_words, text_offsets

#: Labelled documents that the model is fitted on, at most: of each kind those whose ids hash lowest.
TRAINING_DOCUMENTS = 12_000
#: Part of them that is kept for toxic documents where these are rarer.
TOXIC_PART = 0.1
#: Log-odds of a text when no stem is known to tell anything: a score of 0.1 at most.
UNTOLD = math.log(1 / 9)
#: Stems that the model may use.  A stem counts from this many toxic documents on.
STEMS, LEAST_DOCUMENTS = 8000, 6
_TEXT_BYTES = 1 << 20

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_SIGNS = re.escape("".join(LOOKALIKES))
_DISGUISED = re.compile(
    # a sign between or before letters, or one or two at the end of a word
    rf"(?<![^\W_{_SIGNS}])(?:[^\W\d_]*[{_SIGNS}]{{1,2}}(?=[^\W\d_])|[^\W\d_]+[013-9@$|+]{{1,2}}(?![{_SIGNS}\w]))[\w{_SIGNS}]*"
    # letters that repeat three times or more
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
    # at least four single letters with the same sign or space between them
    r"|(?<!\w)[^\W\d_]([ .*_-])(?:[^\W\d_]\2){2,}[^\W\d_](?!\w)"
)
_MAYBE = np.zeros(256, dtype=bool)
_MAYBE[[ord(c) for c in LOOKALIKES]] = True

_START, _LETTERS = 26, 27


class CharacterModel:
    """Log-probabilities of a letter after the two letters before it."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS).astype(float)
        pairs = counts.sum(axis=0) + 0.1
        backed = pairs / pairs.sum(axis=1, keepdims=True)
        smooth = (counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5)
        self._log = np.log(smooth).tolist()

    def restore(self, text: str) -> str:
        """The likeliest letters behind a disguised stretch of text."""
        paths: dict[tuple[int, int], tuple[float, str]] = {(_START, _START): (0.0, "")}
        previous = ""
        for sign in text.lower():
            options = [(letter, -1.0) for letter in LOOKALIKES.get(sign, "")]
            if sign.isalpha():
                options.append((sign, 0.0))
            if sign == previous:
                options.append(("", -0.5))
            if not sign.isalpha():
                options.append(("", -0.2 if not options else -6.0))
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (first, second), (score, letters) in paths.items():
                for letter, cost in options:
                    if letter:
                        code = ord(letter) - 97 if "a" <= letter <= "z" else _START
                        state, total = (second, code), score + cost + self._log[first][second][code]
                    else:
                        state, total = (first, second), score + cost
                    if state not in following or total > following[state][0]:
                        following[state] = total, letters + letter
            paths, previous = following, sign
        return max((score + self._log[a][b][_START], letters) for (a, b), (score, letters) in paths.items())[1]


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Function for mapInArrow: texts to counts of three letters in a row, word ends included."""
    code = np.full(256, _START, dtype=np.int32)
    code[97:123] = np.arange(26)
    total = np.zeros(_LETTERS**3, dtype=np.int64)
    for batch in batches:
        texts = as_array(batch.column(0))
        for first, last in blocks(texts, _TEXT_BYTES):
            letters = code[split_words(texts, first, last, NO_LETTER).data]
            if len(letters) > 2:
                total += np.bincount((letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])


def fit_characters(documents: DataFrame) -> CharacterModel:
    """Character model of all texts.  Only 27**3 counts reach the driver."""
    counted = documents.select("text").mapInArrow(_count_letters, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = np.zeros(_LETTERS**3)
    for row in counted.collect():
        counts[row["code"]] = row["n"]
    return CharacterModel(counts)


def stem_hashes(words: Words) -> np.ndarray:
    """Hashes of each word and of its first four, five and six bytes; 0 where a word is shorter."""
    start, end = words.start, words.end
    columns = [mix(words.hashes(start, end))]
    for k in (4, 5, 6):
        columns.append(np.where(end - start >= k, mix(words.hashes(start, np.minimum(start + k, end)) + np.uint64(k)), np.uint64(0)))
    return np.stack(columns, axis=1).view(np.int64)


@dataclass
class ToxicityModel:
    """Restores texts and scores them with weighted stems."""

    characters: CharacterModel
    stems: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # sorted
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = UNTOLD

    def restored(self, texts: pa.Array, first: int, last: int, words: Words, known: dict[str, str]) -> pa.Array:
        """Restored words of each text, one after another.  Only texts with a sign of disguise are searched."""
        data = words.data
        hint = _MAYBE[data]
        hint[2:] |= (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & ~NO_LETTER[data[2:]]
        lone = np.flatnonzero(words.end - words.start == 1)
        hint[words.start[lone[2:][np.diff(lone, 2) == 0]]] |= True if len(lone) > 2 else False
        sums = np.concatenate([[0], np.cumsum(hint)])
        starts = np.concatenate([[0], np.cumsum(np.diff(text_offsets(texts)[first : last + 1]))])
        out = [""] * (last - first)
        for text in np.flatnonzero(np.diff(sums[starts])):
            found = []
            for match in _DISGUISED.finditer(texts[first + int(text)].as_py()):
                stretch = match[0]
                if stretch not in known:
                    known[stretch] = self.characters.restore(stretch)
                found.append(known[stretch])
            out[text] = " ".join(found)
        return pa.array(out, pa.string())

    def found(self, texts: pa.Array, first: int, last: int, known: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and stem hash, each once, of the restored texts."""
        words = split_words(texts, first, last, NO_LETTER)
        restored = _lowered(self.restored(texts, first, last, words, known))
        pairs = []
        for part in (words, split_words(restored, 0, len(restored), NO_LETTER)):
            stems = stem_hashes(part)
            text = np.repeat(np.arange(last - first), np.diff(part.first))
            for column in stems.T:
                keep = column != 0
                if len(self.stems):
                    place = np.minimum(np.searchsorted(self.stems, column), len(self.stems) - 1)
                    keep &= self.stems[place] == column
                pairs.append((text[keep], column[keep]))
        text, stem = (np.concatenate(x) for x in zip(*pairs, strict=True))
        order = np.lexsort((stem, text))
        text, stem = text[order], stem[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (stem[1:] != stem[:-1])
        return text[new], stem[new]

    def scores(self, texts: pa.Array, first: int, last: int, known: dict[str, str]) -> np.ndarray:
        total = np.full(last - first, self.bias)
        if len(self.stems):
            text, stem = self.found(texts, first, last, known)
            total += np.bincount(text, self.weights[np.searchsorted(self.stems, stem)], last - first)
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _each_block(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, pa.Array, int, int, dict[str, str]]]:
    known: dict[str, str] = {}
    for batch in batches:
        texts = _lowered(batch.column(column))
        for first, last in blocks(texts, _TEXT_BYTES):
            if len(known) > 200_000:
                known.clear()
            yield batch, texts, first, last, known


def _count_stems(model: ToxicityModel):
    """Function for mapInArrow: (text, toxic) to the toxic and other documents that have each stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, first, last, known in _each_block(batches, 0):
            text, stem = model.found(texts, first, last, known)
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[first:last][text]
            values, where = np.unique(stem, return_inverse=True)
            with_stem, bad = np.bincount(where, minlength=len(values)), np.bincount(where, toxic, len(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(bad.astype(np.int64)), pa.array((with_stem - bad).astype(np.int64))], ["stem", "toxic", "other"]
            )

    return count


def _match_stems(model: ToxicityModel):
    """Function for mapInArrow: (text, toxic) to the label and the places of the model's stems in each text."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, first, last, known in _each_block(batches, 0):
            text, stem = model.found(texts, first, last, known)
            cuts = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
            places = pa.array(np.searchsorted(model.stems, stem).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1)[first:last], pa.ListArray.from_arrays(pa.array(cuts), places)], ["toxic", "stems"]
            )

    return match


def _choose(labels: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """At most ``limit`` labels, and how many times more other labels than toxic ones each chosen one stands for."""
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    share = max(TOXIC_PART, toxic / max(toxic + other, 1))
    of_toxic = min(toxic, math.ceil(limit * share))
    of_other = min(other, limit - of_toxic)
    ordered = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [labels.where(F.col("toxic") == kind).orderBy(*ordered).limit(n) for kind, n in ((1, of_toxic), (0, of_other))]
    return chosen[0].unionByName(chosen[1]), (other / max(of_other, 1)) / (toxic / of_toxic) if toxic and other else 1.0


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on at most ``limit`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Toxic and other labels are sampled apart, so rare toxic documents are learned from in a
    table of any size; the others then count as many times as they were thinned out more.
    Stems that occur mostly in toxic documents are picked by their counts, then weighted
    by logistic regression.  Where no stem tells toxic documents from others, every text
    scores the share of toxic labels, and 0.1 at most.
    """
    model = ToxicityModel(fit_characters(documents))
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen, stands_for = _choose(usable, limit)
    texts = documents.select(documents["doc_id"].alias("id"), documents["text"].alias("text")).where("text is not null")
    labelled = written(texts.join(F.broadcast(chosen), F.col("id") == F.col("doc_id")).select("text", "toxic").distinct(), "labelled")
    spread = labelled.repartition(int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = spread.mapInArrow(_count_stems(model), "stem long, toxic long, other long")
    other = F.col("other") * stands_for
    telling = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(
        (F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > other)
    )
    stems = [r["stem"] for r in telling.orderBy(F.desc(F.col("toxic") - other), "stem").limit(STEMS).collect()]
    model.stems = np.sort(np.array(stems, dtype=np.int64))
    if stems:
        rows = spread.mapInArrow(_match_stems(model), "toxic int, stems array<int>").toArrow()
        places = rows["stems"].combine_chunks()
        places = places if isinstance(places, pa.Array) else pa.concat_arrays(places.chunks)
        document = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        toxic = rows["toxic"].to_numpy()
        model.weights, model.bias = _regress(document, places.flatten().to_numpy(), toxic, len(stems), np.where(toxic == 1, 1.0, stands_for))
    else:
        totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
        model.bias = min(UNTOLD, math.log((totals.get(1, 0) + 0.1) / (totals.get(0, 0) * stands_for + 0.9)))
    return model


def _regress(document: np.ndarray, stem: np.ndarray, toxic: np.ndarray, stems: int, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression on which stems a document has.

    ``counts`` says how many times each document counts.
    """
    weights, bias = np.zeros(stems), math.log((counts[toxic == 1].sum() + 1) / (counts[toxic == 0].sum() + 1))
    squares, bias_square = np.full(stems, 1e-8), 1e-8
    for _ in range(400):
        total = bias + np.bincount(document, weights[stem], len(toxic))
        error = counts * (1 / (1 + np.exp(-np.clip(total, -40, 40))) - toxic)
        slope = np.bincount(stem, error[document], stems) + 0.05 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias -= 0.5 * error.sum() / math.sqrt(bias_square)
    return weights, bias


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, first, last, known in _each_block(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:last], pa.array(model.scores(texts, first, last, known))], ["doc_id", "score"]
            )

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text; null texts score as empty ones."""
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].alias("text"))
    return texts.mapInArrow(_score(model), "doc_id long, score double")


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The input's columns as a struct ``row`` beside ``score``."""
    return with_results(documents, _score(model), "score double")


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four of five folds."""
    model = fit_toxicity(documents, labels.where(~held_out(labels, 5, 0)))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out(scored, 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
