"""Language identification of whole texts, code-switched ones included.

A linear-chain conditional random field labels every word.  A word's features are its
first and last letters, an n-gram from its middle and the word itself; transitions
between languages are learned from texts that are spliced together.  Forward-backward
gives each word a probability for each language, and a text's language is the one with
the largest share of its words.  In scripts without spaces every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import with_results
from aisle.llm.words import NO_LETTER, Words, as_array, blocks, mix, split_words, text_offsets

#: The field is fitted on about this many documents at most, shared out evenly among the languages.
TRAINING_DOCUMENTS = 6000
UNKNOWN = "und"
_TABLE_BITS = 17
_TEXT_BYTES = 1 << 20
_SEQUENCE = 48  # words in a training sequence, at most
_FEATURES = 8  # of each word
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"


def word_features(words: Words) -> np.ndarray:
    """Rows of the weight table for every word: one column for each kind of feature."""
    start, end = words.start, words.end
    middle = np.maximum(start, (start + end - 3) // 2)
    spans = [(start, np.minimum(start + k, end)) for k in (2, 3, 4)]
    spans += [(np.maximum(end - k, start), end) for k in (2, 3, 4)]
    spans += [(middle, np.minimum(middle + 3, end)), (start, end)]
    columns = [mix(words.hashes(a, b) + np.uint64(k + 1)) >> np.uint64(64 - _TABLE_BITS) for k, (a, b) in enumerate(spans)]
    return np.stack([c.astype(np.int32) for c in columns], axis=1)


def _lowered(column: pa.Array) -> pa.Array:
    return as_array(pc.utf8_lower(as_array(column)))


def _spaced(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with the characters of scripts without spaces set apart."""
    return as_array(pc.replace_substring_regex(_lowered(texts), _UNSPACED, r" \1 "))


@dataclass
class LanguageField:
    """A fitted field: languages, weights of features, and scores of transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(features), self.weights.shape[1]), dtype=np.float32)
        for column in features.T:
            scores += self.weights[column]
        scores -= scores.max(axis=1, keepdims=True)
        return np.exp(scores)

    def shares(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean probability of each language over the words of each text.

        All texts advance together, the longest first, so a step is one array
        operation over the texts that still have a word there.
        """
        emitted, moves = self.emissions(features), np.exp(self.transitions).astype(np.float32)
        n, size = np.diff(first), self.weights.shape[1]
        order = np.argsort(-n, kind="stable")
        begin, n = first[:-1][order], n[order]
        forward = np.empty_like(emitted)
        active = np.searchsorted(-n, -np.arange(int(n.max(initial=0))), side="left")  # texts with a word at each step
        state = np.full((len(n), size), 1 / size, dtype=np.float32)
        for step, count in enumerate(active.tolist()):
            place = begin[:count] + step
            state = (state[:count] @ moves if step else state[:count]) * emitted[place]
            state /= state.sum(axis=1, keepdims=True)
            forward[place] = state
        totals = np.zeros((len(n), size), dtype=np.float64)
        after = np.ones((len(n), size), dtype=np.float32)
        for step in range(len(active) - 1, -1, -1):
            count = int(active[step])
            place = begin[:count] + step
            marginal = forward[place] * after[:count]
            totals[:count] += marginal / marginal.sum(axis=1, keepdims=True)
            before = (after[:count] * emitted[place]) @ moves.T
            after[:count] = before / before.sum(axis=1, keepdims=True)
        out = np.zeros_like(totals)
        out[order] = totals / np.maximum(n, 1)[:, None]
        return out


def _sequences(texts: pa.Array, labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows, labels and lengths of training sequences; a quarter of them switch language on the way.

    Shorter texts are padded at the end.
    """
    features, marks = [], []
    for first, last in blocks(texts, _TEXT_BYTES):
        words = split_words(_spaced(texts[first:last]), 0, last - first, NO_LETTER)
        rows, n = word_features(words), np.diff(words.first)
        for text in np.flatnonzero(n):
            for _ in range(2):
                begin = words.first[text] + int(rng.integers(0, max(n[text] - _SEQUENCE, 0) + 1))
                features.append(rows[begin : min(begin + _SEQUENCE, words.first[text + 1])].copy())
                marks.append(labels[first + text])
    stacked = np.zeros((len(features), _SEQUENCE, _FEATURES), dtype=np.int32)
    labelled, lengths = np.zeros((len(features), _SEQUENCE), dtype=np.int64), np.zeros(len(features), dtype=np.int64)
    order = rng.permutation(len(features))
    for row, own in enumerate(order.tolist()):
        parts = [(features[own], marks[own])]
        if row % 4 == 0 and row + 1 < len(order):
            after = int(order[row + 1])
            cut = min(int(rng.integers(8, _SEQUENCE - 8)), len(features[own]))
            parts = [(features[own][:cut], marks[own]), (features[after][cut - _SEQUENCE :], marks[after])]
        for words_of_part, mark in parts:
            begin, end = lengths[row], lengths[row] + len(words_of_part)
            stacked[row, begin:end], labelled[row, begin:end], lengths[row] = words_of_part, mark, end
    return stacked, labelled, lengths


def fit_field(texts: pa.Array, languages: list[str], passes: int = 3, batch: int = 128, rate: float = 0.15) -> LanguageField:
    """Fit a field by stochastic gradient on the likelihood of the labels, with adaptive steps."""
    names = sorted(set(languages))
    size, rng = max(len(names), 1), np.random.default_rng(7)
    known = {name: place for place, name in enumerate(names)}
    features, labels, lengths = _sequences(as_array(texts), np.array([known[x] for x in languages], dtype=np.int64), rng)
    field = LanguageField(names, np.zeros((1 << _TABLE_BITS, size), np.float32), np.zeros((size, size)))
    squares, move_squares = np.full(field.weights.shape, 1e-6, np.float32), np.full((size, size), 1e-6)
    for _ in range(passes):
        for part in np.array_split(rng.permutation(len(features)), max(1, len(features) // batch)):
            if not len(part):
                continue
            rows, wanted = features[part], np.eye(size)[labels[part]]
            slope, move_slope = _gradient(field, rows, wanted, lengths[part])
            flat = rows.reshape(-1, rows.shape[2])
            touched, where = np.unique(flat, return_inverse=True)
            change = np.zeros((len(touched), size))
            for column in where.reshape(flat.shape).T:
                for label in range(size):
                    change[:, label] += np.bincount(column, slope[:, label], len(touched))
            squares[touched] += change**2
            field.weights[touched] -= rate * change / np.sqrt(squares[touched])
            move_squares += move_slope**2
            field.transitions -= rate * move_slope / np.sqrt(move_squares)
    return field


def _gradient(field: LanguageField, rows: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the mean negative log-likelihood by emission scores and by transitions; padding has none."""
    texts, length, _ = rows.shape
    inside = np.arange(length) < lengths[:, None]
    emitted = field.emissions(rows.reshape(texts * length, -1)).reshape(texts, length, -1).astype(np.float64) + 1e-30
    moves = np.exp(field.transitions)
    forward, after = np.empty_like(emitted), np.ones_like(emitted)
    for step in range(length):
        state = emitted[:, step] * (forward[:, step - 1] @ moves if step else 1.0)
        forward[:, step] = state / state.sum(axis=1, keepdims=True)
    for step in range(length - 2, -1, -1):
        state = (after[:, step + 1] * emitted[:, step + 1]) @ moves.T
        after[:, step] = np.where(inside[:, step + 1, None], state / state.sum(axis=1, keepdims=True), 1.0)
    marginal = forward * after
    marginal /= marginal.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * moves * (emitted * after)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    true = wanted[:, :-1, :, None] * wanted[:, 1:, None, :]
    slope = ((marginal - wanted) * inside[:, :, None]).reshape(texts * length, -1) / texts
    return slope, ((pairs - true) * inside[:, 1:, None, None]).sum(axis=(0, 1)) / texts


def _sample(usable: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows at most.  What a rare language leaves of its even part goes to the others.

    A row is taken by its own hash, so nothing is sorted and no language is gathered in one task.
    """
    totals = sorted((r["count"], r["lang"]) for r in usable.groupBy("lang").count().collect())
    left, shares = limit, []
    for place, (count, lang) in enumerate(totals):
        part = min(count, max(1, left // (len(totals) - place)))
        left -= part
        shares.append((lang, part / count))
    known = usable.sparkSession.createDataFrame(shares, "known_lang string, part double")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / F.lit(2.0**63)
    return usable.join(F.broadcast(known), usable["lang"] == F.col("known_lang")).where((F.col("part") == 1) | (chance < F.col("part")))


def fit_languages(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageField:
    """Fit a field on about ``limit`` rows at most that have a ``text`` and a ``lang``, from all languages."""
    usable = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = _sample(usable, limit).select("text", "lang").toArrow()
    return fit_field(as_array(sample["text"]), sample["lang"].to_pylist())


def _identify(field: LanguageField):
    """Function for mapInArrow: (id, text) to (id, language, score, share of each language)."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts of one length advance together, so few blocks have to follow a long text word by word.
            whole = as_array(batch.column(1))
            order = np.argsort(np.diff(text_offsets(whole)), kind="stable")
            whole, found = whole.take(pa.array(order)), []
            for first, last in blocks(whole, _TEXT_BYTES):
                texts = _spaced(whole[first:last])
                words = split_words(texts, 0, len(texts), NO_LETTER)
                shares = field.shares(word_features(words), words.first)
                # Other characters than ASCII may be letters or not; only texts without an ASCII letter need a look.
                plain = np.concatenate([[0], np.cumsum(words.data[words.start] < 128)])[words.first]
                lettered = np.diff(plain) > 0
                for text in np.flatnonzero(~lettered):
                    lettered[text] = any(map(str.isalpha, texts[int(text)].as_py()))
                lettered &= len(field.languages) > 0
                best = shares.argmax(axis=1) if shares.size else np.zeros(len(shares), np.int64)
                names = [field.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
                score = np.where(lettered, shares[np.arange(len(best)), best] if shares.size else 0.0, 0.0)
                parts = [
                    [{"lang": name, "share": share} for name, share in zip(field.languages, row, strict=False)] if ok else []
                    for row, ok in zip(np.round(shares, 4).tolist(), lettered.tolist(), strict=True)
                ]
                kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
                found.append(pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(np.clip(score, 0.0, 1.0)), pa.array(parts, kind)], ["lang_pred", "score", "shares"]))
            if found:
                in_order = pa.Table.from_batches(found).combine_chunks().take(pa.array(np.argsort(order)))
                columns = [pa.concat_arrays(column.chunks) for column in in_order.columns]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *in_order.column_names])

    return identify


def identify_languages(documents: DataFrame, field: LanguageField) -> DataFrame:
    """Language of every whole text.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``lang_pred``, ``score`` (the language's share
    of the text's words, 0 to 1) and ``shares`` of all languages.  Null texts and texts
    without a letter have the language ``und``, score 0 and no shares.
    """
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].alias("text"))
    return texts.mapInArrow(
        _identify(field), "doc_id long, lang_pred string, score double, shares array<struct<lang: string, share: double>>"
    )


def with_languages(documents: DataFrame, field: LanguageField) -> DataFrame:
    """The input's columns as a struct ``row`` beside ``lang_pred`` and ``score``."""
    return with_results(documents, _identify(field), "lang_pred string, score double")


def held_out(documents: DataFrame, folds: int, fold: int):
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(documents["doc_id"].cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learned from three of four folds of them."""
    field = fit_languages(documents.where(~held_out(documents, 4, 2)))
    found = identify_languages(documents, field)
    return found.select("doc_id", held_out(found, 4, 2).alias("held_out"), "lang_pred", "score", "shares")
