"""Language identification of words and texts by a linear-chain conditional random field.

Each word is scored per language from its prefixes and suffixes, its letter
n-grams and its entry in a lexicon of known words; learned transitions tie
neighbouring words together. The forward-backward algorithm turns both into the
probability of each language at each word, so passages that switch languages
are labelled word by word. A chain runs to the end of its line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.text_arrays import mixed, slices_by_bytes

UNKNOWN = "und"
TRAINING_DOCS = 100      # distinct labelled texts of each language that the weights are fitted on, at most
TRAINING_CHARS = 50_000  # longer documents are not used for fitting
ROUNDS, RATE, DECAY = 40, 0.3, 1e-4
SWITCH_WORDS = 40        # words of one language in a row when switches are taught
LEXICON_MIN = 3          # occurrences that bring a word into the lexicon
FEATURES = 1 << 16       # hashed affix and n-gram features
TEXT_BYTES = 1 << 20     # text handled at a time, since its words and letters take many times its memory


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@dataclass
class WordFeatures:
    """The words of some texts in order, with the numbers of their features."""

    row: np.ndarray      # text that each word stands in
    chain: np.ndarray    # first word of each chain
    start: np.ndarray    # characters of all texts joined, lower-cased
    end: np.ndarray
    hashes: np.ndarray   # names the whole word, for the lexicon
    affixes: np.ndarray  # six per word
    ngrams: np.ndarray   # two per letter
    first: np.ndarray    # first letter of each word among all letters

    def __len__(self) -> int:
        return len(self.row)


def word_features(texts: list[str | None]) -> WordFeatures:
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(text) + 1 for text in lowered)])
    line = np.cumsum(codes == 10)[start]
    c = np.where(letter, codes, 0).astype(np.uint64)
    padded = np.concatenate([np.zeros(2, np.uint64), c])
    before = padded[1:-1]
    bigram = c * np.uint64(0x9E3779B1) + before * np.uint64(0x85EBCA6B)
    trigram = bigram + np.where(before > 0, padded[:-2], 0) * np.uint64(0xC2B2AE35) + np.uint64(1 << 40)
    number = lambda value: (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32)
    affixes, head, tail = [], np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    for k in range(3):
        inside = start + k < end
        head = head * np.uint64(1 << 21) + np.where(inside, c[np.minimum(start + k, len(c) - 1)], 0)
        tail = tail * np.uint64(1 << 21) + np.where(inside, c[end - 1 - np.minimum(k, end - start - 1)], 0)
        affixes += [number(mixed(head + np.uint64(2 * k + 1))), number(mixed(tail + np.uint64(2 * k + 2)))]
    first = np.concatenate([[0], np.cumsum(end - start)[:-1]]).astype(np.int64) if len(start) else start
    place = np.arange(int((end - start).sum())) - np.repeat(first, end - start)
    spelled = mixed(c[letter] + (place.astype(np.uint64) << np.uint64(32)))
    hashes = np.add.reduceat(spelled, first) if len(start) else np.empty(0, np.uint64)
    return WordFeatures(
        np.searchsorted(offsets, start, "right") - 1, np.flatnonzero(np.diff(line, prepend=-1)), start, end,
        hashes, np.stack(affixes, axis=1), np.stack([number(bigram[letter]), number(trigram[letter])], axis=1), first)


def forward_backward(scores: np.ndarray, moves: np.ndarray, chain: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label at each word, and the expected label pairs if asked for.

    All chains advance together, the longest first, so that each step is one
    array operation over the chains that are still running.
    """
    n, k = scores.shape
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    lengths = np.diff(np.append(chain, n))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = chain[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
    step = np.exp(moves)
    ahead, behind, expected = np.empty((n, k)), np.ones((n, k)), np.zeros((k, k))
    for t, active in enumerate(running):
        at = begins[:active] + t
        now = local[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = begins[:running[t]] + t
        later = local[at] * behind[at]
        now = later @ step.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
        if pairs:
            total = (ahead[at - 1] * now).sum(axis=1, keepdims=True)
            expected += step * ((ahead[at - 1] / total).T @ later)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), expected


@dataclass
class LanguageModel:
    langs: list[str]
    lexicon: np.ndarray       # hashes of known words, ascending
    words: np.ndarray         # weights per lexicon entry; the last is for unknown words
    features: np.ndarray      # weights per affix or n-gram feature
    moves: np.ndarray         # weights of going from one language to the next

    def entries(self, words: WordFeatures) -> np.ndarray:
        at = np.searchsorted(self.lexicon, words.hashes)
        known = at < len(self.lexicon)
        known[known] = self.lexicon[at[known]] == words.hashes[known]
        return np.where(known, at, len(self.lexicon))

    def scores(self, words: WordFeatures, entries: np.ndarray) -> np.ndarray:
        of_letters = self.features[words.ngrams[:, 0]] + self.features[words.ngrams[:, 1]]
        total = np.add.reduceat(of_letters, words.first, axis=0) + self.words[entries]
        for affix in words.affixes.T:
            total += self.features[affix]
        return total.astype(np.float64)

    def probabilities(self, words: WordFeatures) -> np.ndarray:
        if not len(words):
            return np.empty((0, len(self.langs)))
        return forward_backward(self.scores(words, self.entries(words)), self.moves, words.chain)[0]


def fit(texts: list[str], langs: list[str]) -> LanguageModel:
    """Maximum likelihood by adaptive gradient steps.

    Labels are per document. To teach switches, runs of words are dealt into
    chains in random order, so that neighbouring runs come from different texts.
    """
    names, seed = sorted(set(langs)), np.random.default_rng(1)
    words = word_features(texts)
    seen, counts = np.unique(words.hashes, return_counts=True)
    lexicon, k = seen[counts >= LEXICON_MIN], len(names)
    model = LanguageModel(names, lexicon, np.zeros((len(lexicon) + 1, k), np.float32),
                          np.zeros((FEATURES, k), np.float32), np.zeros((k, k)))
    if k < 2 or not len(words):
        return model
    gold = np.searchsorted(names, langs)[words.row]
    runs = np.array_split(np.arange(len(words)), -(-len(words) // SWITCH_WORDS))
    order = np.concatenate([runs[i] for i in seed.permutation(len(runs))])
    chain = np.arange(0, len(words), 5 * SWITCH_WORDS)
    inner = np.setdiff1d(np.arange(1, len(words)), chain)
    observed = np.zeros((k, k))
    np.add.at(observed, (gold[order[inner - 1]], gold[order[inner]]), 1)
    entries, of_letter = model.entries(words), np.repeat(np.arange(len(words)), words.end - words.start)
    weights = [model.words, model.features, model.moves]
    squares = [np.full(w.shape, 1e-6) for w in weights]
    for _ in range(ROUNDS):
        found, pairs = forward_backward(model.scores(words, entries)[order], model.moves, chain, pairs=True)
        missing = np.zeros_like(found)
        missing[order] = -found
        missing[np.arange(len(gold)), gold] += 1
        columns = [(np.bincount(entries, m, len(model.words)),
                    sum(np.bincount(a, m, FEATURES) for a in words.affixes.T)
                    + sum(np.bincount(g, m[of_letter], FEATURES) for g in words.ngrams.T)) for m in missing.T]
        slopes = [np.stack(c, axis=1) for c in zip(*columns)] + [observed - pairs]
        for weight, slope, square in zip(weights, slopes, squares):
            slope = slope / len(words) - DECAY * weight
            square += slope * slope
            weight += RATE * slope / np.sqrt(square)
    return model


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    docs_per_lang: int = TRAINING_DOCS) -> LanguageModel:
    """Fits the model on at most ``docs_per_lang`` distinct texts of every language."""
    texts = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where(F.col("lang").isNotNull() & (F.length("text") <= TRAINING_CHARS))
             .withColumn("hash", F.xxhash64("text")))
    # Hashes are chosen first, so that the texts themselves need no shuffle.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = (texts.select("lang", "hash").distinct().withColumn("place", place)
              .where(F.col("place") <= docs_per_lang).drop("place"))
    rows = (texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash")
            .agg(F.min("text").alias("text")).orderBy("hash", "lang").collect())
    return fit([r.text for r in rows], [r.lang for r in rows])


def _labelled(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.langs, UNKNOWN])
    for whole in batches:
        for batch in slices_by_bytes(whole, 1, TEXT_BYTES):
            words, n = word_features(batch.column(1).to_pylist()), batch.num_rows
            found = model.probabilities(words) if len(names) > 1 else np.zeros((len(words), 1))
            row = words.row[:len(found)]
            sums = np.array([np.bincount(row, p, n) for p in found.T]).reshape(-1, n)
            counts = np.bincount(row, minlength=n)
            best = np.where(counts > 0, sums.argmax(axis=0) if len(sums) else 0, len(names) - 1)
            score = (sums.max(axis=0) if len(sums) else np.zeros(n)) / np.maximum(counts, 1)
            lang = found.argmax(axis=1) if len(found) else np.empty(0, int)
            new = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
            offsets = np.searchsorted(row[new], np.arange(n + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(names[lang[new]], pa.string()), pa.array(np.diff(np.append(new, len(lang))))],
                ["lang", "n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0)),
                 pa.ListArray.from_arrays(pa.array(offsets), runs)], ["doc_id", "lang_pred", "score", "runs"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score``, ``runs``.

    ``lang_pred`` is the language with the largest mean probability over all
    words, ``score`` that mean, and ``runs`` the stretches of neighbouring words
    with one most likely language: ``lang`` and ``n_words``. A null text and one
    without letters give ``und``, 0 and no runs. Under a model without languages
    other texts give ``und`` and 0 too, but their words are in runs of ``und``.
    Ties go to the first language by name. Other columns of ``docs`` are ignored,
    whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _labelled(shared.value, batches), "doc_id long, lang_pred string, score double, runs array<struct<lang:string,n_words:long>>")
