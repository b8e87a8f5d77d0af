"""Language identification from the pieces of words, without choosing how words are cut.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass over its
characters; a text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import unused_name
from ebbtide.llm.textblocks import blocks, span_hashes

DOCS_PER_LANGUAGE = 300
LONGEST_PIECE, LONGEST_WORD = 12, 40
ROUNDS = 3
UNKNOWN = 1e-7
REMEMBERED_WORDS = 100_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return (hashes ^ characters) * _FACTOR + (hashes >> np.uint64(29))


def vocabulary_pieces(model_path: str) -> list[str]:
    """The lower-case letter pieces of a sentence-piece model; a leading mark stands for the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if len(p) <= LONGEST_PIECE and p.removeprefix("▁").isalpha() and p == p.lower()})


@dataclass
class PieceLanguages:
    """Piece probabilities of each language, and the scores of words met so far."""

    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray
    known: dict[int, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    @classmethod
    def over(cls, pieces: list[str], languages: list[str]) -> PieceLanguages:
        """All pieces equally likely in every language."""
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            for c in piece:
                keys[i : i + 1] = _extend(keys[i : i + 1], np.uint64(ord(c)))
        return cls(languages, np.sort(keys), np.full((len(pieces) + 1, len(languages)), 1 / max(len(pieces), 1)))

    def _cuts(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, dict[tuple[int, int], np.ndarray]]]:
        """Words of one length at a time: their places, the length, and the piece (or -1) at each (start, end)."""
        marked = pd.Series(["▁" + w for w in words], dtype=object)
        for length, group in marked.groupby(marked.str.len()):
            characters = np.array(group.tolist(), f"U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)
            found = {}
            for start in range(length):
                hashes = np.zeros(len(group), np.uint64)
                for end in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                    hashes = _extend(hashes, characters[:, end - 1])
                    at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
                    found[start, end] = np.where(self.keys[at] == hashes, at, -1)
            yield group.index.to_numpy(), int(length), found

    def _forward(self, n: int, length: int, found: dict[tuple[int, int], np.ndarray]) -> tuple[np.ndarray, dict]:
        """Probability of every word prefix in each language; a character that is no piece has a tiny one."""
        prefix, chance = np.zeros((length + 1, n, len(self.languages))), {}
        prefix[0] = 1
        for (start, end), piece in sorted(found.items(), key=lambda x: x[0][::-1]):
            some = np.flatnonzero(piece >= 0) if end > start + 1 else np.arange(n)
            if len(some):
                p = np.where(piece[some, None] >= 0, self.weights[piece[some]], UNKNOWN)
                chance[start, end] = some, p
                prefix[end, some] += prefix[start, some] * p
        return prefix, chance

    @staticmethod
    def _short_runs(words: list[str]) -> list[list[str]]:
        """Each word in runs of at most LONGEST_WORD letters."""
        return [[w[i : i + LONGEST_WORD] for i in range(0, len(w) or 1, LONGEST_WORD)] for w in words]

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations.

        A run of more than LONGEST_WORD letters counts as several words.
        """
        runs = self._short_runs(words)
        logs = np.zeros((sum(map(len, runs)), len(self.languages)))
        for at, length, found in self._cuts([x for run in runs for x in run]):
            logs[at] = np.log(self._forward(len(at), length, found)[0][length])
        return np.add.reduceat(logs, np.cumsum([0, *map(len, runs)])[:-1], axis=0)

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """Fit the piece probabilities to word counts (a column a language) by expectation and maximisation."""
        runs = self._short_runs(words)
        counts = np.repeat(counts, list(map(len, runs)), axis=0)
        groups = list(self._cuts([x for run in runs for x in run]))
        for _ in range(ROUNDS):
            expected = np.full_like(self.weights, 0.01)
            for at, length, found in groups:
                prefix, chance = self._forward(len(at), length, found)
                suffix = np.zeros_like(prefix)
                suffix[length] = counts[at] / prefix[length]
                for (start, end), (some, p) in sorted(chance.items(), key=lambda x: -x[0][1]):
                    flow = suffix[end, some] * p
                    suffix[start, some] += flow
                    np.add.at(expected, found[start, end][some], prefix[start, some] * flow)
            expected[-1] = 0  # characters outside the vocabulary
            self.weights = expected / expected.sum(axis=0)

    def score_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and whether it has a letter."""
        letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | (data >= 0x80)
        edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
        start_edge, end_edge = edge == 1, edge == -1
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        joined = inner[letter[inner] & letter[inner - 1]]
        start_edge[joined] = end_edge[joined] = True
        starts, ends = np.flatnonzero(start_edge), np.flatnonzero(end_edge)
        codes, hashes = pd.factorize(span_hashes(data, starts, ends))
        if not len(self.scores):
            self.scores = np.zeros((0, len(self.languages) + 1))
        if len(self.known) > REMEMBERED_WORDS:
            kept = {h: self.known[h] for h in hashes.tolist() if h in self.known}  # common words are in every block
            self.known, self.scores = dict(zip(kept, range(len(kept)), strict=True)), self.scores[list(kept.values())]
        new = np.array([h not in self.known for h in hashes.tolist()], bool)
        if new.any():
            first = np.zeros(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            words = ["".join(c for c in w.lower() if c.isalpha()) if not w.isalpha() else w.lower() for w in raw]
            wordy = np.array([bool(w) for w in words])
            rows = np.column_stack([self.log_chances(words) * wordy[:, None], wordy])
            self.known.update(zip(hashes[new].tolist(), range(len(self.scores), len(self.scores) + len(rows)), strict=True))
            self.scores = np.concatenate([self.scores, rows])
        places = np.fromiter(map(self.known.__getitem__, hashes.tolist()), np.int64, len(hashes))[codes]
        sums = np.zeros((len(offsets) - 1, len(self.languages) + 1))
        bounds = np.searchsorted(starts, offsets)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            sums[filled] = np.add.reduceat(self.scores[places], bounds[filled], axis=0)
        return sums[:, :-1], sums[:, -1] > 0


def fit_languages(labelled: DataFrame, model_path: str) -> PieceLanguages:
    """Learn from rows with text and lang, about DOCS_PER_LANGUAGE documents of each language.

    Documents are drawn by a hash of their text. Without labelled text there are no languages.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return PieceLanguages.over([], [])
    share = F.try_element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, DOCS_PER_LANGUAGE / n)]), "lang")
    sample = labelled.filter(F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53) < share)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word != ''")
    counts = words.groupBy("word", "lang").count().toPandas().pivot(index="word", columns="lang", values="count").fillna(0.0)
    model = PieceLanguages.over(vocabulary_pieces(model_path), [str(x) for x in counts.columns])
    model.learn(counts.index.tolist(), counts.to_numpy())
    return model


def identify_languages(docs: DataFrame, model: PieceLanguages) -> DataFrame:
    """``docs`` with lang_pred and score, the language's share of the text's probability over all languages.

    A text that is null or has no letters, or any text if no language was learnt, is ``und`` with
    score 0. Columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: pa.Array) -> pa.Array:
        model, names, scores = shared.value, [], []
        for row, end, data, offsets in blocks(text):
            if not model.languages or not len(data):
                names, scores = [*names, *["und"] * (end - row)], [*scores, np.zeros(end - row)]
                continue
            logs, letters = model.score_texts(data, offsets)
            chances = np.exp(logs - logs.max(axis=1, keepdims=True))
            names += np.where(letters, np.array(model.languages, object)[chances.argmax(axis=1)], "und").tolist()
            scores.append(np.where(letters, 1 / chances.sum(axis=1), 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang_pred", "score"])

    # Spark copies a deterministic function into every filter on its result, and would then run it twice.
    once = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    found = unused_name(docs, "found")
    return docs.withColumn(found, once("text")).select("*", f"{found}.*").drop(found)


def fold(doc_id: str, folds: int = 4) -> Column:
    """A document's fold from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
