"""Language identification by unigram models of word pieces.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; its probability is the sum over all of them, which a forward pass
through its characters adds up without listing them. Since no piece reaches across a space, the
probability of a text is the product over its words, and each different word is worked out once.

The piece probabilities are fitted by expectation and maximisation: every way of cutting a known
word adds its share to the counts of its pieces.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from innkeep.llm.batches import id_and_text, slices
from innkeep.llm.components import prepare_checkpoints
from innkeep.llm.divergence import terms
from innkeep.llm.shingles import mixed

#: Documents of a language that its model is fitted on, roughly; a hash of their ids chooses them.
TRAINING_DOCUMENTS = 3000
#: Longest piece looked for, longest word used for fitting, and passes over the words.
PIECE, TRAINING_WORD, PASSES = 12, 30, 3
#: Count added to every piece of a language, so that a new piece does not rule it out.
EXTRA = 0.05
#: Typical probability of a character; products are kept in range by dividing by it.
TYPICAL = 1 / 16
#: Different words that a process remembers.
KNOWN_WORDS = 500_000
UNKNOWN = "und"


def substring_hashes(words: list[str], longest: int) -> Iterator[np.ndarray]:
    """Hashes of all substrings of words of one length: first of one character, then of two, ..."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    letters = mixed(letters.astype(np.uint64) + np.uint64(1))
    made = letters
    for size in range(1, min(longest, letters.shape[1]) + 1):
        yield made
        made = mixed(made[:, :-1] * np.uint64(3) + letters[:, size:])


class Vocabulary:
    """Pieces of a SentencePiece file, found by hash; 0 is no piece, 1 any other character."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i) for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        self.pieces = sorted((p for p in pieces if len(p) <= PIECE), key=len)
        self.lengths = np.array([1, 1, *map(len, self.pieces)])
        hashes = np.concatenate([
            [h[-1] for h in substring_hashes([p], PIECE)][-1] for p in self.pieces])
        self.number = np.argsort(hashes) + 2
        self.hashes = hashes[self.number - 2]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.number[at], 0)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The pieces of a file, kept by each Python process."""
    return Vocabulary(path)


def letters(word: bytes) -> str:
    """The letters of a word, in lower case."""
    return "".join(filter(str.isalpha, word.decode("utf-8", "replace").lower()))


def piece_numbers(words: list[str], pieces: Vocabulary) -> np.ndarray:
    """Numbers of the pieces at each place of words of one length, by start and piece length.

    The mark of a word's start is its first character.
    """
    n = len(words[0]) + 1
    found = np.zeros((len(words), n, PIECE), np.int32)
    for size, hashes in enumerate(substring_hashes(["▁" + w for w in words], PIECE)):
        found[:, :n - size, size] = pieces.find(hashes)
    found[..., 0] = np.maximum(found[..., 0], 1)
    return found


def forward(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed probabilities of all ways to cut each beginning of the words, and their scale.

    ``share`` has the pieces' probabilities by word, start, length and language.
    """
    n = share.shape[1]
    total = np.zeros((len(share), n + 1, share.shape[3]))
    total[:, 0] = 1
    scale = np.zeros((len(share), share.shape[3]))
    for end in range(1, n + 1):
        for start in range(max(0, end - PIECE), end):
            total[:, end] += total[:, start] * share[:, start, end - start - 1]
        if end % PIECE == 0 and n > 2 * TRAINING_WORD - PIECE:  # only there may products vanish
            most = total[:, end].copy()
            total[:, end - PIECE + 1:end + 1] /= most[:, None]
            scale += np.log(most)
    return total, scale


class PieceModel:
    """Piece probabilities by language, and how common each language is."""

    def __init__(self, langs: list[str], documents: np.ndarray, size: int) -> None:
        self.langs = langs
        self.prior = np.log(documents / documents.sum()) if langs else documents
        # At first each character of a piece costs the same.
        self.share = np.full((size, len(langs)), TYPICAL)
        self.key = ""

    def weights(self, pieces: Vocabulary) -> np.ndarray:
        """Probabilities divided by the typical one of a text of the piece's length."""
        made = self.share * (1 / TYPICAL)**pieces.lengths[:, None] if self.key else np.ones_like(self.share)
        made[0] = 0
        return made

    def update(self, counts: np.ndarray) -> None:
        counts = counts + EXTRA
        counts[0] = 0
        self.share = counts / counts.sum(0)
        self.key = hashlib.sha256(self.share.tobytes() + repr(self.langs).encode()).hexdigest()


class WordScores:
    """Log probability of every word seen, by language, with its number of letters."""

    def __init__(self, model: PieceModel, pieces: Vocabulary) -> None:
        self.pieces, self.weights = pieces, model.weights(pieces)
        self.place: dict[bytes, int] = {}
        self.table = np.zeros((0, len(model.langs) + 1))

    def add(self, words: Iterable[bytes]) -> None:
        by_length: dict[int, list[tuple[int, str]]] = defaultdict(list)
        first = len(self.place)
        for word in words:
            self.place[word] = len(self.place)
            plain = letters(word)
            by_length[len(plain)].append((len(self.place) - 1 - first, plain))
        made = np.zeros((len(self.place) - first, self.table.shape[1]))
        for n, group in by_length.items():
            block = max(1, 200_000 // (n * PIECE * made.shape[1] + 1))
            for start in range(0, len(group) if n else 0, block):
                rows, plain = zip(*group[start:start + block])
                total, scale = forward(self.weights[piece_numbers(list(plain), self.pieces)])
                made[list(rows), :-1] = np.log(total[:, -1]) + scale + (
                    n + 1) * np.log(TYPICAL)
                made[list(rows), -1] = n
        self.table = np.concatenate([self.table, made])

    def texts(self, texts: list[bytes]) -> np.ndarray:
        """Log probabilities of texts by language; the last column counts their letters."""
        found = list(map(terms, texts))
        ends = np.cumsum([0, *map(len, found)])
        new = set().union(*found).difference(self.place)
        if len(self.place) + len(new) > KNOWN_WORDS and self.place:
            self.place, self.table = {}, self.table[:0]
            new = set().union(*found)
        self.add(new)
        rows = np.fromiter((self.place[w] for ws in found for w in ws), np.int64, ends[-1])
        total = np.zeros((len(rows) + 1, self.table.shape[1]))
        np.cumsum(self.table[rows], 0, out=total[1:])
        return total[ends[1:]] - total[ends[:-1]]


#: The scores of the last model used, kept by each Python process.
_scores: dict[str, WordScores] = {}


def scores_of(model: PieceModel, path: str) -> WordScores:
    if model.key not in _scores:
        _scores.clear()
        _scores[model.key] = WordScores(model, vocabulary(path))
    return _scores[model.key]


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training, by a checksum of its id; null ids are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each language has each word: ``lang``, ``word``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            held: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(part.column("lang").to_pylist(),
                                  part.column("text").cast(pa.binary()).to_pylist()):
                held[lang].update(terms(text))
            for lang, times in held.items():
                plain = Counter()
                for word, n in times.items():
                    plain[letters(word)] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(plain), pa.string()), pa.array(list(plain), pa.string()),
                     pa.array(list(plain.values()), pa.int64())], ["lang", "word", "n"])

    counted = docs.mapInArrow(run, "lang string, word string, n bigint")
    return counted.where(F.length("word").between(1, TRAINING_WORD)).groupBy("lang", "word").agg(
        F.sum("n").alias("n"))


def expected_counts(words: DataFrame, model: PieceModel, path: str) -> np.ndarray:
    """How often each language uses each piece, over all ways to cut its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        weights, counts = model.weights(pieces), np.zeros_like(model.share)
        for batch in batches:
            lang = np.array([model.langs.index(x) for x in batch.column("lang").to_pylist()])
            word, times = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            groups = defaultdict(list)
            for i, w in enumerate(word):
                groups[lang[i], len(w)].append(i)
            for (own, n), rows in groups.items():
                numbers = piece_numbers([word[i] for i in rows], pieces)
                share = weights[numbers, own][..., None]
                before, _ = forward(share)
                # Backwards, a piece's start is the end of its mirror image.
                mirror = np.zeros_like(share)
                for size in range(1, min(PIECE, n + 1) + 1):
                    mirror[:, :n + 2 - size, size - 1] = share[:, :n + 2 - size, size - 1][:, ::-1]
                after = forward(mirror)[0][:, ::-1]
                for size in range(1, min(PIECE, n + 1) + 1):
                    part = (before[:, :n + 2 - size] * share[:, :n + 2 - size, size - 1]
                            * after[:, size:])[..., 0]
                    np.add.at(counts[:, own], numbers[:, :n + 2 - size, size - 1],
                              part * (times[rows] / before[:, -1, 0])[:, None])
        piece, lang = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(
            counts[piece, lang])], ["piece", "lang", "n"])

    made = words.mapInArrow(run, "piece bigint, lang bigint, n double")
    counts = np.zeros_like(model.share)
    for piece, lang, n in made.groupBy("piece", "lang").agg(F.sum("n")).collect():
        counts[piece, lang] = n
    return counts


def fit_languages(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> PieceModel:
    """Fit a model to about TRAINING_DOCUMENTS documents of each language, whole texts.

    Rows without an id, a text or a language and those held out take no part. The driver gets one
    row for each language and for each of its pieces in the vocabulary.
    """
    prepare_checkpoints(docs)
    usable = docs.where(~held_out(id_col) & F.col(id_col).isNotNull() & F.col(text_col).isNotNull()
                        & F.col(lang_col).isNotNull())
    usable = usable.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(id_col).alias("place"))
    sizes = dict(sorted(usable.groupBy("lang").count().collect()))
    model = PieceModel(list(sizes), np.array(list(sizes.values()), float), len(vocabulary(path).lengths))
    if sizes:
        # Hashes are spread evenly, so a language's share of them holds that share of its rows.
        part = {x: min(1.0, TRAINING_DOCUMENTS / n) for x, n in sizes.items()}
        last = docs.sparkSession.createDataFrame(list(part.items()), "lang string, part double")
        place = F.pmod("place", F.lit(2**31)) / 2**31
        chosen = usable.join(F.broadcast(last), "lang").where(place < F.col("part")).select("lang", "text")
        words = word_counts(chosen).checkpoint()
        for _ in range(PASSES):
            model.update(expected_counts(words, model, path))
    return model


def identify_languages(docs: DataFrame, model: PieceModel, path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Most probable language of every whole text: id, ``lang_pred`` and ``score``.

    ``score`` is the language's probability among those known. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no language is known. Repeated rows each give
    a row, a null id stays null, and other columns of the input are left out.
    """
    named = np.array([*model.langs, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scores_of(model, path)
        for part in slices(batches):
            found = scores.texts(part.column("text").cast(pa.binary()).to_pylist())
            chance, known = found[:, :-1] + model.prior, found[:, -1] > 0
            best = np.full(len(part), len(model.langs))
            score = np.zeros(len(part))
            if model.langs:
                best[known] = chance[known].argmax(1)
                score[known] = 1 / np.exp(chance - chance.max(1, keepdims=True)).sum(1)[known]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(named[best], pa.string()), pa.array(score)],
                ["id", "lang_pred", "score"])

    frame = id_and_text(docs, id_col, text_col)
    kind = frame.schema["id"].dataType.simpleString()
    made = frame.mapInArrow(run, f"id {kind}, lang_pred string, score double")
    return made.withColumnRenamed("id", id_col)


def language_report(docs: DataFrame, path: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    return identify_languages(docs, fit_languages(docs, path), path).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
