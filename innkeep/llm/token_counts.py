"""Exact token counts of every prefix, by dynamic programming over a piece vocabulary.

Two pieces can stand side by side in an encoding exactly if encoding their joined text gives the
same two pieces back, and a sequence is the encoding of its text exactly if all its neighbours can
stand side by side. So every prefix has one last piece that fits the prefix before it, and its
count is one more than that prefix's count. One pass over a text thereby answers how many tokens
any prefix has, or where to cut for a budget, without encoding anything again.

No piece holds a space after another character, so the table is built once per word and shared.
The vocabulary is a SentencePiece BPE model with byte fallback and an unchanged text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from innkeep.llm.batches import BoundedCache, id_and_text, map_texts

SPACE = "▁"
MARKS = ".,;:!?*#$%&)\"'"
UNITS = regex.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PrefixCounter:
    """Token counts of all prefixes of a text under one model file."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.score = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        longest: dict[str, int] = {}
        for piece in self.score:
            longest[piece[-1]] = max(longest.get(piece[-1], 0), len(piece))
        self.longest = longest
        #: Neighbouring characters inside pieces; between any others nothing ever merges.
        self.joined = {piece[i:i + 2] for piece in self.score for i in range(len(piece) - 1)}
        self.fits: dict[tuple[str, str], bool] = {}
        self.of_start = BoundedCache(self._table, 100_000)
        self.of_word = BoundedCache(self._word)
        self.of_unit = BoundedCache(lambda u: self.unit(u)[-1])

    def _encode(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored piece first and the leftmost among equals."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _side_by_side(self, left: str, right: str) -> bool:
        key = left, right
        if (known := self.fits.get(key)) is None:
            if len(self.fits) >= 1_000_000:
                self.fits.clear()
            known = self.fits[key] = self._encode(left + right) == [x for x in key if x]
        return known

    def unit(self, text: str) -> list[int]:
        """Counts of the prefixes of a text across which pieces may merge; the empty one first."""
        return self._table(text)[0]

    def _table(self, text: str) -> tuple[list[int], list[str]]:
        """For each prefix its count and its last piece; tables of short beginnings are shared."""
        counts, last = [0], [""]
        if len(text) > 4:
            known = self.of_start[text[:4 if len(text) <= 7 else 7 if len(text) <= 10 else 10]]
            counts, last = known[0].copy(), known[1].copy()
        pieces, fits, longest = self.score, self.fits, self.longest
        for end in range(len(counts), len(text) + 1):
            width = min(longest.get(text[end - 1], 0), end)
            while width:
                piece = text[end - width:end]
                if piece in pieces:
                    before = last[end - width]
                    known = fits.get((before, piece))
                    if known or known is None and self._side_by_side(before, piece):
                        counts.append(counts[end - width] + 1)
                        last.append(piece)
                        break
                width -= 1
            else:  # a character outside the vocabulary becomes a token for each of its bytes
                counts.append(counts[-1] + len(text[end - 1].encode("utf-8")))
                last.append(text[end - 1])
        return counts, last

    def _word(self, word: str) -> int:
        """Count of a word after a space, or of a line break with the word after it."""
        if word[:1] == "\n":
            return 1 + self.unit(word[1:])[-1]
        stem = word.rstrip(MARKS)
        if stem and stem != word and word[len(stem) - 1:len(stem) + 1] not in self.joined:
            return self.of_word[stem] + self.of_unit[word[len(stem):]]
        return self.unit(SPACE + word)[-1]

    def _units(self, text: str) -> list[str]:
        """Stretches of the marked text across whose borders nothing merges."""
        return UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        if text[:1] == " " or "  " in text or " \n" in text or SPACE in text:
            return sum(map(self.of_unit.__getitem__, self._units(text)))
        words = text.replace("\n", " \n").split(" ") if text else ()
        return sum(map(self.of_word.__getitem__, words))

    def counts(self, text: str) -> np.ndarray:
        """Number of tokens of every prefix of a text, the empty one first."""
        out, total = [0], 0
        for unit in self._units(text):
            out += [total + n for n in self.unit(unit)[1:]]
            total = out[-1]
        return np.array(out[:1] + out[2:])  # the mark put before the text is not part of it

    def fit(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of at most so many tokens."""
        start = at = total = 0
        for unit in self._units(text):
            if total >= budget:
                break
            at, before, current = start, total, unit
            start += len(unit)
            total += self.of_unit[unit]
        if not start or budget < 1:
            return 0
        within = max(i for i, n in enumerate(self.unit(current)) if before + n <= budget)
        return max(0, at + within - 1)


@lru_cache(maxsize=2)
def load(path: str) -> PrefixCounter:
    """The counter of a model file, kept by each Python process."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, path: str, budget: int = 4096, keep_prefixes: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text: id, ``n_bytes``, ``n_tokens`` and ``fit_chars``.

    ``fit_chars`` is the length in characters of the longest prefix within the budget. With
    ``keep_prefixes`` the column ``prefix_tokens`` holds the count of every prefix, from the
    empty one to the whole text. A null or empty text counts 0; repeated rows each give a row,
    a null id stays null, and other columns of the input are left out.
    """
    def run(texts: list[str]) -> dict[str, pa.Array]:
        counter = load(path)
        totals = [counter.count(t) for t in texts]
        made = {"n_tokens": pa.array(totals, pa.int64()),
                "fit_chars": pa.array([len(t) if n <= budget else counter.fit(t, budget)
                                       for t, n in zip(texts, totals)], pa.int64())}
        if keep_prefixes:
            made["prefix_tokens"] = pa.array(list(map(counter.counts, texts)),
                                             pa.list_(pa.int64()))
        return made

    schema = "n_tokens bigint, fit_chars bigint" + ", prefix_tokens array<bigint>" * keep_prefixes
    frame = id_and_text(docs, id_col, text_col)
    sized = frame.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_texts(sized, run, schema).withColumnRenamed("id", id_col)


def token_budget(docs: DataFrame, path: str, budget: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the budget."""
    return count_tokens(docs, path, budget).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"),
        "fit_chars")
