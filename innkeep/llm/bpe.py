"""Byte-pair encoding and decoding as streaming transducers.

A merge can change tokens to its left only through a chain of competing merges of ever higher
priority, so text further right than the longest such chain cannot change a token any more. That
length, the *lookahead*, is computed from the merge list. A long word is therefore encoded window
by window, emitting each token once it is stable, in constant memory. Decoding turns ids into
bytes and bytes into characters with an incremental UTF-8 state machine.

The encoder reads vocabulary files whose words end in a suffix such as ``</w>``.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innkeep.llm.batches import BoundedCache, id_and_text, map_texts

#: Characters that str.split takes for white space, but the vocabulary's patterns do not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
SPACES = regex.compile(r"[^\s\x1c-\x1f]+(?:[\x1c-\x1f]+[^\s\x1c-\x1f]*)*|[\x1c-\x1f]+[^\s]*")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = [vocab[x] for x in letters]
        self.final = [vocab[x + self.suffix] for x in letters]
        #: (left, right) -> priority; the first merge in the list has priority 0.
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.path = path
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.of_word = BoundedCache(self._word)
        self.of_chunk = BoundedCache(self._chunk)

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merges, the one of highest priority first and the leftmost among equals."""
        known, never = self.ranks.get, len(self.merged)
        ranks = [known(p, never) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i:i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = known((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = known((ids[i], ids[i + 1]), never)
        return ids

    @cached_property
    def lookahead(self) -> int:
        """Number of symbols to the right of a token that can still change it."""
        parts = {self.merged[rank]: (a, b, rank) for (a, b), rank in self.ranks.items()}
        size: dict[int, int] = {}
        inside: dict[int, list[tuple[int, int]]] = {}

        def pieces(token: int, used_at: int) -> Iterator[tuple[int, int]]:
            """Each token that the given one is built from, with the priority that consumes it."""
            todo = [(token, used_at)]
            while todo:
                t, at = todo.pop()
                yield t, at
                if t in parts:
                    a, b, rank = parts[t]
                    todo += [(a, rank), (b, rank)]

        ranks: dict[int, list[int]] = {}
        reach: dict[int, list[int]] = {}

        def furthest(token: int, before: int) -> int:
            if token not in inside:
                inside[token] = list(pieces(token, len(self.merged)))
            most = 0
            for t, used_at in inside[token]:
                at = bisect_left(ranks.get(t, ()), min(before, used_at))
                if at:
                    most = max(most, reach[t][at - 1])
            return most

        for (a, b), rank in self.ranks.items():
            for t in (a, b):
                size.setdefault(t, 1)
            size[self.merged[rank]] = size[a] + size[b]
            far = size[b] + furthest(b, rank)
            ranks.setdefault(a, []).append(rank)
            reach.setdefault(a, []).append(max(far, *reach[a][-1:]) if reach.get(a) else far)
        return 1 + max((furthest(t, len(self.merged)) for t in list(size)), default=0)

    def stream(self, word: bytes | Iterable[bytes], window: int = 0) -> Iterator[np.ndarray]:
        """Ids of one word, given whole or in pieces, in blocks as they become stable.

        Words shorter than the window (by default the larger of 1,024 bytes and four times the
        lookahead) come as one block.
        """
        held: list[int] = []
        size, inner = window or 1024, self.inner
        for piece in [word] if isinstance(word, bytes) else word:
            for start in range(0, len(piece), size):
                held += piece[start:start + size]
                if len(held) <= size:
                    continue
                size = max(size, 4 * self.lookahead) if not window else size
                if len(held) <= max(size, self.lookahead + 1):
                    continue
                stable, n = len(held) - self.lookahead - 1, 0
                out = []
                for token in self._merge([inner[b] for b in held]):
                    if n + (width := self.width(token)) > stable:
                        break
                    out.append(token)
                    n += width
                del held[:n]
                if out:
                    yield np.array(out, "<i4")
        if held:
            ids = [inner[b] for b in held]
            ids[-1] = self.final[held[-1]]
            yield np.array(self._merge(ids), "<i4")

    def width(self, token: int) -> int:
        """Number of bytes that a token covers."""
        return len(self.tokens[token].removesuffix(self.suffix))

    def _word(self, word: str) -> bytes:
        raw = word.encode("utf-8")
        if len(raw) > 64:
            return b"".join(part.tobytes() for part in self.stream(raw))
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.final[raw[-1]]
        ids = self._merge(ids)
        return pack(f"<{len(ids)}i", *ids)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _new_characters(self, chunk: str) -> bytes:
        """Ids of a stretch with characters that Python's Unicode tables don't know.

        Whether they are letters, and their lower case, is for the tokenizer library to say.
        """
        plain = self.library.normalizer.normalize_str(chunk)
        found = self.library.pre_tokenizer.pre_tokenize_str(plain)
        return b"".join(self.of_word[plain[a:b]] for _, (a, b) in found)

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a stretch of text without white space, as little-endian 32-bit integers."""
        if not chunk.isprintable() and "Cn" in map(unicodedata.category, chunk):
            return self._new_characters(chunk)
        plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
        plain = plain.replace("Σ", "σ").lower()
        if plain.isalpha():
            return self.of_word[plain]
        if plain[-1] in ".,!" and plain[:-1].isalpha():
            return self.of_word[plain[:-1]] + self.of_word[plain[-1]]
        return b"".join(map(self.of_word.__getitem__, self.words.findall(plain)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; special tokens in it keep their ids."""
        if "<" in text and self.specials.search(text):
            out, at = [], 0
            for found in self.specials.finditer(text):
                out += [self._plain(text[at:found.start()]),
                        self.special[found[0]].to_bytes(4, "little")]
                at = found.end()
            return b"".join([*out, self._plain(text[at:])])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        chunks = SPACES.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.of_chunk.__getitem__, chunks))

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's own strings of the ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text in pieces: bytes become characters as soon as they are complete."""
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        special = set(self.special.values())
        for i in ids:
            token = self.tokens[i]
            if i in special:
                yield machine.decode(b"", final=True) + token
                machine.reset()
                continue
            word = token.removesuffix(self.suffix)
            piece = machine.decode(bytes(byte[x] for x in word))
            yield piece + " " * (word != token)
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of a file, kept by each Python process."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: id, ``ids`` (array<int>), ``decoded``.

    A null or empty text has no ids and decodes to an empty string. Repeated rows each give a
    row, a null id stays null, and other columns of the input are left out.
    """
    def run(texts: list[str]) -> dict[str, pa.Array]:
        bpe = load(path)
        encoded = [bpe.encode(t) for t in texts]
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        values = np.frombuffer(b"".join(encoded), "<i4")
        return {"ids": pa.ListArray.from_arrays(ends, values),
                "decoded": pa.array([bpe.decode(values[a:b].tolist())
                                     for a, b in zip(ends, ends[1:])], pa.string())}

    made = map_texts(id_and_text(docs, id_col, text_col), run, "ids array<int>, decoded string")
    return made.withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    return encode_documents(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
