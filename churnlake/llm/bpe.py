"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

An Aho-Corasick automaton finds every vocabulary token that ends at each place
of a word, longest first.  From the end of the word, the encoder takes the
longest one that may stand before the token after it, and steps back where none
fits.  Two tokens may stand side by side when no merge rule would have joined
pieces across their border while the two were being built; these answers fill a
pair-compatibility table.  A sequence whose neighbours are all compatible is
exactly what the merge rules produce, and there is only one.

Words seen for the first time go through these steps many at once, as arrays.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, release_unused, text_slices

VOCABULARY = "word_bpe_49k.json"
# Distinct white-space separated strings whose encoding a task remembers at once, and their characters.
REMEMBERED = 150_000
REMEMBERED_CHARACTERS = 10_000_000
# Bytes of text encoded at once, unless one text is longer.
SLICE = 500_000
# Pairs of tokens in a worker's pair-compatibility table before it starts anew.
REMEMBERED_PAIRS = 300_000
# Last characters of a word are moved to this private plane, where "last" is part of the symbol.
_LAST = 0xF0000
# Rank of a merge that no rule makes.
_NEVER = 1 << 60


def _byte_symbols() -> str:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(other)) for b in range(256))


class Encoder:
    """Encodes words with the vocabulary, merges and rules stored in a tokenizer's JSON text."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        rules = model["model"]
        self.suffix = rules["end_of_word_suffix"]
        self.ids = {self._symbols(t): i for t, i in rules["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["merges"]]
        self.ranks = {(self._symbols(a), self._symbols(b)): r for r, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        words = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_and_breaks = regex.compile(rf"{words}|\n")
        self.symbol_codes = np.array([ord(c) for c in _byte_symbols()], np.uint32)
        self.compatible: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        self.lengths = np.zeros(max(self.ids.values()) + 1, np.int64)
        # The pieces that stand at each token's left and right edge while it is built, each followed by the rank of the merge that ends it.
        self.left: dict[int, tuple[int, ...]] = {}
        self.right: dict[int, tuple[int, ...]] = {}
        for token, i in sorted(self.ids.items(), key=lambda t: len(t[0])):
            if len(token) == 1:
                self.left[i] = self.right[i] = (i, _NEVER)
            elif halves := self._last_merge(token):
                rank, (a, b) = self.ranks[halves], (self.ids[h] for h in halves)
                self.left[i] = (*self.left[a][:-1], rank, i, _NEVER)
                self.right[i] = (*self.right[b][:-1], rank, i, _NEVER)
            else:
                continue  # the merge rules never produce it
            self.lengths[i] = len(token)
        # The automaton looks through the branches of a node in the order they were added: frequent tokens, merged early, go first.
        for token, i in sorted(self.ids.items(), key=lambda t: (len(t[0]) == 1, t[1])):
            if self.lengths[i]:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        # From here on pieces go by their ids, which take less memory than their texts.
        self.pair_ranks = {self.ids[a] << 32 | self.ids[b]: r for (a, b), r in self.ranks.items() if a in self.ids and b in self.ids}
        del self.ranks, self.ids

    def _symbols(self, token: str) -> str:
        if not token.endswith(self.suffix) or token == self.suffix:
            return token
        token = token.removesuffix(self.suffix)
        return token[:-1] + chr(ord(token[-1]) + _LAST)

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The two pieces that the merge rules, applied lowest rank first, join last to make ``token``; none if they don't make it."""
        parts = list(token)
        while len(parts) > 2:
            rank, at = min((self.ranks.get(p, _NEVER), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if tuple(parts) in self.ranks else None

    def _fits(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow token ``a``: no merge across their border comes before those that build the two."""
        lefts, rights = iter(self.right[a]), iter(self.left[b])
        x, x_until, y, y_until = next(lefts), next(lefts), next(rights), next(rights)
        while True:
            rank = self.pair_ranks.get(x << 32 | y, _NEVER)
            # Of equal merges the leftmost comes first.
            if rank < x_until and rank <= y_until:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                x, x_until = next(lefts), next(lefts)
            else:
                y, y_until = next(rights), next(rights)

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs, which = np.unique(a << 32 | b, return_inverse=True)
        known = self.compatible
        if len(known) > REMEMBERED_PAIRS:
            known.clear()
        fits = []
        for pair in pairs.tolist():
            if (answer := known.get(pair)) is None:
                answer = known[pair] = self._fits(pair >> 32, pair & 0xFFFFFFFF)
            fits.append(answer)
        return np.array(fits, bool)[which]

    def _backtrack(self, symbols: str, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words written one after another, and the place of each one's last symbol."""
        matches = np.fromiter(chain.from_iterable(self.automaton.iter(symbols)), np.int64).reshape(-1, 2)
        token_at = matches[:, 1]
        stops = np.cumsum(np.bincount(matches[:, 0], minlength=len(symbols)))
        option = np.concatenate([[0], stops[:-1]])  # the next match to try at each place
        chosen = np.full(len(symbols), -1)
        came_from = np.full(len(symbols), -1)  # the place where the token after this one ends
        at = np.flatnonzero(ends_word)
        while len(at):
            spent = option[at] == stops[at]
            # Where no token fits, the token after this place was wrong: go back and try its next shorter one.
            back = came_from[at[spent]]
            chosen[back] = -1
            at = at[~spent]
            token = token_at[option[at]]
            option[at] += 1
            after = came_from[at]
            inner = np.flatnonzero(after >= 0)
            fits = np.ones(len(at), bool)
            fits[inner] = self._compatible(token[inner], chosen[after[inner]])
            chosen[at[fits]] = token[fits]
            before = at[fits] - self.lengths[token[fits]]
            unfinished = (before >= 0) & ~ends_word[before]
            came_from[before[unfinished]] = at[fits][unfinished]
            at = np.concatenate([back, at[~fits], before[unfinished]])
        places = np.flatnonzero(chosen >= 0)
        return chosen[places], places

    def _plain(self, chunks: list[str]) -> list[np.ndarray]:
        """Token ids of each of several texts without white space or special tokens."""
        # Lower-casing goes character by character, so a final sigma stays an ordinary one.
        lowered = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower()
        # Words hold no white space: here a space ends a word, and a line break a chunk.
        text = np.frombuffer(" ".join([*self.words_and_breaks.findall(lowered), ""]).encode(), np.uint8)
        kept = np.flatnonzero((text != 32) & (text != 10))
        if not len(kept):
            return [np.zeros(0, np.int32) for _ in chunks]
        ends_word = text[kept + 1] == 32
        symbols = (self.symbol_codes[text[kept]] + _LAST * ends_word.astype(np.uint32)).astype("<u4").tobytes().decode("utf-32-le")
        tokens, places = self._backtrack(symbols, ends_word)
        chunk = np.cumsum(text == 10)[kept[places]]
        return np.split(tokens.astype(np.int32), np.searchsorted(chunk, np.arange(1, len(chunks))))

    def encode_chunks(self, chunks: list[str]) -> list[np.ndarray]:
        """Token ids of each text, none of which holds white space, as the whole normalisation, splitting and merging gives them."""
        if not chunks:
            return []
        special = [i for i, c in enumerate(chunks) if self.split_special.search(c)] if self.split_special.search("\n".join(chunks)) else []
        found = self._plain(chunks)
        for i in special:
            parts = [p for p in self.split_special.split(chunks[i]) if p]
            found[i] = np.concatenate([[self.special[p]] if p in self.special else self._plain([p])[0] for p in parts]).astype(np.int32)
        return found


class Decoder:
    """Gives the text of token ids from one string of all vocabulary texts and the offset of each."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        names = {i: t for t, i in model["model"]["vocab"].items()} | {t["id"]: t["content"] for t in model["added_tokens"]}
        pieces = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.text = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary texts of ``ids`` joined by one space, gathered through the offset table."""
        if not len(ids):
            return ""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths + 1)
        out = np.full(ends[-1], 32, np.uint8)
        places = np.arange(lengths.sum())
        shift = np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[places - shift + np.repeat(ends - lengths - 1, lengths)] = self.text[places - shift + np.repeat(starts, lengths)]
        return out[:-1].tobytes().decode()


class _Memory:
    """Token ids of the white-space separated strings seen so far, one after another in a single array."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.edges = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.characters = 0

    def encode(self, texts: list[list[str]]) -> pa.ListArray:
        """Token ids of each text, given as its white-space separated strings."""
        if len(self.places) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.clear()
        new = list(set().union(*texts).difference(self.places))
        self.characters += sum(map(len, new))
        found = self.encoder.encode_chunks(new)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, *found])
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64)
        lengths = self.edges[at + 1] - self.edges[at]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.edges[at] - stops[:-1], lengths) + np.arange(stops[-1])]
        texts_end = np.concatenate([[0], np.cumsum([len(chunks) for chunks in texts], dtype=np.int64)])
        return pa.ListArray.from_arrays(stops[texts_end].astype(np.int32), ids)


@lru_cache(maxsize=1)
def _worker_memory(definition: str) -> _Memory:
    return _Memory(Encoder(definition))


@lru_cache(maxsize=1)
def _worker_decoder(definition: str) -> Decoder:
    return Decoder(definition)


# Control characters that Python's split() removes but the splitting rule keeps.
_KEPT_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")


def _chunks(text: str | None) -> list[str]:
    text = text or ""
    return [c for c in _SPACES.split(text) if c] if _KEPT_CONTROLS.search(text) else text.split()


def _encode_texts(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _worker_memory(definition.value)
        for batch in batches:
            for part in text_slices(batch, SLICE):
                ids = memory.encode([_chunks(t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "token_ids"])
        memory.clear()
        memory.encoder.compatible.clear()
        release_unused()

    return run


def _decode_ids(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _worker_decoder(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [decoder.decode(ids.values.to_numpy()) for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
        release_unused()

    return run


def load_definition(spark: SparkSession, path: str):
    """Broadcast a tokenizer's JSON text, read on the driver."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, definition, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``token_ids``.  Null and blank texts have no tokens; other columns are ignored."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_encode_texts(definition), f"id {texts.schema['id'].dataType.simpleString()}, token_ids array<int>")


def decode_tokens(encoded: DataFrame, definition) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to rows as ``encode_texts`` returns them."""
    return encoded.mapInArrow(_decode_ids(definition), f"id {encoded.schema['id'].dataType.simpleString()}, token_ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and return digests of both.

    ``path`` names the tokenizer's JSON file; by default the vocabulary of that
    name in the folder that TOKENIZER_DIR gives.
    """
    definition = load_definition(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokens = decode_tokens(encode_texts(read_table(spark, tables_dir, "documents"), definition), definition)
    return tokens.select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
