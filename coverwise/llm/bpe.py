"""Byte-pair encoding by backtracking over longest matches, and decoding by offsets.

An Aho-Corasick automaton finds all tokens inside a word in one pass.  Encoding
takes the longest token at each place, provided that merging would really leave
it beside the token before it, and steps back to a shorter one where it would not.  Whether two
tokens can stand side by side depends on those two alone, so the answers form a table.  A position from
which no token fits is never tried again, which keeps the time linear in the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from coverwise.llm.repeats import batches_of, in_turn

MARKS = regex.compile(r"\p{M}\p{M}").search
WORD_END = "</w>"
_END = "\n"  # stands for the end of a word inside symbol strings; no byte is written so
CACHED_WORDS = 250_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordCoder(dict):
    """Encodes words with a merge list; as a dict, it maps a word to its ids and keeps recent answers."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        self.symbols = dict(enumerate(byte_symbols()))
        self.rank, self.halves, self.pair = {}, {}, {}
        for rank, (a, b) in enumerate(merges):
            token = vocabulary[a + b]
            self.pair[vocabulary[a], vocabulary[b]] = rank
            if token not in self.rank:
                self.rank[token], self.halves[token] = rank, (vocabulary[a], vocabulary[b])
        self.beside: dict[tuple[int, int], bool] = {}
        self.length = {}
        self.automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if self.forms(token):
                text = text.removesuffix(WORD_END) + _END * text.endswith(WORD_END)
                self.length[token] = len(text)
                self.automaton.add_word(text, token)
        self.automaton.make_automaton()

    def forms(self, token: int) -> bool:
        """Whether merging the text of ``token`` ends in that token; a few are cut off by earlier merges."""
        halves = self.halves.get(token)
        return halves is None or (self.forms(halves[0]) and self.forms(halves[1]) and self.apart(*halves, self.rank[token]))

    def apart(self, a: int, b: int, joined: int | None = None) -> bool:
        """Whether merging the text of ``a`` and ``b`` never joins symbols across their border.

        Undoes the merges of both from the last to the first and looks whether the
        two symbols at the border would have been joined before either grew.  With ``joined``,
        the rank at which the two themselves are joined, only merges before that count.
        """
        a_grows = b_grows = len(self.pair) if joined is None else joined
        itself = joined is not None
        while True:
            joins = self.pair.get((a, b))
            if joins is not None and not itself and joins < a_grows and joins <= b_grows:
                return False
            itself = False
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a > rank_b:
                a_grows, a = rank_a, self.halves[a][1]
            elif rank_b >= 0:
                b_grows, b = rank_b, self.halves[b][0]
            else:
                return True

    def fits(self, a: int, b: int) -> bool:
        found = self.beside.get((a, b))
        if found is None:
            found = self.beside[a, b] = self.apart(a, b)
        return found

    def encode(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1").translate(self.symbols) + _END
        n = len(text)
        tokens: list[list[int]] = [[] for _ in range(n + 1)]
        for end, token in self.automaton.iter(text):
            tokens[end + 1 - self.length[token]].append(token)
        path: list[tuple[int, int, list[int]]] = []
        dead = bytearray(n + 1)
        at, rest = 0, tokens[0]
        while at < n:
            while rest:
                token = rest.pop()
                end = at + self.length[token]
                if not dead[end] and (not path or self.fits(path[-1][0], token)):
                    path.append((token, at, rest))
                    at, rest = end, tokens[end]
                    break
            else:
                dead[at] = 1
                _, at, rest = path.pop()
        return [token for token, _, _ in path]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(self.beside) >= 4 * CACHED_WORDS:
            self.beside.clear()
        found = np.array(self.encode(word), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = found
        return found


class TextCoder:
    """Encodes and decodes whole texts as a tokenizer file with lower case and word ends describes."""

    def __init__(self, description: str):
        described = json.loads(description)
        model = described["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordCoder(model["vocab"], merges)
        split = next(p["pattern"]["Regex"] for p in described["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else lambda text: [text]
        by_id = {i: text for text, i in (model["vocab"] | special).items()}
        spelled = [f"{by_id.get(i, '')} ".encode() for i in range(max(by_id) + 1)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit numbers."""
        if any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.at_special(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        # Lower case is taken letter by letter, so a capital sigma never becomes a final one.
        # Python may know more marks than the tokenizer, which decides on their order, so marks in a row are left to the tokenizer's own form.
        text = (NFC().normalize_str(text) if not text.isascii() and MARKS(text) else unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The tokens of each range of ``ids``, spelled out with blanks between them."""
        length = self.offsets[ids + 1] - self.offsets[ids]
        text = self.spelled[in_turn(self.offsets[ids], length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[bounds].tolist()
        return [text[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True)]


_coders: dict[str, TextCoder] = {}


def coder_of(description: str) -> TextCoder:
    """One coder per Python process, since building its tables takes longer than many texts."""
    key = hashlib.sha256(description.encode()).hexdigest()
    if key not in _coders:
        _coders[key] = TextCoder(description)
    return _coders[key]


def _encode(batches: Iterator[pa.RecordBatch], description: Broadcast, with_ids: bool, with_decoded: bool, rows: int = 256) -> Iterator[pa.RecordBatch]:
    coder = coder_of(description.value)
    for whole in batches:
        for first in range(0, whole.num_rows, rows):
            batch = whole.slice(first, rows)
            coded = [coder.encode(text or "") for text in batch.column("text").to_pylist()]
            ids = np.frombuffer(b"".join(coded), "<u4").astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in coded])])
            decoded = coder.decode(ids, bounds)
            more = {}
            if with_ids:
                more["ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            if with_decoded:
                more["decoded"] = pa.array(decoded, pa.binary()).cast(pa.string())
            yield from batches_of({
                **{name: batch.column(name) for name in batch.schema.names if name != "text"}, "n_tokens": np.diff(bounds),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in coded]),
                "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in decoded]), **more})


def encoded(docs: DataFrame, tokenizer: str, with_ids: bool = True, with_decoded: bool = True) -> DataFrame:
    """Token ids of each row of ``docs`` (columns ``doc_id, text``) and the text they decode to.

    ``tokenizer`` is the driver's path of a tokenizer file.  Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if
    asked for, ``ids`` and ``decoded``.  Null, empty and blank texts have no tokens.  Every row, also a repeated
    one or one without a doc_id, gives one result.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids + ", decoded string" * with_decoded
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_encode, description=description, with_ids=with_ids, with_decoded=with_decoded), columns)


def documents_encoded(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the tokenizer defaults to the word-end one in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer, with_ids=False, with_decoded=False)
