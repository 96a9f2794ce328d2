"""Exact token counts of texts under a byte-level BPE tokenizer, without tokenising most of them.

The tokenizer splits a text into pieces, words with the space before them for the most part, and merges the bytes of each
piece on their own. Nearly every piece is a string of the vocabulary. ``whole_tokens`` proves once, by encoding them, which of
these strings come out as a single token. Such pieces are just counted; only the rest is merged, each different one once
as long as it is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shoplens.llm.storage import limit_batches

#: Characters of a text that are split at once, and the number and length of merged pieces that a worker remembers.
STRETCH, REMEMBERED, SHORT = 1_000_000, 500_000, 100


def whole_tokens(tokenizer_file: str) -> frozenset[str]:
    """The strings that the tokenizer encodes as one token when they stand alone."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(string for i, (string, e) in enumerate(zip(strings, encoded, strict=True)) if e.ids == [i])


def split_pattern(letter: str = r"\p{L}", digit: str = r"\p{N}") -> regex.Pattern:
    """How byte-level BPE splits a text into pieces."""
    pattern = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
    return regex.compile(pattern, regex.V1)


def newer_characters(tokenizer_file: str) -> tuple[str, str]:
    """Letters and digits that ``regex`` knows, but not the tokenizer, which splits them like other signs.

    They are found by having it split all letters and digits, each between two old ones.
    """
    split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
    characters, found = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])), []
    for kind, old in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        text = old.join(["", *regex.findall(kind, characters), ""])
        found.append("".join(text[a:b] for _, (a, b) in split(text) if b - a == 1 and text[a] != old))
    return found[0], found[1]


class PieceCounts(dict):
    """The number of tokens of each piece: 1 for whole tokens, merged when first asked for otherwise."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.encode, self.room = tokenizer.encode, len(whole) + REMEMBERED

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= SHORT and len(self) < self.room:
            self[piece] = n
        return n


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text, from and to, of about ``STRETCH`` characters. Each but the first begins with a lone space, where a
    piece begins as well."""
    start = 0
    while len(text) - start > STRETCH:
        border = BORDER.search(text, start + STRETCH)
        if border is None:
            break
        yield start, border.end()
        start = border.end()
    yield start, len(text)


BORDER = regex.compile(r"\S(?= \S)")


def add_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with a column ``n_tokens``: how many tokens the tokenizers library makes of each whole ``text``.

    ``tokenizer_file`` is a byte-level BPE file of that library which the driver and every executor can open. Strings of
    its special tokens count as one token, as they do for the library; none are added at the ends. A null text counts as
    an empty one, which has no tokens. A column named n_tokens is replaced.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    docs = docs.drop("n_tokens")
    shared = spark.sparkContext.broadcast((whole_tokens(tokenizer_file), *newer_characters(tokenizer_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, letters, digits = shared.value
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        specials = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        counts, newer = PieceCounts(tokenizer, whole), frozenset(letters + digits)
        quick, exact = split_pattern(), split_pattern(f"[\\p{{L}}--[{letters}]]", f"[\\p{{N}}--[{digits}]]") if newer else None
        for batch in batches:
            found = []
            for text in batch.column("text"):
                parts = specials.split(text.as_py() or "")
                n = len(parts) - 1
                for part in parts:
                    pieces = (quick if newer.isdisjoint(part) else exact).findall
                    for start, end in stretches(part):
                        n += sum(map(counts.__getitem__, pieces(part, start, end)))
                found.append(n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))
