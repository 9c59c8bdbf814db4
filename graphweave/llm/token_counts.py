"""Token counts of a byte-level BPE vocabulary, equal to the tokenizers library's.

Most pre-tokens of ordinary text are vocabulary strings. Before the job starts, every vocabulary
string is merged alone once; those that end as one token are proven to count as one wherever they
stand as a pre-token. Tasks look these up and run merges only for the rest.
"""

from __future__ import annotations

import json
import re

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

#: The split that byte-level BPE files of this kind prescribe.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Merged counts a task remembers at once, and the longest pre-token worth remembering.
REMEMBERED = 1 << 17
REMEMBERED_CHARS = 40


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it shows, else the next from U+0100 on."""
    shows = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shows else next(hidden)) for b in range(256)]


class Merger:
    """Runs a vocabulary's merges over one pre-token at a time."""

    def __init__(self, spec: str):
        self.model = Tokenizer.from_str(spec).model
        self.characters = dict(enumerate(byte_characters()))

    def __call__(self, piece: bytes) -> int:
        return len(self.model.tokenize(piece.decode("latin-1").translate(self.characters)))


class Counts(dict):
    """Tokens of a pre-token: looked up if proven single or met before, merged otherwise."""

    def __init__(self, singles: list[str], merge: Merger):
        super().__init__(dict.fromkeys(singles, 1))
        self.singles, self.merge = singles, merge

    def __missing__(self, piece: str) -> int:
        n = self.merge(piece.encode("utf-8"))
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= len(self.singles) + REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.singles, 1))
            self[piece] = n
        return n


def single_tokens(spec: str) -> list[str]:
    """The vocabulary's strings that its own merges turn into one token when they stand alone."""
    merge, byte_of = Merger(spec), {c: b for b, c in enumerate(byte_characters())}
    singles = []
    for token in json.loads(spec)["model"]["vocab"]:
        if all(c in byte_of for c in token):
            piece = bytes(byte_of[c] for c in token)
            try:
                if merge(piece) == 1:
                    singles.append(piece.decode("utf-8"))
            except UnicodeDecodeError:
                continue  # part of a character: never a whole pre-token
    return singles


def count_tokens(text: str, counts: Counts, special: re.Pattern | None) -> int:
    """Tokens of one text; each special string in it is one token and splits what surrounds it."""
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(counts.__getitem__, PRE_TOKENS.findall(p))) for p in parts)


def token_counter(spark, vocabulary: str):
    """A function from a text column to its token count; null counts as empty, so 0.

    ``vocabulary`` is the path of the tokenizer's JSON file on the machine that plans the job.
    Its size bounds what is broadcast.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    specials = sorted((t["content"] for t in json.loads(spec)["added_tokens"]), key=len, reverse=True)
    pattern = re.compile("|".join(map(re.escape, specials))) if specials else None
    shared = spark.sparkContext.broadcast((spec, single_tokens(spec)))
    counts: list[Counts] = []

    @F.pandas_udf(LongType())
    def n_tokens(texts: pd.Series) -> pd.Series:
        if not counts:  # once for each Python worker's copy of this function
            counts.append(Counts(shared.value[1], Merger(shared.value[0])))
        return texts.map(lambda t: count_tokens(t, counts[0], pattern) if t else 0)

    return n_tokens


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``; null texts have 0 of both."""
    n_tokens = token_counter(docs.sparkSession, vocabulary)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
