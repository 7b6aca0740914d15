"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import functools
import re

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import bpe

#: How byte-level vocabularies cut a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Below this character every Unicode version sorts letters, digits and blanks alike;
#: pieces with later characters are cut by the library's own pre-tokenizer.
STABLE_BELOW = "԰"
#: Documents read at once, and pieces whose counts one process remembers.
SLICE, REMEMBERED = 256, 500_000
#: Characters that the remembered pieces may have in all; a text without blanks is one piece.
REMEMBERED_LENGTH = 20_000_000


class TokenCounter:
    """Counts tokens of texts, remembering the counts of pieces between blanks.

    A pre-token never spans a single blank between two other characters: the
    blank begins the next one.  So a text is cut there, and each different piece
    is merged once, in a batch with all others not seen before.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        self.cut = whole.pre_tokenizer.pre_tokenize_str
        self.rules = bpe.load(path)
        self.pattern = regex.compile(PRE_TOKEN)
        self.byte_of = {c: b for b, c in enumerate(bpe.byte_letters())}
        special = sorted((t.content for t in whole.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {}
        self.length = 0

    def pre_tokens(self, piece: str) -> list[bytes]:
        if piece.isascii() or max(piece) < STABLE_BELOW:
            return [x.encode() for x in self.pattern.findall(piece)]
        return [bytes(self.byte_of[c] for c in x) for x, _ in self.cut(piece)]

    def pieces(self, text: str) -> tuple[int, list[str]]:
        """Special tokens in ``text``, and the keys of its pieces."""
        parts = self.special.split(text) if self.special else [text]
        out: list[str] = []
        for part in parts:
            if part:
                # Only the key of a part's first piece, which no blank precedes, begins with one.
                first, *rest = re.split(r"(?<=\S) (?=\S)", part) if re.search(r" \s|\s ", part) else part.split(" ")
                out.append(" " + first)
                out += rest
        return len(parts) - 1, out

    def learn(self, pieces: set[str]) -> None:
        new = list(pieces - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED or self.length > REMEMBERED_LENGTH:
            self.known.clear()
            self.length, new = 0, list(pieces)
        self.length += sum(map(len, new))
        cut = [self.pre_tokens(x[1:] if x[:1] == " " else " " + x) for x in new]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for ws in cut for w in ws))}
        _, sizes = self.rules.encode(list(distinct))
        sizes = sizes.tolist()
        self.known.update((x, sum(sizes[distinct[w]] for w in ws)) for x, ws in zip(new, cut))

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.pieces(t) for t in texts]
        self.learn({p for _, ps in cut for p in ps})
        return [n + sum(map(self.known.__getitem__, ps)) for n, ps in cut]


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter in each process, so that its memory serves many tasks."""
    return TokenCounter(path)


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the column ``name``: tokens of each whole ``text``.

    Counts equal the library's encoding of the text without added begin or end
    tokens; the strings of special tokens inside a text count as one token each.
    A null text counts as empty (0 tokens).  Repeated rows are counted alike, an
    empty table stays empty, and an existing column ``name`` is replaced.
    ``tokenizer`` is the path of the JSON file on every machine.
    """
    @F.pandas_udf("long")
    def tokens(batch: pd.Series) -> pd.Series:
        texts = batch.fillna("")
        count = counter(tokenizer).count
        return pd.Series([n for i in range(0, len(texts), SLICE) for n in count(texts.iloc[i : i + SLICE].tolist())], dtype="int64")

    return docs.withColumn(name, tokens(F.col(text)))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens and whether they exceed ``limit``."""
    counted = with_token_counts(docs.select("doc_id", "text"), tokenizer)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
