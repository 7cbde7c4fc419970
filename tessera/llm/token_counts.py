"""Token counts by the whole-token shortcut.

A byte-level BPE tokenizer first cuts a text into pre-tokens, mostly words
with the space before them, and then merges each on its own. Most words of
ordinary text are in the vocabulary as a whole. Which vocabulary strings
really come out as one token is settled once, beforehand, by encoding every
one of them; counting then is a look-up for each pre-token, and only the rest
go through the merges.
"""

from __future__ import annotations

import os

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import map_texts, table

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Merged pre-tokens that a task remembers before it starts afresh, and their longest length.
REMEMBERED, SHORT = 500_000, 64


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are encoded as a single token when they stand alone."""
    special = tokenizer.get_added_tokens_decoder()
    texts = [t for t in (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()) if i not in special)
             if "�" not in t]
    return [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter(dict):
    """Pre-token -> number of its tokens; :meth:`count` adds them up over a text."""

    def __init__(self, tokenizer_file: str, whole: list[str]):
        self.whole = dict.fromkeys(whole, 1)
        super().__init__(self.whole)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, pre_token: str) -> int:
        n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        if len(pre_token) <= SHORT:
            if len(self) > len(self.whole) + REMEMBERED:
                self.clear()
                self.update(self.whole)
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        # A special string inside a text is one token and parts what is around it.
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pre_tokens(part))) for part in parts)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row; null and empty texts have none.

    ``tokenizer_file`` is a byte-level BPE tokenizer without normaliser, in
    the ``tokenizers`` format, at the same path on every machine. Counts
    equal the library's, without begin, end or other added tokens.
    """
    whole = whole_tokens(Tokenizer.from_file(tokenizer_file))

    def start():
        counter = TokenCounter(tokenizer_file, whole)
        return lambda texts: [(counter.count(t.decode("utf-8", "replace")),) for t in texts]

    return map_texts(docs, ["doc_id", *(["n_bytes"] if "n_bytes" in docs.columns else [])], "text", start, "n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
