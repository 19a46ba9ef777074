"""Byte-pair encoding (BPE) tokenizer backed by a published vocabulary file."""

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenizer pattern for byte-level BPE. Merges never cross the resulting boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts are encoded in chunks split at word boundaries, which does not change their tokens.
# Only an unbroken run longer than a chunk is split elsewhere, as it would overflow the encoder's stack.
_CHUNK_PATTERN = re.compile(r".{1,20000}\Z|.{0,19999}\S(?=[ \n])|.{20000}", re.DOTALL)


class BytePairTokenizer:
    """Tokenizes whole texts using a BPE ranks file, which only needs to be readable from the driver.

    ``path`` defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory. Null text
    produces no tokens, and special token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
        ) as vocab_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocab_file)
            }
        self._ranks = spark.sparkContext.broadcast(ranks)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""
        return self._of_tokens(text, len, pa.int64(), "long")

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids."""
        return self._of_tokens(
            text,
            lambda ids: np.array(ids, np.int32),
            pa.list_(pa.int32()),
            "array<int>",
        )

    def _of_tokens(
        self,
        text: Column | str,
        transform: Callable,
        arrow_type: pa.DataType,
        spark_type: str,
    ) -> Column:
        ranks = self._ranks

        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "bpe",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            for texts in batches:
                yield pa.array(
                    [
                        transform(_encode(encoding, item.as_py() or ""))
                        for item in texts
                    ],
                    arrow_type,
                )

        return arrow_udf(tokenize, spark_type)(make_valid_utf8(text))


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    token_ids = []
    for chunk in _CHUNK_PATTERN.findall(text):
        token_ids += encoding.encode_ordinary(chunk)
    return token_ids
