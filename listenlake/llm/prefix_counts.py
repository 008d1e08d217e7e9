"""Exact token counts of every prefix of every text, so that cuts need no second encoding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.vocabulary import prefix_counter


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of every prefix of each text.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file that every machine has. Returns ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` of the whole text and ``steps``, the change of the
    count with each character (little-endian int16). A NULL or empty text has no
    tokens and no steps. Begin, end and padding tokens are not counted.
    """
    @F.pandas_udf("n_tokens bigint, steps binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = prefix_counter(tokenizer)
        steps = [counter.steps(text) for text in texts]
        return pd.DataFrame({"n_tokens": [int(np.frombuffer(step, "<i2").sum(dtype=np.int64)) for step in steps],
                             "steps": steps})

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), count(text).alias("counts"))
            .select("doc_id", "n_bytes", "counts.*"))


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """Tokens that the first ``n_chars`` characters of a text take, from its ``steps``."""
    @F.pandas_udf("bigint")
    def answer(steps: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(step, "<i2")[:max(0, size)].sum(dtype=np.int64))
                          for step, size in zip(steps, sizes, strict=True)])

    return answer(steps, n_chars)


def longest_prefix(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens, from a text's ``steps``."""
    @F.pandas_udf("bigint")
    def answer(steps: pd.Series, budgets: pd.Series) -> pd.Series:
        def cut(step: bytes, budget: int) -> int:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(step, "<i2"), dtype=np.int64) <= budget)
            return int(fits[-1]) + 1 if len(fits) else 0

        return pd.Series([cut(step, most) for step, most in zip(steps, budgets, strict=True)])

    return answer(steps, budget)
