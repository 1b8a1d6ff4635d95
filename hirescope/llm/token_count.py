"""Token counts of whole texts under a unigram vocabulary.

The distinct pre-tokens of many texts share a trie, whose forward scores give
each pre-token's likeliest segmentation; its token count is stored where the
pre-token ends, and a text's count is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text_arrays as ta
from hirescope.llm import unigram


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, n_words (pre-tokens) and n_tokens.

    `vocabulary` is the path of a SentencePiece model that every executor can
    read. Null and empty texts have 0 tokens. Repeated rows give repeated
    results; an empty table gives an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = unigram.load(vocabulary)
        for batch in batches:
            words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for run in ta.runs(batch.column("text")):
                found = unigram.pre_tokens(run)
                trie = unigram.build(found.words, pieces)
                sums = np.r_[0, np.cumsum(unigram.token_counts(trie)[trie.terminal][found.rows])]
                words.append(np.diff(found.bounds))
                tokens.append(np.diff(sums[found.bounds]))
            columns = [pa.array(np.concatenate(x), pa.int64()) for x in (words, tokens)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_tokens"])

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
