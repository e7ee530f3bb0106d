"""Baseline unigram language model with additive smoothing."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.llm import batches
from thermogrid.llm.corpus import select_texts
from thermogrid.llm.spreading import stored

# Words are never empty, so the empty string is a safe end-of-text token.
END_TOKEN = ""
FREQUENT_WORDS = 1 << 19
_MAX_FREQUENT_WORD_BYTES = 32


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each `word` and its count `n`.

    Each text contributes one `END_TOKEN`. Counting is case-insensitive for ASCII letters.
    """

    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def tokenize(batch: pa.RecordBatch) -> pa.Array:
            return pa.concat_arrays(
                [
                    batches.words(batch["text"])[0].cast(pa.string()),
                    pa.repeat(END_TOKEN, len(batch)),
                ]
            )

        return batches.tallies(
            map(tokenize, batches.split_batches_by_text_size(batch_iter)), "word"
        )

    counts = select_texts(docs).mapInArrow(count_partition, "word string, n long")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def score_words(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` and `base_score` per `doc_id`.

    The score is the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's words and end token,
    where c is the token's count, N the total token count and V the vocabulary size. A bounded number
    of the most frequent words is broadcast, which keeps hot keys out of the join for the other words.

    A null or empty text has only the end token. Rows with the same id, including null, are summed.
    """
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(counts)
    )

    def score_frequent_words(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_words = frequent_bc.value["word"].combine_chunks()
        log_counts = np.log10(frequent_bc.value["n"].to_numpy() + 0.5)
        for batch in batches.split_batches_by_text_size(batch_iter):
            words, offsets = batches.words(batch["text"])
            tokens = pa.concat_arrays(
                [words.cast(pa.string()), pa.repeat(END_TOKEN, len(batch))]
            )
            row_ids = np.concatenate(
                [batches.offsets_to_segment_ids(offsets), np.arange(len(batch))]
            )
            word_ids = pc.index_in(tokens, frequent_words).fill_null(-1).to_numpy()
            is_frequent = word_ids >= 0
            rare_indices = np.flatnonzero(word_ids < 0)
            rare_indices = rare_indices[
                np.argsort(row_ids[rare_indices], kind="stable")
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "found": np.bincount(row_ids[is_frequent], minlength=len(batch)),
                    "logs": np.bincount(
                        row_ids[is_frequent],
                        log_counts[word_ids[is_frequent]],
                        len(batch),
                    ).astype(np.float64),
                    "rest": pa.ListArray.from_arrays(
                        np.searchsorted(row_ids[rare_indices], np.arange(len(offsets))),
                        tokens.take(rare_indices),
                    ),
                }
            )

    frequent_scores = select_texts(docs).mapInArrow(
        score_frequent_words, "doc_id long, found long, logs double, rest array<string>"
    )
    frequent_scores = stored(frequent_scores, "rare-words")
    rare_words = frequent_scores.select("doc_id", F.explode("rest").alias("word")).join(
        counts, "word", "left"
    )
    partial_scores = frequent_scores.select(
        "doc_id", F.col("found").alias("tokens"), "found", "logs"
    ).union(
        rare_words.select(
            "doc_id",
            F.lit(1),
            F.col("n").isNotNull().cast("long"),
            F.log10(F.coalesce("n", F.lit(0)) + 0.5),
        )
    )
    return partial_scores.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum("found").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (
            F.sum("logs")
            - F.sum("tokens") * math.log10(n_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
    )


def _collect_frequent_words(counts: DataFrame) -> pa.Table:
    """Collect the most frequent short words.

    The minimum count is the lowest power of two that selects at most `FREQUENT_WORDS` words.
    """
    short_words = counts.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    count_bucket = F.floor(F.log2("n"))
    cumulative_words, cutoff_bucket = 0, -1
    for bucket, n_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) > FREQUENT_WORDS:
            cutoff_bucket = bucket
            break
    return short_words.filter(count_bucket > cutoff_bucket).toArrow()
