"""Train a context-mixing model on a corpus and score documents by how well it compresses them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm import batches, context_counts
from thermogrid.llm.context_counts import Counts
from thermogrid.llm.corpus import select_texts
from thermogrid.llm.mixing import ModelConfig, ContextMixer
from thermogrid.llm.spreading import stored

GRAMS_PER_SHARD = 200_000
TEXT_BYTES_PER_SHARD = 16 << 20
_GRAMS_PER_STEP = 256
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: frequent context counts, mixer parameters and an optional stored table of `rare` contexts."""

    design: ModelConfig
    table: Counts
    parameters: np.ndarray
    rare: DataFrame | None


def train(docs: DataFrame, config: ModelConfig = ModelConfig()) -> LanguageModel:
    """Train a model on every byte of every text. ASCII case is ignored, and rows are not deduplicated.

    Spark counts the distinct n-grams (a byte plus its longest context), so per-bit work runs once
    per n-gram. Counts are exact for every context, so the model grows with the corpus. One mixer is
    trained online per hash shard of the n-grams, and their parameters are averaged. The model is
    independent of row order and partitioning. With empty input, it assigns every bit a probability
    of 0.5.
    """

    def count_ngrams(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = batches.split_batches_by_text_size(batch_iter, _SLICE_BYTES)
        return batches.tallies(
            (pa.array(config.grams(batch["text"])[0]) for batch in slices), "gram"
        )

    partial_counts = select_texts(docs).mapInArrow(count_ngrams, "gram long, n long")
    ngrams_df = stored(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"
    )
    contexts_df = context_counts.count_contexts(
        ngrams_df, config.context_column(F.col("gram"))
    )
    frequent_counts, rare_df = context_counts.split_by_frequency(
        contexts_df, 1 << config.table_bits
    )
    return LanguageModel(
        config,
        frequent_counts,
        _train_averaged_parameters(ngrams_df, config, frequent_counts, rare_df),
        rare_df,
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, code length in `bits`, `bits_per_byte` and log10 probability as `score`.

    The end-of-text marker is encoded as an extra byte, so null and empty texts also get a score. Texts
    are not truncated. Weights adapt within a text and reset for the next, so identical texts get the same
    score in any row or partition. Duplicate rows and null ids are scored normally, and empty input returns
    no rows. Texts are shuffled only if the model has rare contexts: once, to colocate them with those counts.
    """
    config = model.design
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.table, model.parameters)
    )

    def score_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rare_counts, batch_iter = context_counts.take_rare_counts(batch_iter)
        mixer = ContextMixer(config, *broadcast_model.value, rare_counts)
        for batch in batches.split_batches_by_text_size(batch_iter, _SLICE_BYTES):
            bits = mixer.code_lengths(batch["text"])
            bits_per_byte = bits / (pc.binary_length(batch["text"]).to_numpy() + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bits": bits,
                    "bits_per_byte": bits_per_byte,
                }
            )

    texts_df = (
        select_texts(docs)
        if model.rare is None
        else _texts_with_rare_counts(select_texts(docs), model, broadcast_model)
    )
    scored_df = texts_df.mapInArrow(
        score_partition, "doc_id long, bits double, bits_per_byte double"
    )
    return scored_df.withColumn("score", -math.log10(2) * F.col("bits"))


def _assign_shard(n_shards: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_shards)).cast("int")


def _texts_with_rare_counts(
    texts_df: DataFrame, model: LanguageModel, broadcast_model: Broadcast
) -> DataFrame:
    """Shard the texts, prefixing each shard with counts for its contexts that are missing from the broadcast table."""
    config = model.design

    def find_missing_contexts(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_counts, _ = broadcast_model.value
        for batch in batches.split_batches_by_text_size(
            batch_iter, _SLICE_BYTES // len(config.orders)
        ):
            ngrams, offsets = config.grams(batch["text"])
            encoded = pa.array(ngrams).dictionary_encode()
            contexts = config.contexts(encoded.dictionary.to_numpy())
            ngram_indices = encoded.indices.to_numpy()
            positions, order_indices = np.nonzero(
                (frequent_counts.places(contexts) < 0).take(ngram_indices, axis=0)
            )
            shard_ids = batch["shard"].take(
                np.searchsorted(offsets, positions, "right") - 1
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "context": contexts[ngram_indices[positions], order_indices],
                }
            )

    n_shards = (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_SHARD + 1
    sharded_df = texts_df.withColumn("shard", _assign_shard(n_shards, "doc_id", "text"))
    lookup_keys_df = sharded_df.mapInArrow(
        find_missing_contexts, "shard int, context long"
    )
    return context_counts.repartition_by_shard(
        context_counts.with_rare_counts(sharded_df, lookup_keys_df, model.rare),
        n_shards,
    )


def _train_averaged_parameters(
    ngrams_df: DataFrame,
    config: ModelConfig,
    frequent_counts: Counts,
    rare_df: DataFrame | None,
) -> np.ndarray:
    n_shards = ngrams_df.count() // GRAMS_PER_SHARD + 1
    sharded_df = ngrams_df.withColumn("shard", _assign_shard(n_shards, "gram"))
    if rare_df is not None:
        lookup_keys_df = sharded_df.select(
            "shard", F.explode(config.context_column(F.col("gram"))).alias("context")
        )
        sharded_df = context_counts.with_rare_counts(
            sharded_df, lookup_keys_df, rare_df
        )
    sharded_df = context_counts.repartition_by_shard(sharded_df, n_shards, "gram")
    broadcast_counts = sharded_df.sparkSession.sparkContext.broadcast(frequent_counts)

    def train_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rare_counts, batch_iter = context_counts.take_rare_counts(batch_iter)
        if not (shard_batches := list(batch_iter)):
            return
        ngrams, counts = (
            pa.Table.from_batches(shard_batches)[name].to_numpy()
            for name in ("gram", "n")
        )
        # Repeat frequent n-grams and split their weight across the copies, so no single n-gram dominates a step.
        repeats = np.ceil(counts / counts.mean()).astype(np.int64)
        shuffled_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(ngrams)), repeats)
        )
        sample_weights = counts / repeats / counts.mean()
        mixer = ContextMixer(
            config, broadcast_counts.value, config.untrained_parameters(), rare_counts
        )
        for minibatch in np.array_split(
            shuffled_indices, -(-len(shuffled_indices) // _GRAMS_PER_STEP)
        ):
            mixer.learn(ngrams[minibatch], sample_weights[minibatch])
        yield pa.record_batch(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    parameters = config.untrained_parameters()
    for index, mean in (
        sharded_df.mapInArrow(train_partition, "place long, value float")
        .groupBy("place")
        .avg("value")
        .collect()
    ):
        parameters[index] = mean
    broadcast_counts.destroy()
    return parameters
