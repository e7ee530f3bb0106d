"""Count byte-pair encoding (BPE) tokens without materializing them."""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from thermogrid.llm import batches
from thermogrid.llm.corpus import cache_per_worker, select_texts
from thermogrid.llm.vocabularies import TextSplitter


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id`, `n_bytes` and `n_tokens` for every row, under a byte-level BPE file of the `tokenizers` library.

    No begin or end token is added; the string of a special token inside a text counts as one token.
    A null or empty text has 0 tokens, a long one is counted whole. Repeated rows and null ids are
    counted like any other, and an empty table gives no rows. There is no shuffle, and a task merges
    each distinct word once.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    _validate_bpe_settings(json.loads(tokenizer_json))
    get_counter = cache_per_worker(docs.sparkSession, _TokenCounter, tokenizer_json)

    def count_batch_tokens(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(batch_iter):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = get_counter().count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair and breaking ties leftmost first.

    Symbols are kept in a doubly linked list and candidate pairs in a heap, so a word of n symbols takes
    O(n log n). Stale heap entries, whose pair has since changed, are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # One sentinel node terminates both ends of the list, since index -1 also points to it.
    nodes = [*symbols, None]
    prev_index = list(range(-1, len(nodes)))
    next_index = list(range(1, len(nodes)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
    return n_merges


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
        settings["pre_tokenizer"]
    ):
        raise ValueError("Token counts need a byte-level BPE tokenizer.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("lstrip", "rstrip", "single_word")
        if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"Token counts do not support these tokenizer options: {', '.join(unsupported)}."
        )


class _TokenCounter:
    """Counts tokens from a tokenizer file's merge ranks. `tokenizers` is used only to normalize and pre-tokenize."""

    def __init__(self, tokenizer_json: bytes):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        self.splitter = TextSplitter(Tokenizer.from_buffer(tokenizer_json))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.counts_of = batches.BatchMemoizer(
            lambda parts: [self._count_part(part.decode()) for part in parts],
            pa.int64(),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        parts, offsets = self.splitter.parts(texts)
        return batches.sum_segments(self.counts_of(parts).to_numpy(), offsets)

    def _count_part(self, text: str) -> int:
        segments = self.special.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token in self.splitter.pre_tokens(segment):
                symbols = list(pre_token)
                symbols[-1] += self.word_end
                n_tokens += len(symbols) - count_merges(symbols, self.ranks)
        return n_tokens
