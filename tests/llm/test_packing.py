import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, sample_texts, write_documents
from thermogrid.llm import queries
from thermogrid.llm.corpus import resolve_tokenizer_path
from thermogrid.llm.packing import OpenSequences, assemble_sequences, pack_documents

TOKENIZER = "word_bpe_49k.json"


def test_packs_every_token_exactly_once_without_gaps(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts(),
        "a " * 4095,
        "a " * 4096,
        "word, " * 30_000,
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]
    chunks = queries.packed_pieces(spark, write_documents(tmp_path, texts)).collect()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_by_doc[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        tokens_by_doc[chunk.doc_id] += chunk.length
    assert tokens_by_doc == dict(enumerate(map(len, expected)))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == tokens_by_sequence[chunk.sequence_id] and chunk.length > 0
        )
        tokens_by_sequence[chunk.sequence_id] += chunk.length
    assert max(
        tokens_by_sequence.values()
    ) == 4096 and tokens_by_sequence.total() > 0.95 * 4096 * len(tokens_by_sequence)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if level < 20
        )

    rng = random.Random(1)
    open_sequences = OpenSequences(20)
    fill_levels = defaultdict(int)
    for _ in range(500):
        size = rng.randint(1, 20)
        candidates = [
            (key, level)
            for key, level in [*fill_levels.items(), ("new", 0)]
            if level + size <= 20
        ]
        best = min(
            (sum_of_squares({**fill_levels, key: level + size}), -level)
            for key, level in candidates
        )
        sequence_id, offset = open_sequences.place(size)
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += size
        assert (sum_of_squares(fill_levels), -offset) == best


def test_assembles_and_pads_sequences_from_multiple_partitions(spark):
    docs = documents(spark, sample_texts()[:30]).repartition(3, "doc_id")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=2, window=512
    )
    reordered = pack_documents(
        docs.sortWithinPartitions("text"),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
        window=512,
    )
    assert sorted(chunks.collect()) == sorted(reordered.collect())
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks, pad_id=7, window=512).collect()
    }
    for chunk in chunks.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for sequence in sequences.values():
        assert np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist() == [
            7
        ] * (512 - sequence.n_tokens)
