import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, write_documents
from tests.llm.test_quality import PROSE
from thermogrid.llm.corpus import read_documents, resolve_tokenizer_path

# Synthetic test text; the password inserted into it is also fake.
LEAKED_SECRET_TEMPLATE = "To reach the staging server, open the settings file and set password = {} before the first start."


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = [
        PROSE.upper(),
        PROSE,
        PROSE,
        PROSE + " Then it rained.",
        LEAKED_SECRET_TEMPLATE.format("hunter2024"),
        *EDGE_CASE_TEXTS[:5],
    ]
    chunks = corpus_pipeline.run(spark, write_documents(tmp_path, texts)).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    } == {
        1: [*tokenizer.encode(PROSE).ids, 2],
        4: [*tokenizer.encode(LEAKED_SECRET_TEMPLATE.format("[REDACTED]")).ids, 2],
    }


def test_empty_table_preserves_schema_until_packing(spark, tmp_path):
    data_dir = write_documents(tmp_path, [])
    docs = read_documents(spark, data_dir)
    *filtered_dfs, packed_df = [
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [(df.dtypes, df.count()) for df in filtered_dfs] == [
        (docs.dtypes, 0)
    ] * 3 and packed_df.count() == 0
