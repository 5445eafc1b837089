"""End-to-end tests for the corpus pipeline. All texts, addresses and questions are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from depotcast.llm.bpe import TOKEN_ID_DTYPE
from depotcast.llm.queries import default_tokenizer_file
from tests.llm.corpora import TextGenerator, documents, table, to_sorted_tuples

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

WRITER = TextGenerator(17)
CLEAN = [WRITER.prose(WRITER.randint(20, 40)) for _ in range(40)] + [WRITER.prose(2000)]
QUESTION = WRITER.prose(3)
LETTER = WRITER.prose(30)
UNNUMBERED = WRITER.prose(30)
JUNK_ROWS = [(100 + i, " | ".join(WRITER.words(200))) for i in range(10)]
ROWS = [
    *enumerate(CLEAN),
    *JUNK_ROWS,
    (0, CLEAN[0]),
    (200, CLEAN[1]),
    (201, WRITER.edited(CLEAN[2], 1)),
    (300, f"{WRITER.prose(20)} {QUESTION}"),
    (400, f"{LETTER} ann@example.org"),
    (500, None),
    (501, ""),
    (None, UNNUMBERED),
]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(rows):
        labels = [
            (doc_id, int(text is None or "|" not in text)) for doc_id, text in rows[::2]
        ]
        n_chars = length("text").cast("long")
        tables = {
            "documents": documents(spark, rows).withColumn("n_chars", n_chars),
            "labels": table(
                spark, [*labels, (500, 1), (501, 1)], "doc_id long, quality int"
            ),
            "benchmark": table(
                spark, [(1, QUESTION), (None, None)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_inputs


def test_only_clean_documents_are_tokenised(spark, folder_of):
    data_dir = folder_of(ROWS)
    actual = [
        (
            row.doc_id,
            np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist(),
            row.n_tokens,
        )
        for row in corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    ]
    expected_docs = [
        *enumerate(CLEAN),
        (400, f"{LETTER} [email]"),
        (500, ""),
        (501, ""),
        (None, UNNUMBERED),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encoded = [(doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_docs]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, len(row[1])) for row in encoded
    )

    stage_outputs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [len(ROWS) - df.count() for df in stage_outputs] == [10, 13, 14, 14, 14]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_outputs[:-1])
    assert stage_outputs[3].filter("NOT n_chars <=> length(text)").isEmpty()


def test_no_documents(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).count() == 0
