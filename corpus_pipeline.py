"""Pipeline that turns raw documents into token IDs for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns. For edge-case handling, see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from depotcast.llm.bpe import TOKEN_ID_DTYPE, encode_documents
from depotcast.llm.decontamination import drop_contaminated
from depotcast.llm.jaccard import drop_near_duplicates
from depotcast.llm.quality import drop_low_quality_documents
from depotcast.llm.queries import default_tokenizer_file, read_corpus_table
from depotcast.llm.sanitisation import sanitise_documents
from depotcast.sources.workspace import OutputFolder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on ``labels``. No-op without labels."""
    return drop_low_quality_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars``. No rows are dropped."""
    masked_df = sanitise_documents(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` for every row. Null and empty texts have no tokens."""
    n_tokens = (length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return encode_documents(docs, default_tokenizer_file()).withColumn(
        "n_tokens", n_tokens
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitise),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage's output is written under the stage name in `output_dir` (default: the shared folder)
    and read back. The stage's intermediate tables are then deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = OutputFolder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark, output_dir):
            docs = output.save(name, stage(spark, docs, sf_dir))
    return docs
