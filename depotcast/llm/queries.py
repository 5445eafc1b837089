"""Queries that run the corpus operators with standard settings on tables in an input directory."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from depotcast.llm.bpe import TOKEN_ID_DTYPE, decode_documents, encode_documents
from depotcast.llm.decontamination import find_contamination
from depotcast.llm.extraction import extract_main_text, fit_text_weights
from depotcast.llm.identifiers import RECOGNISERS
from depotcast.llm.jaccard import jaccard_join
from depotcast.llm.language import identify_languages
from depotcast.llm.lm_scoring import score_documents
from depotcast.llm.quality import score_quality
from depotcast.llm.sanitisation import find_personal_data
from depotcast.llm.substrings import remove_repeated_passages

# Brute-force DuckDB reference queries for `similar_documents` and `repeated_passages`.
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWERED_SQL)} AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))
    ]) AS s
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT r.doc_id, other FROM reached AS r JOIN links ON links.doc_id = r.target
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = r.doc_id) AS n_shingles,
       min(target) AS component_id, (SELECT count(*) FROM links WHERE doc_id = r.doc_id) AS n_links
FROM reached AS r GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(doc_id) % n_folds`` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    encoded_df = encode_documents(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_file
    )
    return decode_documents(encoded_df, tokenizer_file).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    is_held_out = in_fold(0, 5)
    return identify_languages(documents, documents.filter(~is_held_out)).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a quarter of the documents."""
    is_held_out = in_fold(2, 4)
    labels = read_corpus_table(spark, input_dir, "labels").filter(~is_held_out)
    scored_df = score_quality(read_corpus_table(spark, input_dir, "documents"), labels)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return near-duplicate clusters and match counts (Jaccard >= 0.85 on four-word shingles)."""
    return jaccard_join(
        read_corpus_table(spark, input_dir, "documents"), width=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first; return word counts and a text digest."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, input_dir, "documents"), width=20
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with numbers and names changed."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, input_dir, "benchmark")
    )


def document_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    is_held_out = in_fold(2, 7)
    scored_df = score_documents(
        read_corpus_table(spark, input_dir, "documents"), ~is_held_out
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, their span digest and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(span_strings, ",")

    kinds = [recogniser.kind for recogniser in RECOGNISERS]
    return find_personal_data(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialise_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, input_dir, "pages")
    return extract_main_text(pages, fit_text_weights(pages))
