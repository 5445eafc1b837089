"""Information-theoretic sanitisation (Sánchez and Batet, 2016) in pure Spark SQL.

Masking an identifier is not enough if it can be inferred from its context. A protected entity e has
information content -log P(e), of which a term t discloses PMI(e; t) = log P(e | t) - log P(e).
Probabilities are relative document frequencies, and e and t co-occur in any document with both.
If e appears in only one distinct text, counts cannot distinguish related terms from other rare
words, so t must also appear near it. A term is generalised if it discloses most of an entity's
information content, and removed if it discloses all of it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    format_string,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from depotcast.llm.arrays import (
    Search,
    let,
    match_spans,
    prefix_scan,
    with_binary_search,
)
from depotcast.llm.identifiers import TERM_CHARACTER, find_identifier_spans
from depotcast.llm.tables import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    row_key,
    materialise,
    unique_column_name,
    text_or_empty,
)

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = f"{TERM_CHARACTER}+"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for protected entities and term disclosure thresholds.

    E-mail and IP addresses, cards, phone numbers and `names` are always protected. A term co-occurs
    with an entity anywhere in a document if that entity appears in several distinct texts, and
    otherwise only within `reach` terms of it. Both thresholds are fractions of the entity's
    information content. Documents with an entity are redacted for entity-term pairs seen in at
    least `min_texts` distinct texts. By default this includes a rare word next to an address, often
    its owner's name. Other documents require at least `min_texts_elsewhere` texts. A term is
    generalised to its entry in `broader_terms`, falling back to "[number]", "[name]" or "[word]".
    Tables with more than `max_broadcast_terms` sensitive terms use a shuffle join.
    """

    names: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    reach: int = 10
    generalise_from: float = 0.9
    remove_from: float = 0.99
    min_texts: int = 1
    min_texts_elsewhere: int = 5
    max_broadcast_terms: int = MAX_BROADCAST_ROWS


def find_personal_data(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``doc_id, spans, text`` with each document's redaction spans and redacted text.

    Spans are ``kind, start, end`` in code points, end exclusive. Identifiers come first, then the
    sensitive terms outside them as ``generalised`` and ``removed``, each kind in text order. In the
    text, spans are masked as "[kind]" and overlapping spans are merged. A null text has no spans and
    stays null. An entity present in every document has no information content to disclose.
    """
    annotated_df, spans_col = _annotate_spans(
        documents.select("doc_id", "text"), policy
    )
    output_spans = transform(spans_col, lambda span: span.dropFields("mask"))
    return annotated_df.select(
        "doc_id", output_spans, _mask_spans(col(spans_col))
    ).toDF("doc_id", "spans", "text")


def sanitise_documents(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact ``text`` as in `find_personal_data`, keeping all rows and columns of `documents`."""
    annotated_df, spans_col = _annotate_spans(documents, policy)
    return annotated_df.withColumn("text", _mask_spans(col(spans_col))).drop(spans_col)


def compute_term_disclosures(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the hash of each sensitive ``term`` and its maximum disclosure across entities.

    ``disclosure`` applies to documents with an entity, ``disclosure_elsewhere`` to all others.
    """
    # Deduplicate texts before pairing their terms with their entities. The outer generators here
    # and below prevent Spark from recomputing their arrays for an inferred filter.
    text = text_or_empty()
    contexts_df = materialise(
        documents.select(
            xxhash64(text).alias("digest"),
            _extract_mention_contexts(text, policy).alias("found"),
        )
        .select("digest", inline_outer("found"))
        .filter(col("entity").isNotNull())
        .groupBy("digest", "entity")
        .agg(
            count_if("first").alias("rows"),
            array_distinct(flatten(collect_set("terms"))).alias("terms"),
        )
    )
    entity_counts_df = contexts_df.groupBy("entity").agg(
        F.sum("rows").alias("with_entity"), (F.count("*") > 1).alias("recurs")
    )
    mentions_df = materialise(contexts_df.join(materialise(entity_counts_df), "entity"))
    recurring_mentions_df = mentions_df.filter("recurs").drop("terms")
    context_terms_df = mentions_df.withColumn("term", explode("terms"))
    document_terms_df = _extract_candidate_terms(
        documents, recurring_mentions_df, policy
    )
    frequencies_df = materialise(
        documents.select(explode(_distinct_term_hashes(text)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
        .join(
            context_terms_df.select("term")
            .union(document_terms_df.select("term"))
            .distinct(),
            "term",
        )
    )
    # Prune terms above this frequency before pairing: they stay below the disclosure threshold even
    # if they co-occur with every mention of the text's most frequent entity.
    num_docs = documents.count()
    threshold = max(policy.generalise_from, 0)
    frequency_cutoff = (
        F.pow("commonest", lit(threshold)) * F.pow(lit(num_docs), lit(1 - threshold))
        + 1
    )
    candidates_df = document_terms_df.join(frequencies_df, "term").filter(
        col("with_term") < frequency_cutoff
    )
    pair_cols = ["entity", "term", "with_entity", "with_term"]
    cooccurrences_df = (
        candidates_df.join(recurring_mentions_df, "digest")
        .select(*pair_cols, "digest", "rows")
        .union(
            context_terms_df.join(frequencies_df, "term").select(
                *pair_cols, "digest", "rows"
            )
        )
        .distinct()
        .groupBy(pair_cols)
        .agg(F.sum("rows").alias("together"), F.count("*").alias("texts"))
    )
    information_content = log(num_docs / col("with_entity"))
    disclosure = 1 + try_divide(
        log(col("together") / col("with_term")), information_content
    )
    has_global_support = col("texts") >= policy.min_texts_elsewhere
    return (
        cooccurrences_df.filter(col("texts") >= policy.min_texts)
        .filter(disclosure >= policy.generalise_from)
        .groupBy("term")
        .agg(
            F.max(disclosure).alias("disclosure"),
            F.max(when(has_global_support, disclosure)).alias("disclosure_elsewhere"),
        )
    )


def term_hash(term: Column) -> Column:
    """Return a case-insensitive hash of `term`. Terms are never stored in plaintext."""
    return xxhash64(lower(term))


def _distinct_term_hashes(text: Column) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(_TERM_PATTERN), 0), term_hash)
    )


def _extract_candidate_terms(
    documents: DataFrame, mentions_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``term`` and top entity frequency (``commonest``) per text in `mentions_df`.

    Identifiers are excluded so that an entity does not appear to be disclosed by its own tokens.
    """
    max_frequencies_df = materialise(
        mentions_df.groupBy("digest").agg(F.max("with_entity").alias("commonest"))
    )
    blank_spans = transform(
        find_identifier_spans(text_or_empty(), policy.names),
        lambda x: _make_span(x["kind"], x, lit(" ")),
    )
    terms = _distinct_term_hashes(let(blank_spans, _mask_spans))
    return materialise(
        documents.select(xxhash64(text_or_empty()).alias("digest"), "text")
        .join(broadcast_if_small(max_frequencies_df), "digest")
        .select("digest", "commonest", explode(terms).alias("term"))
        .distinct()
    )


def _extract_mention_contexts(text: Column, policy: SanitisationPolicy) -> Column:
    """Return each mention's ``entity``, a ``first`` occurrence flag, and the nearby ``terms``."""

    def build_contexts(mentions: Column, hashes: Column, count_below: Search) -> Column:
        def get_preceding_terms(count: Column) -> Column:
            length = least(count, lit(policy.reach))
            return F.slice(hashes, count - length + 1, length)

        def build_context(mention: Column, i: Column) -> Column:
            before = let(count_below(mention["start"]), get_preceding_terms)
            after = F.slice(hashes, count_below(mention["end"]) + 1, policy.reach)
            is_first = ~get(mentions, i - 1)["entity"].eqNullSafe(mention["entity"])
            return struct(
                mention["entity"].alias("entity"),
                is_first.alias("first"),
                concat(before, after).alias("terms"),
            )

        return transform(mentions, build_context)

    def build_term_index(terms: Column) -> Column:
        hashes = transform(terms["value"], term_hash)
        return struct(terms["start"].alias("starts"), hashes.alias("hashes"))

    def lookup_contexts(mentions: Column) -> Column:
        return let(
            let(match_spans(text, _TERM_PATTERN), build_term_index),
            lambda terms: with_binary_search(
                terms["starts"], partial(build_contexts, mentions, terms["hashes"])
            ),
        )

    entity_spans = transform(
        find_identifier_spans(text, policy.names),
        lambda span: struct(
            *(span[name].alias(name) for name in ("entity", "start", "end"))
        ),
    )
    return let(
        sort_array(entity_spans),
        lambda mentions: when(size(mentions) > 0, lookup_contexts(mentions)),
    )


def _annotate_spans(
    documents: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, str]:
    """Add a column of ``kind, start, end, mask`` spans; return the DataFrame and column name."""
    limit = policy.max_broadcast_terms
    disclosures_df = materialise(compute_term_disclosures(documents, policy))
    identifiers = find_identifier_spans(text_or_empty(), policy.names)
    key_col, terms_col, spans_col = (
        unique_column_name(documents, name) for name in ("key", "revealing", "spans")
    )
    # Most terms are sensitive only in the few documents with an entity. Prefilter the terms of all
    # other documents against the small set of globally sensitive terms.
    global_terms_df = disclosures_df.dropna().select(
        "term", lit(True).alias("counts_everywhere")
    )
    disclosure_struct = struct("term", "disclosure", "disclosure_elsewhere")
    document_terms_df = materialise(
        documents.select(
            row_key(), size(identifiers) > 0, _distinct_term_hashes(text_or_empty())
        )
        .toDF("key", "has_entity", "terms")
        .select("key", "has_entity", explode_outer("terms").alias("term"))
        .join(broadcast_if_small(global_terms_df, limit=limit), "term", "left")
        .filter(col("has_entity") | col("counts_everywhere"))
        .join(broadcast_if_small(disclosures_df, limit=limit), "term")
        .groupBy(col("key").alias(key_col))
        .agg(sort_array(collect_set(disclosure_struct)).alias(terms_col))
    )
    document_terms_df = broadcast_if_small(document_terms_df, size(terms_col), limit)
    joined_df = documents.withColumn(key_col, row_key()).join(
        document_terms_df, key_col, "left"
    )
    return (
        joined_df.withColumn(
            spans_col, _build_redaction_spans(identifiers, col(terms_col), policy)
        ).drop(key_col, terms_col),
        spans_col,
    )


def _make_span(kind: Column, location: Column, mask: Column) -> Column:
    bounds = (location[name].alias(name) for name in ("start", "end"))
    return struct(kind.alias("kind"), *bounds, mask.alias("mask"))


def _build_redaction_spans(
    identifier_spans: Column, sensitive_terms: Column, policy: SanitisationPolicy
) -> Column:
    """Build redaction spans for a document's identifiers and its applicable `sensitive_terms`."""

    def add_term_spans(identifiers: Column) -> Column:
        def select_disclosure(term: Column) -> Column:
            disclosure = when(size(identifiers) > 0, term["disclosure"]).otherwise(
                term["disclosure_elsewhere"]
            )
            return struct(term["term"].alias("term"), disclosure.alias("disclosure"))

        def append_uncovered_spans(terms: Column) -> Column:
            sorted_spans = _sort_spans_with_max_end(
                concat(identifiers, _find_term_spans(terms, policy))
            )
            uncovered = F.filter(
                sorted_spans,
                lambda x: x["span"]["kind"].isin(GENERALISED, REMOVED)
                & (x["done"] < x["reached"]),
            )
            return when(
                size(terms) > 0, concat(identifiers, sort_array(uncovered["span"]))
            )

        terms = F.filter(
            transform(sensitive_terms, select_disclosure),
            lambda term: term["disclosure"].isNotNull(),
        )
        return coalesce(let(terms, append_uncovered_spans), identifiers)

    masked_identifiers = transform(
        identifier_spans,
        lambda span: _make_span(
            span["kind"], span, format_string("[%s]", span["kind"])
        ),
    )
    return let(masked_identifiers, add_term_spans)


def _find_term_spans(terms: Column, policy: SanitisationPolicy) -> Column:
    """Return a span per occurrence of `terms`, given as ``term, disclosure`` sorted by hash."""

    def build_term_span(match: Column, entry: Column) -> Column:
        removed = _make_span(lit(REMOVED), match, lit(f"[{REMOVED}]"))
        generalised = _make_span(
            lit(GENERALISED), match, _generalise_term(match["value"], policy)
        )
        span = when(entry["disclosure"] >= policy.remove_from, removed).otherwise(
            generalised
        )
        return when(entry["term"] == term_hash(match["value"]), span)

    def match_terms(count_below: Search) -> Column:
        def lookup_span(match: Column) -> Column:
            entry = get(terms, let(term_hash(match["value"]), count_below))
            return let(entry, lambda candidate: build_term_span(match, candidate))

        return F.filter(
            transform(match_spans(text_or_empty(), _TERM_PATTERN), lookup_span),
            isnotnull,
        )

    return let(terms["term"], lambda hashes: with_binary_search(hashes, match_terms))


def _generalise_term(term: Column, policy: SanitisationPolicy) -> Column:
    default_mask = (
        when(term.rlike(r"\p{N}"), "[number]")
        .when(term.rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
    if not policy.broader_terms:
        return default_mask
    source_terms, replacements = zip(
        *(
            (word.lower(), replacement)
            for word, replacement in policy.broader_terms.items()
        )
    )
    replacement_map = map_from_arrays(lit(list(source_terms)), lit(list(replacements)))
    return coalesce(try_element_at(replacement_map, lower(term)), default_mask)


def _sort_spans_with_max_end(spans: Column) -> Column:
    """Sort spans by position, adding the running max end before (``done``) and after (``reached``)."""

    def add_running_max_end(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], lambda acc, end: greatest(acc, end)),
            lambda max_ends: transform(
                sorted_spans,
                lambda span, i: struct(
                    span.alias("span"),
                    coalesce(get(max_ends, i - 1), lit(0)).alias("done"),
                    get(max_ends, i).alias("reached"),
                ),
            ),
        )

    keyed_spans = transform(
        spans, lambda x, i: struct(x["start"], -x["end"], i, x.alias("span"))
    )
    return let(sort_array(keyed_spans)["span"], add_running_max_end)


def _mask_spans(spans: Column) -> Column:
    """Return ``text`` with every span replaced by its mask."""
    text = col("text").cast("string")

    def build_masked_text(characters: Column) -> Column:
        def render_segment(entry: Column) -> Column:
            gap = entry["span"]["start"] - entry["done"]
            preceding_text = array_join(F.slice(characters, entry["done"] + 1, gap), "")
            return when(gap >= 0, concat(preceding_text, entry["span"]["mask"]))

        masked_prefix = array_join(
            transform(_sort_spans_with_max_end(spans), render_segment), ""
        )
        return concat(masked_prefix, substr(text, array_max(spans["end"]) + 1))

    return when(size(spans) > 0, let(split(text, ""), build_masked_text)).otherwise(
        text
    )
