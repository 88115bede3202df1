"""Predefined reports that run the corpus operators over the full tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm.chat import format_chats, turns_to_events
from ledgercast.llm.corpus import read_table
from ledgercast.llm.decontamination import contamination
from ledgercast.llm.extraction import extract_main_text
from ledgercast.llm.language_model import train_language_model
from ledgercast.llm.lexicon import Lexicon
from ledgercast.llm.license_texts import COMMON_NAMES
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.near_duplicates import find_duplicate_groups
from ledgercast.llm.packing import pack_documents
from ledgercast.llm.quality import MINIMAL_POLICY, apply_policy, evaluate_quality_rules
from ledgercast.llm.sketches import SimilaritySettings
from ledgercast.llm.substrings import remove_repeated_spans
from ledgercast.llm.tokens import load_tokenizer
from ledgercast.llm.toxicity import THRESHOLD, fit_lexicon, toxicity_scores
from ledgercast.llm.words import VERBATIM

# Holdout predicates: matching documents are excluded from training so each model can be evaluated on them.
LABEL_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TEXT_HELD_OUT = "crc32(string(doc_id)) % 7 = 2"


def source_lexicon(spark: SparkSession, source: str) -> Lexicon:
    """Fit a toxicity lexicon on the source's labelled documents, excluding the one-third holdout set."""
    train_labels = read_table(spark, source, "labels").filter(f"NOT ({LABEL_HELD_OUT})")
    return fit_lexicon(read_table(spark, source, "documents"), train_labels)


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    return toxicity_scores(
        read_table(spark, source, "documents"), source_lexicon(spark, source)
    ).selectExpr(
        "doc_id",
        f"{LABEL_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
        "array_join(sort_array(map_keys(matches)), ',') AS terms",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels and the positions where it mentions the three most common licenses."""
    return (
        scan_licenses(read_table(spark, source, "documents"))
        .selectExpr(
            "*", f"filter(spans, span -> span.template < {len(COMMON_NAMES)}) AS base"
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation rendered with the chat template, along with its assistant mask."""
    return format_chats(turns_to_events(read_table(spark, source, "conversations")))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length."""
    return extract_main_text(read_table(spark, source, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the minimal and standard policies."""
    return apply_policy(
        evaluate_quality_rules(read_table(spark, source, "documents"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {MINIMAL_POLICY.keeps()} AS base_failed",
        "kept",
        "failed AS failure_bits",
        "array_join(reasons, ',') AS reasons",
    )


def sequence_packing(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read_table(spark, source, "documents"), load_tokenizer())


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group. Bigram shingles also catch copies edited every few words."""
    groups = find_duplicate_groups(
        read_table(spark, source, "documents"), SimilaritySettings(shingle_words=2)
    )
    return groups.selectExpr("*", "doc_id = component_id AS kept")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    return contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with a one-seventh holdout."""
    docs = read_table(spark, source, "documents")
    model = train_language_model(docs.filter(f"NOT ({TEXT_HELD_OUT})"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{TEXT_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.total_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated spans of 20+ words and return each document's removed word count and a digest of the rest."""
    return (
        remove_repeated_spans(read_table(spark, source, "documents"), min_words=20)
        .selectExpr("doc_id", "n_removed", f"{VERBATIM.sql('text')} AS kept")
        .selectExpr(
            "doc_id",
            "size(kept) + n_removed AS n_words",
            "n_removed",
            "sha2(array_join(kept, ' '), 256) AS kept_sha256",
        )
    )
