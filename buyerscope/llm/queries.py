"""Queries that run each operator in this package on the full tables in a data directory, with production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from buyerscope.functions.sql import named_columns
from buyerscope.llm.decontamination import find_contamination
from buyerscope.llm.frames import read_corpus_table
from buyerscope.llm.license_templates import FAMILY_NAMES
from buyerscope.llm.licenses import scan_licenses
from buyerscope.llm.main_text import extract_main_text
from buyerscope.llm.mixing import mix_sources
from buyerscope.llm.near_duplicates import group_near_duplicates
from buyerscope.llm.neighbours import nearest_neighbours
from buyerscope.llm.quality import fit_quality, text_statistics_column
from buyerscope.llm.secret_scan import GENERIC_RULES, scan_secrets
from buyerscope.llm.toxicity import ToxicityModel, fit_toxicity
from buyerscope.sources.scratch import pin

# Predicates for the holdout sets, whose labels are excluded from training and reserved for evaluation.
_TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences mentioned in each document, to determine whether it can be used for training.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize matches of the three licence family names.
    ``labels`` also includes every recognized notice. ``score`` is the best match score, or 0 if there are no matches.
    """
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    family_matches_df = scanned_df.selectExpr(
        "*", f"filter(matches, found -> found.template < {len(FAMILY_NAMES)}) AS names"
    )
    return family_matches_df.select(
        "doc_id",
        "n_words",
        *named_columns(
            n_base="bigint(size(names))",
            first_word="bigint(array_min(names.start))",
            last_word="bigint(array_max(names.start))",
            base_labels="array_join(sort_array(array_distinct(names.label)), ',')",
            labels="array_join(sort_array(array_distinct(matches.label)), ',')",
            score="coalesce(array_max(matches.score), 0D)",
        ),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential locations in each document as ``kind:start:end`` spans, without exposing their values.

    The counts and ``base_sha256`` cover the three generic rules, and ``spans`` covers all rules.
    """
    scanned_df = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    build_spans_expr = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    build_count_expr = "bigint(size(filter(spans, span -> span.kind = '{}')))".format
    count_exprs = {
        f"n_{rule.kind}": build_count_expr(rule.kind) for rule in GENERIC_RULES
    }
    generic_spans_expr = f"filter(spans, span -> span.rule < {len(GENERIC_RULES)})"
    digest_expr = f"sha2({build_spans_expr(generic_spans_expr)}, 256)"
    return scanned_df.select(
        "doc_id",
        *named_columns(
            **count_exprs, base_sha256=digest_expr, spans=build_spans_expr("spans")
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), 10)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% of them."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {_TOXICITY_HELD_OUT}"
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, ``predicted`` label (threshold 0.5) and ``held_out`` flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _predictions(
        documents, toxicity_model(spark, data_dir).score(), _TOXICITY_HELD_OUT, 0.5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (similarity threshold 0.75) and whether the document is kept."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def alternating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), alternating_weights
    ).usage()


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, with matched items and maximum ``containment``."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        *named_columns(
            contaminated="size(leaks) > 0",
            n_items="bigint(size(leaks))",
            containment="coalesce(array_max(leaks.containment), 0D)",
            items="array_join(CAST(leaks.item_id AS array<string>), ',')",
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, ``predicted`` label (threshold 0.7) and ``held_out`` flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    statistics_df = pin(
        documents.select("doc_id", text_statistics_column().alias("statistics"))
    )
    model = fit_quality(
        statistics_df,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT {_QUALITY_HELD_OUT}"),
    )
    return _predictions(
        statistics_df, model.score("statistics"), _QUALITY_HELD_OUT, 0.7
    )


def _predictions(
    df: DataFrame, score: Column, holdout_condition: str, threshold: float
) -> DataFrame:
    scored_df = df.select(
        "doc_id", expr(holdout_condition).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
