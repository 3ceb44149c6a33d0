"""Jobs that run the corpus operators on the tables in ``data_dir`` with production settings."""

from __future__ import annotations

import os
import warnings
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import with_columns
from tillcast.llm.conversation_repair import repair_conversations, build_repair_report
from tillcast.llm.decontamination import common_items, mark_contamination
from tillcast.llm.mixing import MixConfig, cycled_weights, plan_mix
from tillcast.llm.neighbours import SEARCH_BEAM_WIDTH, build_index, search_index
from tillcast.llm.preferences import format_preferences
from tillcast.llm.pseudonyms import pseudonymize
from tillcast.llm.quality import KEEP_FRACTION, score_quality_against_trusted
from tillcast.llm.revisits import resolve_revisits
from tillcast.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from tillcast.llm.substrings import WINDOW_WORDS, remove_repeated_passages
from tillcast.llm.tables import load_table
from tillcast.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from tillcast.llm.token_counts import TokenCounter, count_tokens
from tillcast.llm.toxicity import (
    MAX_DOCUMENTS,
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_on_documents,
)
from tillcast.llm.warc_files import read_warc
from tillcast.session import resolve_output_dir
from tillcast.sources.snapshots import write_snapshot

WEIGHT_PATTERN = (1.0, 2.0, 3.0)
KEY_FILE_SETTING = "spark.tillcast.pseudonymKeyFile"

_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
_TRIAL_KEY = b"public key for trial runs"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that is ``contaminated`` by benchmark items and list its ``matches``."""
    marked_df = mark_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return marked_df.selectExpr(
        "doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def common_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the short benchmark items that are too common in the corpus to count as contamination."""
    return common_items(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than ``limit``.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable. Runs that share a ``cache_dir`` tokenize only
    uncached texts. If ``cache_dir`` is omitted, the run creates a new cache in the shared directory.
    """
    counter = TokenCounter(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
    )
    counts_df = count_tokens(
        load_table(spark, data_dir, "documents"),
        counter,
        resolve_output_dir(spark, cache_dir),
    )
    return with_columns(counts_df, over_limit=f"n_tokens > {limit}")


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified record in the WARC files under ``data_dir`` to its content and updated headers."""
    return resolve_revisits(read_warc(spark, data_dir))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = WEIGHT_PATTERN,
    share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources by ``weights``, cycled in source order, and return how many words each document contributes."""
    docs_df = load_table(spark, data_dir, "documents")
    return plan_mix(
        docs_df, partial(cycled_weights, pattern=weights), MixConfig(share, seed=seed)
    ).by_document()


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and record the spans in ``replacements``.

    The key is read from the file configured in spark.tillcast.pseudonymKeyFile.
    """
    docs_df = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_columns(
        pseudonymize(docs_df, load_pseudonym_key(spark), spans="replacements"),
        n_replaced="size(replacements)",
    )


def document_quality(
    spark: SparkSession, data_dir: str, keep_share: float = KEEP_FRACTION
) -> DataFrame:
    """Score documents with a model trained on those labelled good, and keep the most fluent fraction per language."""
    trusted_df = load_table(spark, data_dir, "labels").where("quality = 1")
    return score_quality_against_trusted(
        load_table(spark, data_dir, "documents"), trusted_df, keep_share
    )


def preference_examples(
    spark: SparkSession, data_dir: str, part_turns: int | None = None
) -> DataFrame:
    """Format each pair in the ``preferences`` table as a prompt and two masked completions."""
    return format_preferences(
        load_table(spark, data_dir, "preferences"), part_turns=part_turns
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels of ``held_out`` rows are excluded from training."""
    scored_df = score_toxicity(
        load_table(spark, data_dir, "documents"),
        train_toxicity_model_from_labels(spark, data_dir, max_documents),
    )
    predicted_expr = f"int(score >= {TOXICITY_THRESHOLD}) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", predicted_expr, "spans"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        load_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return with_columns(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    query_step: int = 100,
    k: int = 10,
    beam: int = SEARCH_BEAM_WIDTH,
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of each whose id is divisible by ``query_step``."""
    embeddings_df = load_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings_df),
        embeddings_df.where(f"vec_id % {query_step} = 0"),
        k,
        beam,
    )


def deduplicated_passages(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove all but the first occurrence of each passage of ``window_words`` words, and report what was removed."""
    return remove_repeated_passages(
        load_table(spark, data_dir, "documents"), window_words
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report how many words ``deduplicated_passages`` removes per document, with a checksum of the remaining words."""
    deduped_df = remove_repeated_passages(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), window_words
    )
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' '))"
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score its alignment links by corpus frequency.

    Texts are tokenized once. Token ids are written to ``tokens``, and document counts per id pair to ``link_counts``.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    snapshot_dir = resolve_output_dir(spark, output_dir)
    tokenizers = TokenizerPair(
        os.path.join(model_dir, tokenizer_a), os.path.join(model_dir, tokenizer_b)
    )
    aligned_df = align_tokens(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizers
    )
    checksum = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    tokens_df = write_snapshot(
        aligned_df.selectExpr("doc_id", "a_ids", "b_ids", checksum),
        f"{snapshot_dir}/tokens",
    )
    counts_df = write_snapshot(
        count_links(tokens_df, tokenizers.identity), f"{snapshot_dir}/link_counts"
    )
    return score_links(tokens_df, counts_df, tokenizers.identity).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations with valid roles and no blank or duplicate turns, along with the edits applied."""
    return repair_conversations(load_table(spark, data_dir, "conversations"))


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's faults and report the cost, audit trail and checksum of its minimum-cost repair."""
    return build_repair_report(repaired_conversations(spark, data_dir))


def train_toxicity_model_from_labels(
    spark: SparkSession, data_dir: str, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a deterministic 20% for evaluation."""
    train_labels_df = load_table(spark, data_dir, "labels").where(f"NOT {_HELD_OUT}")
    return train_on_documents(
        load_table(spark, data_dir, "documents"), train_labels_df, max_documents
    )


def load_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the secret key from the file set in the Spark config. If unset, warn and use a publicly known key."""
    if path := spark.conf.get(KEY_FILE_SETTING, None):
        return Path(path).read_bytes()
    warnings.warn(
        f"{KEY_FILE_SETTING} is not set, so anybody can undo the pseudonyms",
        stacklevel=2,
    )
    return _TRIAL_KEY
