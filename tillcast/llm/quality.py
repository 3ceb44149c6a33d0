"""Score document quality by perplexity under a language model trained on trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.functions.sql import aggregate, with_columns, literal, over
from tillcast.llm.language_model import LanguageModel, train_language_model
from tillcast.llm.likelihoods import compute_log_likelihoods
from tillcast.llm.rows import join_key_table
from tillcast.session import materialize

KEEP_FRACTION = 0.9
HOLDOUT_MODULUS = 10

_BINS_PER_NAT = 1000


def score_quality_against_trusted(
    docs: DataFrame,
    trusted_ids: DataFrame,
    keep_fraction: float = KEEP_FRACTION,
    holdout_modulus: int = HOLDOUT_MODULUS,
) -> DataFrame:
    """Train a language model on the ``docs`` whose ``doc_id`` is in ``trusted_ids``, then run ``score_quality``.

    Training texts get far lower perplexity than equally good unseen texts, so they must not set the thresholds.
    Instead, one in ``holdout_modulus`` trusted texts is held out to represent them, selected by text hash so duplicates
    stay together. The thresholds then reflect the whole corpus as unseen text, however much of it is trusted.
    """
    trusted_keys = trusted_ids.selectExpr("doc_id AS row_key")
    trusted_docs = join_key_table(
        docs.select("doc_id", "text"), "doc_id", trusted_keys, "left_semi"
    )
    with_split = with_columns(
        trusted_docs, is_seen=f"pmod(xxhash64(text), {holdout_modulus}) > 0"
    )
    model = train_language_model(with_split.where("is_seen"))
    return score_quality(
        docs,
        model,
        keep_fraction,
        aggregate(with_split, ["doc_id"], is_seen="any(is_seen)"),
    )


def score_quality(
    docs: DataFrame,
    model: LanguageModel,
    keep_fraction: float = KEEP_FRACTION,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, threshold, keep)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored. ``threshold`` is the ``keep_fraction``
    quantile of perplexity within the language, rounded up by at most 0.1%. Documents at or below the threshold are
    kept. A null ``lang`` is treated as a separate language.

    Null or blank texts have null perplexity, are not kept and are excluded from the quantile. Rows that share a
    ``doc_id`` are pooled, so duplicates get the same metrics as a single row. Rows with a null id are scored
    individually. Empty input gives empty output.

    ``trusted`` has ``(doc_id, is_seen)``. For the quantile, the weight of training documents is transferred to the
    held-out documents of the same language. A language with only training documents has no threshold and keeps them all.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError(
            f"The share to keep must lie above 0 and at most at 1: {keep_fraction}"
        )
    texts = docs.selectExpr("coalesce(doc_id, xxhash64(text)) AS document", "text")
    with_id = docs.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "lang", "doc_id AS document"
    )
    without_id = docs.where("doc_id IS NULL").selectExpr(
        "doc_id", "lang", "xxhash64(text) AS document"
    )
    doc_keys = with_id.union(without_id)
    scores = compute_log_likelihoods(texts, model).join(
        aggregate(doc_keys, ["document"], n_rows="count(*)"), "document"
    )
    scores = scores.selectExpr(
        "document",
        "n_tokens DIV n_rows AS n_tokens",
        "if(n_tokens > n_rows, -log_likelihood / n_tokens, NULL) AS loss",
    )
    scored = materialize(
        with_columns(
            doc_keys.join(materialize(scores), "document"),
            step=f"ceil(loss * {_BINS_PER_NAT})",
        )
    )
    with_split = (
        with_columns(scored, is_seen="boolean(NULL)")
        if trusted is None
        else scored.join(trusted, "doc_id", "left")
    )
    return join_key_table(
        scored,
        "struct(lang)",
        _compute_language_thresholds(with_split, keep_fraction),
        "left",
    ).selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "exp(loss) AS perplexity",
        f"exp(last_step / {_BINS_PER_NAT}) AS threshold",
        "coalesce(step <= last_step, step IS NOT NULL) AS keep",
    )


def _compute_language_thresholds(scored: DataFrame, keep_fraction: float) -> DataFrame:
    """Compute each language's exact quantile bin. Tasks shuffle only a few counts for each of a few thousand bins."""
    count_aggs = {
        "n_seen": "count_if(is_seen)",
        "n_held": "count_if(NOT is_seen)",
        "n_other": "count_if(is_seen IS NULL)",
    }
    histogram = aggregate(
        scored.where("step IS NOT NULL"), ["lang", "step"], **count_aggs
    )
    lang_window = over(["lang"])
    cumulative_window = over(["lang"], "step")
    weighted = with_columns(
        histogram,
        weight=f"n_other + n_held * (1 + sum(n_seen) {lang_window} / greatest(sum(n_held) {lang_window}, 1))",
    )
    cdf = with_columns(
        weighted,
        share=f"try_divide(sum(weight) {cumulative_window}, sum(weight) {lang_window})",
    )
    upper_bins = cdf.where(f"share >= {literal(keep_fraction)}")
    return aggregate(upper_bins, ["struct(lang) AS row_key"], last_step="min(step)")
