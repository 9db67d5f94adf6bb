"""Identify the language of web pages by applying Bayes' rule to their text, markup and URL.

    P(language | page) ∝ P(text | language) * P(declaration | language) * P(language | host)

The last two factors are estimated from the pages themselves: each page contributes its text-only
language probabilities as a soft vote. Priors are smoothed hierarchically: host towards domain,
domain towards suffix, and suffix towards the corpus distribution and the language of the suffix's
country. Each page's prior leaves out its own vote.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.corpus import read_corpus, materialize, text_or_empty
from haulsight.llm.language_text import (
    TextModel,
    text_log_likelihoods,
    train_text_model,
)
from haulsight.llm.web_pages import (
    extract_domain_parts,
    extract_declared_language,
    extract_visible_text,
)
from haulsight.operators.joins import lookup_join
from haulsight.sources.tables import create_local_dataframe

UNDETERMINED = "und"
# Weight of a prior, in pages, relative to the votes at the next more specific level.
PRIOR_PSEUDOCOUNT = 10.0
# Initial weight of the declared language, or of the language of a country-code suffix.
PRIOR_WEIGHT = 0.8
# Country-code TLDs of countries with one dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = train_text_model(read_corpus(spark, data_dir))
    return identify_languages(read_corpus(spark, data_dir, "pages"), model)


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return `page_id`, `lang` and its `confidence` for each row of `pages` (`url`, `html`).

    The output also has `text_lang`, `declared_lang` and `host_lang`, each signal's prediction.

    Missing signals are ignored: null or empty markup, text without letters, a declared language
    unknown to the model, or a null URL. Ties are broken alphabetically, and a model with no
    languages returns "und". Duplicate rows each vote and produce duplicate results. Ids may be
    null or duplicated, and other columns are ignored.
    """
    if not model.languages:
        model = TextModel(
            [UNDETERMINED], np.zeros((len(model.log_probabilities), 1), np.float32)
        )
    languages = model.languages
    html = text_or_empty("html")
    domain_parts = extract_domain_parts(F.col("url"))
    features = pages.select(
        "page_id",
        *(value.alias(level) for level, value in domain_parts.items()),
        extract_declared_language(html).alias("declared_lang"),
        text_log_likelihoods(pages, extract_visible_text(html), model).alias(
            "text_logs"
        ),
    )
    has_text = F.array_min("text_logs") < 0
    features = features.withColumn(
        "text_odds", _relative_likelihoods(F.col("text_logs"))
    )
    vote = _scale_array(
        F.col("text_odds"), has_text.cast("double") / _array_sum(F.col("text_odds"))
    )
    features = materialize(features.withColumn("vote", vote).drop("text_logs"))

    declaration_votes = _sum_votes_by_declaration(features, languages)
    corpus_prior = (declaration_votes.sum(axis=0) + 1) / (
        declaration_votes.sum() + len(languages)
    )
    scored = features.withColumn("prior", _country_prior(corpus_prior, languages))
    for level in domain_parts:
        votes = (
            features.filter(f"{level} != ''").groupBy(level).agg(_sum_votes(languages))
        )
        scored = lookup_join(scored, materialize(votes), level, keys_like=features)
        other_votes = F.zip_with(
            F.coalesce("votes", "vote"), "vote", lambda total, own: total - own
        )
        weights = F.zip_with(
            other_votes, "prior", lambda n, prior: n + PRIOR_PSEUDOCOUNT * prior
        )
        scored = scored.withColumn("prior", weights).drop("votes")
        scored = scored.withColumn(
            "prior", _scale_array(F.col("prior"), 1 / _array_sum(F.col("prior")))
        )

    likelihoods = _estimate_declaration_likelihoods(
        pages.sparkSession, declaration_votes[1:], languages
    )
    declaration_odds = F.coalesce(
        "declaration_odds", F.array_repeat(F.lit(1.0), len(languages))
    )
    scored = scored.join(F.broadcast(likelihoods), "declared_lang", "left")
    odds = _multiply_arrays(
        _multiply_arrays(F.col("text_odds"), F.col("prior")), declaration_odds
    )
    return scored.withColumn("odds", odds).select(
        "page_id",
        _argmax_language("odds", languages).alias("lang"),
        (F.array_max("odds") / _array_sum(F.col("odds"))).alias("confidence"),
        F.when(F.array_max("vote") > 0, _argmax_language("vote", languages)).alias(
            "text_lang"
        ),
        "declared_lang",
        _argmax_language("prior", languages).alias("host_lang"),
    )


def _sum_votes_by_declaration(features: DataFrame, languages: list[str]) -> np.ndarray:
    """Sum votes by declared language. Row 0 is for pages that declare no known language."""
    declared_idx = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared_lang")), F.lit(0)
    )
    votes = np.zeros((len(languages) + 1, len(languages)))
    for row_idx, sums in (
        features.groupBy(declared_idx).agg(_sum_votes(languages)).collect()
    ):
        votes[row_idx] = sums
    return votes


def _estimate_declaration_likelihoods(
    spark: SparkSession, votes: np.ndarray, languages: list[str]
) -> DataFrame:
    """Estimate P(declaration | language), capturing e.g. templates that always declare English."""
    prior = PRIOR_WEIGHT * np.eye(len(languages)) + (1 - PRIOR_WEIGHT) / len(languages)
    weights = votes + PRIOR_PSEUDOCOUNT * prior
    rows = zip(languages, (weights / weights.sum(axis=0)).tolist())
    return create_local_dataframe(
        spark, rows, "declared_lang string, declaration_odds array<double>"
    )


def _country_prior(corpus_prior: np.ndarray, languages: list[str]) -> Column:
    prior = F.lit(corpus_prior.tolist())
    tld = F.substring_index("suffix", ".", -1)
    for i, language in enumerate(languages):
        if language in SUFFIXES_BY_LANGUAGE:
            tld_prior = (1 - PRIOR_WEIGHT) * corpus_prior + PRIOR_WEIGHT * np.eye(
                len(languages)
            )[i]
            matches_tld = tld.isin(*SUFFIXES_BY_LANGUAGE[language])
            prior = F.when(matches_tld, F.lit(tld_prior.tolist())).otherwise(prior)
    return prior


def _sum_votes(languages: list[str]) -> Column:
    return F.array(*(F.sum(F.col("vote")[i]) for i in range(len(languages)))).alias(
        "votes"
    )


def _relative_likelihoods(log_likelihoods: Column) -> Column:
    """Convert log-likelihoods to likelihoods relative to the maximum."""
    max_logs = F.array_repeat(F.array_max(log_likelihoods), F.size(log_likelihoods))
    return F.zip_with(log_likelihoods, max_logs, lambda x, max_log: F.exp(x - max_log))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _scale_array(values: Column, factor: Column) -> Column:
    return _multiply_arrays(values, F.array_repeat(factor, F.size(values)))


def _argmax_language(weights_col: str, languages: list[str]) -> Column:
    return F.lit(languages)[F.array_position(weights_col, F.array_max(weights_col)) - 1]
