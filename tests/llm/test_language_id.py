"""Language identification tests. The pages and URLs defined here are synthetic."""

import pytest
from pyspark.sql import functions as F

from haulsight.llm.language_id import identify_languages, page_languages
from haulsight.llm.language_text import train_text_model
from haulsight.llm.web_pages import (
    extract_domain_parts,
    extract_declared_language,
    extract_visible_text,
)
from haulsight.sources.tables import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    make_row,
)
from tests.support import to_multiset, collect_tuples

PAGES = [
    *(
        (n, f"https://news.site.com/{n}", f"<p>{generate_text(n, 40, 'fr')}")
        for n in range(100, 160)
    ),
    *(
        (n, f"https://other.com/{n}", f"<p>{generate_text(n, 40)}")
        for n in range(200, 300)
    ),
    (1, "https://news.site.com/photo", "<img src=x> 2024"),
    (2, "https://shop.site.com/", ""),
    (3, "https://lonely.de/", None),
    (4, None, '<html lang="de-AT">'),
    (
        5,
        "https://news.site.com/",
        f'<html lang="en"><nav>{generate_text(5, 90)}</nav>{generate_text(5, 30, "de")}',
    ),
    (6, "not an address", '<html lang="xx">'),
    (6, "not an address", '<html lang="xx">'),
    (7, "", generate_text(7, 120_000, "de")),
    (None, None, None),
]


def create_pages_df(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit("extra") for name in ("lang", "host", "vote", "prior")}
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        make_row(n, generate_text(-n, 300, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    return train_text_model(
        create_documents_df(spark, labelled_rows + EDGE_CASE_ROWS[:6]),
        bytes_per_language=12_000,
    )


@pytest.fixture(scope="module")
def found(spark, model):
    return identify_languages(create_pages_df(spark, PAGES), model).collect()


@pytest.mark.parametrize(
    ("page_id", "lang"),
    [(1, "fr"), (2, "fr"), (3, "de"), (5, "de"), (6, "en"), (7, "de"), (None, "en")],
    ids=[
        "host",
        "domain",
        "suffix",
        "text over all",
        "unknown tag",
        "long page",
        "corpus",
    ],
)
def test_uses_strongest_available_signal(found, page_id, lang):
    assert {r.lang for r in found if r.page_id == page_id} == {lang}


def test_declared_language_breaks_tie_between_equal_priors(spark, model):
    assert (
        identify_languages(create_pages_df(spark, PAGES[163:164]), model).first().lang
        == "de"
    )


def test_every_row_has_valid_confidence(found):
    assert to_multiset(r.page_id for r in found) == to_multiset(
        page[0] for page in PAGES
    )
    assert all(1 / 3 <= r.confidence <= 1 for r in found)


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    prediction = identify_languages(
        create_pages_df(spark, [(1, "http://a.fr", generate_text(1, 50, "de"))]), model
    ).first()
    assert (prediction.lang, prediction.host_lang) == ("de", "fr")


def test_empty_tables(spark, model):
    assert identify_languages(create_pages_df(spark, []), model).collect() == []
    untrained_model = train_text_model(create_documents_df(spark, []))
    predictions = identify_languages(
        create_pages_df(spark, PAGES[-9:-2]), untrained_model
    ).collect()
    assert {r.lang for r in predictions} == {"und"}


def test_extracts_suffix_domain_and_host_from_url(spark):
    urls = [
        ("HTTPS://me@A.Shop.co.uk.:80/x.de?y",),
        ("example.org",),
        ("//localhost/",),
        (None,),
    ]
    domain_parts_df = create_local_dataframe(spark, urls, "url string").select(
        *extract_domain_parts(F.col("url")).values()
    )
    assert collect_tuples(domain_parts_df) == [
        ("co.uk", "shop.co.uk", "a.shop.co.uk"),
        ("org", "example.org", "example.org"),
        ("localhost",) * 3,
        ("",) * 3,
    ]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    html = [
        (
            "<HTML xml:lang='PT-br'><script>a='</p>'</script>one<!-- no --> &amp; two<style>open",
        ),
        ('<meta content="fr" http-equiv="Content-Language"><p lang="de">1 < 2',),
    ]
    parsed_df = create_local_dataframe(spark, html, "html string").select(
        extract_visible_text(F.col("html")), extract_declared_language(F.col("html"))
    )
    assert [(text.split(), lang) for text, lang in collect_tuples(parsed_df)] == [
        (["one", "two"], "pt"),
        (["1", "<", "2"], "fr"),
    ]


def test_sample_page_predictions_match_declared_languages(spark, medium_dir):
    predictions = page_languages(spark, medium_dir).collect()
    assert (
        sum(r.text_lang == r.lang == r.declared_lang for r in predictions)
        > 0.98 * len(predictions)
        > 0
    )
