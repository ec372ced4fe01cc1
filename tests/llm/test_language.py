"""Language identification tests using synthetic languages and URLs."""

import pytest
from pyspark.sql.functions import regexp_replace

from gatehold.llm import queries
from gatehold.llm.language import LanguageFusion, TextModel
from tests.llm.corpora import by_id, create_df, random_text

PAGE_SCHEMA = "page_id long, url string, html string"
LETTERS = {"de": "abcdefä", "en": "defghij", "fr": "hijklmé"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(1, 3000, alphabet), lang) for lang, alphabet in LETTERS.items()
    ]
    rows += [(None, "en"), ("x", None)]
    return TextModel.fit(create_df(spark, rows, "text string, lang string"))


def page(lang=None, declared=None, count=40):
    lang_attr = f' lang="{declared}"' if declared else ""
    return f"<html{lang_attr}><p>{random_text(9, count, LETTERS[lang]) if lang else ''}</p></html>"


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [(f"http://site{i}.com/", page("en", "en")) for i in range(60)]
    crawl += [(f"http://site{i}.de/", page("de", "de")) for i in range(20)]
    crawl += [("https://www.shop.co.uk/a", page("fr", "fr"))] * 25
    crawl += [("https://de.shop.co.uk/a", page("de"))] * 12
    crawl += [(f"https://other{i}.co.uk/", page("en")) for i in range(50)]
    french = random_text(3, 500, LETTERS["fr"])
    cases = [
        ("http://site1.de/", page("en", "fr"), "en"),
        ("http://new.org/", page(declared="FR-ca"), "fr"),
        ("http://new.org/", '<meta content="de" http-equiv="Content-Language">', "de"),
        ("HTTP://user@DE.shop.co.uk.:80/b", page(), "de"),
        ("http://new.shop.co.uk/", page(), "fr"),
        ("http://new.co.uk/", page(), "en"),
        ("new.de/path", page(declared="xx"), "de"),
        (None, None, "en"),
        (
            "",
            f"<script>{french}</script><nav>{french}</nav>{page('de')}<!-- {french}",
            "de",
        ),
    ]
    rows = [(i, *row[:2]) for i, row in enumerate(cases + crawl)]
    actual = by_id(
        LanguageFusion().identify(create_df(spark, rows, PAGE_SCHEMA), model), "page_id"
    )
    assert [actual[i].lang for i in range(len(cases))] == [case[2] for case in cases]
    assert (actual[3].host, actual[3].text_lang) == ("de.shop.co.uk", None)
    assert actual[0].confidence > 0.99 > actual[4].confidence


def test_preserves_text_in_unclosed_and_custom_tags(spark, model):
    german = random_text(2, 40, LETTERS["de"])
    french = random_text(3, 500, LETTERS["fr"])
    tags = ["nav", "FOOTER", "aside class='side'", "nav-bar", "script-box", "style-box"]
    pages = [f"<{tag}><p>{german}</p>" for tag in tags] + [
        f"<nav-bar>{german}</nav-bar><nav>{french}</nav>",
        f"<nav>{german}<nav>{french}</NAV >",
        f"<nav>{german}<!-- </nav> --><script>'</nav>'</script>",
        f"<aside>{french}<aside>{french}</aside>{french}</aside>{german}",
        f"<footer>{'<b>lmé</b> ' * 50_000}</footer>{german}<style>{french}",
        "<nav>" * 50_000 + german,
    ]
    rows = [(i, None, html) for i, html in enumerate(pages)]
    actual = by_id(
        LanguageFusion().identify(create_df(spark, rows, PAGE_SCHEMA), model), "page_id"
    )
    assert [actual[i].text_lang for i in range(len(pages))] == ["de"] * len(pages)


def test_prior_is_smoothed_over_url_hierarchy(spark, model):
    rows = [(1, "http://a.b.de/", page("de")), (2, "http://a.b.de/", "")]
    prior = 1 / 3
    for _ in ("crawl", "suffix", "domain", "host"):
        prior = (1 + 5 * prior) / (1 + 5)
    actual = by_id(
        LanguageFusion().identify(create_df(spark, rows, PAGE_SCHEMA), model), "page_id"
    )
    assert (actual[2].lang, actual[2].confidence) == (
        "de",
        pytest.approx(prior, abs=1e-6),
    )


def test_handles_malformed_rows_ties_and_column_name_collisions(spark, model):
    long_html = page("de") + page("fr", count=200_000) + "<" * 50_000
    rows = [(None, "://", long_html, "x", 1), (None, "://", long_html, "x", 1)]
    pages = create_df(spark, rows, f"{PAGE_SCHEMA}, lang string, text int")
    assert [row.lang for row in LanguageFusion().identify(pages, model).collect()] == [
        "fr",
        "fr",
    ]
    (tied_row,) = (
        LanguageFusion()
        .identify(create_df(spark, [(1, None, "")], PAGE_SCHEMA), model)
        .collect()
    )
    assert (tied_row.lang, tied_row.confidence) == ("de", 0.333333)


def test_handles_empty_input_and_empty_model(spark, model):
    assert (
        LanguageFusion().identify(create_df(spark, [], PAGE_SCHEMA), model).collect()
        == []
    )
    empty_model = TextModel.fit(create_df(spark, [], "text string, lang string"))
    (row,) = (
        LanguageFusion()
        .identify(create_df(spark, [(1, "a.de", "text")], PAGE_SCHEMA), empty_model)
        .collect()
    )
    assert (row.lang, row.confidence) == ("und", 0)


def test_identifies_sample_pages_without_declared_language(spark, medium_tables):
    expected = by_id(queries.page_languages(spark, medium_tables), "page_id")
    pages = queries.read_corpus_table(spark, medium_tables, "pages")
    undeclared_df = pages.withColumn("html", regexp_replace("html", "<html[^>]*>", ""))
    train_df = queries.read_corpus_table(spark, medium_tables, "documents").filter(
        "doc_id % 10 = 0"
    )
    actual = LanguageFusion().identify(undeclared_df, TextModel.fit(train_df)).collect()
    assert sum(
        row.lang == expected[row.page_id].declared_lang for row in actual
    ) >= 0.98 * len(expected)
