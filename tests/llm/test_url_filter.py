import math
from collections import Counter, defaultdict

import pytest

from riskframe.llm import queries
from riskframe.llm.url_filter import UrlRule, filter_urls
from riskframe.llm.url_models import fit_url_models, log_ratios
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


def make_pages_df(spark, urls, ids=None):
    pages_df = make_df(
        spark, zip(ids or range(len(urls)), urls), page_id="bigint", url="string"
    )
    return with_conflicting_columns(pages_df).repartition(3)


def mean_log_probability(address, examples, order=3):
    def context_char_pairs(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts = defaultdict(Counter)
    for context, char in (
        pair for example in examples for pair in context_char_pairs(example)
    ):
        for start in range(order + 1):
            counts[context[start:]][char] += 1
    log_likelihood = 0
    for context, char in context_char_pairs(address):
        probability = 1 / 256
        for char_counts in filter(
            None, (counts[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (char_counts[char] + len(char_counts) * probability) / (
                char_counts.total() + len(char_counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(address) + 1)


def test_log_ratios_match_reference_witten_bell(spark):
    allowed = ["news.example/a", "new.example/😀", "wiki.example/"]
    blocked = ["bet.example/win", ""]
    examples = (
        [(a, "allow") for a in allowed * 2]
        + [(b, "block") for b in blocked]
        + [("z", None)]
    )
    models = fit_url_models(
        make_df(spark, examples, address="string", verdict="string"), order=3
    )
    addresses = ["news.example/win", "bets.example/😀\n漢", "", "zzz"]
    result_df = log_ratios(make_df(spark, zip(addresses * 2), address="string"), models)
    expected = {
        a: mean_log_probability(a, allowed) - mean_log_probability(a, blocked)
        for a in addresses
    }
    assert dict(result_df.collect()) == pytest.approx(expected)


def test_parses_host_and_path_and_matches_rules(spark):
    expected = {
        "https://A.Example.NET/en/1?x=/y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://org/fr/\nhttp://b.net/": ("org", "/fr/\nhttp://b.net/", "org/fr/", "allow"),
        "http://É.example.com/de/"
        + "é" * 200_000: ("É.example.com", "/de/" + "é" * 200_000),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = collect_by_id(
        filter_urls(make_pages_df(spark, list(expected)), queries.URL_RULES), "page_id"
    )
    for n, expected_values in enumerate(expected.values()):
        assert actual[n][1 : 1 + len(expected_values)] == expected_values
        assert actual[n].verdict in ("allow", "block")


def test_model_classifies_unmatched_urls_despite_class_imbalance(spark):
    def make_url(n, lang, domain):
        return f"https://{generate_text(n, 2, lang).replace(' ', '-')}.{domain}/{generate_text(-n, 3, lang)}"

    urls = [make_url(n, "south" if n % 2 else "north", "test") for n in range(60)]
    urls += [make_url(n, "north", "example") for n in range(100, 700)]
    urls += [make_url(n, "south", "invalid") for n in range(700, 780)]
    rules = [
        UrlRule("allow", "example"),
        UrlRule("allow", "invalid"),
        UrlRule("block", "invalid"),
    ]
    actual = collect_by_id(filter_urls(make_pages_df(spark, urls), rules), "page_id")
    assert [actual[n].verdict for n in range(60)] == ["allow", "block"] * 30
    assert actual[len(urls) - 1].verdict == "block"


def test_allows_unmatched_urls_without_both_training_classes(spark):
    pages_df = make_pages_df(
        spark, ["h://a.test/", "h://a.test/", "h://a.tests/"], ids=[1, 1, None]
    )
    result_df = filter_urls(pages_df, [UrlRule("block", "test")], order=1).select(
        "page_id", "verdict"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "block"),
        (1, "block"),
        (None, "allow"),
    ]
    assert filter_urls(make_pages_df(spark, []), [], order=1).collect() == []
