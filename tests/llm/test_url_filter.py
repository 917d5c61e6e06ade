"""Test URL rule matching, the language models against a reference, and classification of unmatched URLs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cohortforge.llm import url_filter
from cohortforge.llm.queries import URL_RULES
from cohortforge.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows

LONG_PATH = "/" + "a😀" * 50_000
# URL -> (host, path, rule, verdict). Unmatched URLs are allowed because the model has too few examples to block them.
URL_CASES = {
    "http://A.Example.NET/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://example.net?/en/": ("example.net", "", None, ALLOW),
    "://net/": ("net", "/", "net/", BLOCK),
    "x://Ä.org:80/fr/\n#://net/": ("Ä.org:80", "/fr/\n", None, ALLOW),
    f"http://b.net{LONG_PATH}": ("b.net", LONG_PATH, "net/", BLOCK),
    "example.com/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_pages_df(spark, rows):
    return create_documents_df(spark, rows, key="page_id", text="url")


def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(URL_CASES), *((None, url) for url in URL_CASES)] * 2
    result_df = filter_urls(create_pages_df(spark, rows), URL_RULES, block_above=0.99)
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"),
        [(page_id, *URL_CASES[url]) for page_id, url in rows],
    )


def test_allows_all_urls_without_rules(spark):
    result_df = filter_urls(create_pages_df(spark, [(1, "http://a.example/")]), [])
    assert_same_rows(result_df, [(1, "a.example", "/", None, ALLOW, 0.0, None)])


def test_log_ratios_match_reference_witten_bell_models(spark):
    rng = random.Random(1)
    examples = [
        (verdict, "".join(rng.choices(alphabet, k=3)))
        for verdict, alphabet in [(ALLOW, "aab😀"), (BLOCK, "abbc")] * 40
    ]
    transitions = defaultdict(Counter)
    for verdict, ngram in examples:
        for start in range(3):
            transitions[verdict, ngram[start:2]][ngram[2]] += 1

    def compute_likelihood(verdict, ngram):
        estimate = 1 / 256
        for counts in (transitions[verdict, ngram[start:2]] for start in (2, 1, 0)):
            if counts.total() >= 3:
                estimate = (counts[ngram[2]] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    ngrams = {"".join(rng.choices("abcd😀", k=3)) for _ in range(200)}
    counts_df = url_filter.count_transitions(
        spark.createDataFrame(examples, "verdict string, gram string"), order=2
    )
    ratios_df = url_filter.compute_log_ratios(
        spark.createDataFrame(zip(ngrams), "gram string"),
        counts_df,
        2,
        min_context_count=3,
    )
    assert_same_rows(
        ratios_df,
        [
            (
                ngram,
                math.log(
                    compute_likelihood(BLOCK, ngram) / compute_likelihood(ALLOW, ngram)
                ),
            )
            for ngram in ngrams
        ],
    )


@pytest.mark.parametrize("by_rules", [True, False], ids=["from rules", "from examples"])
def test_classifier_generalizes_to_unlisted_hosts(spark, by_rules):
    rng = random.Random(2)
    words = {
        ALLOW: ["library", "research", "museum", "school", "garden"],
        BLOCK: ["casino", "jackpot", "xxl", "win4u", "pillz"],
    }

    def generate_url(verdict, tld):
        name = "-".join(rng.sample(words[verdict], 2))
        return f"https://{name}.{tld}/{rng.choice(words[verdict])}/{rng.randrange(999)}"

    train_rows = [
        (verdict, generate_url(verdict, tld))
        for verdict, tld in [(ALLOW, "example"), (BLOCK, "invalid")] * 150
    ]
    expected_verdicts = [ALLOW, BLOCK] * 50
    test_rows = [
        (page_id, generate_url(verdict, "test"))
        for page_id, verdict in enumerate(expected_verdicts)
    ]
    if by_rules:
        rules = [UrlRule(ALLOW, "example", ""), UrlRule(BLOCK, "invalid", "")]
        result_df = filter_urls(
            create_pages_df(spark, [(None, url) for _, url in train_rows] + test_rows),
            rules,
        )
    else:
        result_df = filter_urls(
            create_pages_df(spark, test_rows),
            [],
            spark.createDataFrame(train_rows, "verdict string, url string"),
        )
    predictions = result_df.filter("rule IS NULL").collect()
    assert_same_rows(
        [(row.page_id, row.verdict) for row in predictions],
        enumerate(expected_verdicts),
    )
    assert (
        sum(
            (row.block_probability - (row.verdict == BLOCK)) ** 2 for row in predictions
        )
        / len(predictions)
        < 0.02
    )


def test_path_block_rule_generalizes_to_other_hosts_without_blocking_its_host(spark):
    rules = [
        UrlRule(BLOCK, "marketplace.example", "/casino-jackpot/"),
        UrlRule(ALLOW, "library.invalid", "/"),
    ]
    prefix_verdicts = {
        "marketplace.example/casino-jackpot": BLOCK,
        "marketplace.example/garden": ALLOW,
        "library.invalid/books": ALLOW,
        "x.test/casino-jackpot": BLOCK,
    }
    urls = [
        (f"https://{prefix}/{page}", verdict)
        for prefix, verdict in prefix_verdicts.items()
        for page in range(60)
    ]
    result_df = filter_urls(
        create_pages_df(spark, enumerate(url for url, _ in urls)), rules
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        enumerate(verdict for _, verdict in urls),
    )


def test_suspect_words_generalize_to_unlisted_spellings(spark):
    host_verdicts = {
        "poker-jackpot.test": BLOCK,
        "pokerjackpot.test": BLOCK,
        "library.invalid": ALLOW,
        "library.x": ALLOW,
    }
    urls = [
        (f"https://{host}/{page}", verdict)
        for host, verdict in host_verdicts.items()
        for page in range(60)
    ]
    pages_df = create_pages_df(spark, enumerate(url for url, _ in urls))
    result_df = filter_urls(
        pages_df, [UrlRule(ALLOW, "invalid", "/")], suspect_words=["poker"]
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        enumerate(verdict for _, verdict in urls),
    )
