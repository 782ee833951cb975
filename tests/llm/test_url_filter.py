from __future__ import annotations

import random
from collections import Counter
from urllib.parse import urljoin, urlsplit

import pytest

from orderloom.llm.queries import URL_RULES, url_verdicts
from orderloom.llm.url_filter import (
    extract_url_aliases,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.support import (
    collect_multiset,
    find_component_min_ids,
    table,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows

ALIASES_SCHEMA = "source string, target string"


def brute_force_verdicts(urls, rules, edges):
    """Return (host, path, rule, verdict, blocking alias) per URL. Edges are pairs of URL indices."""
    parsed_urls = [(parts.netloc.lower(), parts.path) for parts in map(urlsplit, urls)]
    best_rules = []
    for host, path in parsed_urls:
        matching_rules = [
            (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        best_rules.append(max(matching_rules, default=(0, 0, None, None))[2:])
    components = find_component_min_ids(range(len(urls)), edges)
    results = []
    blocked = [
        (c, "".join(p))
        for c, p, rule in zip(components, parsed_urls, best_rules)
        if rule[1] == "block"
    ]
    for component, parsed_url, (rule, verdict) in zip(
        components, parsed_urls, best_rules
    ):
        alias = (
            None
            if rule
            else min((url for c, url in blocked if c == component), default=None)
        )
        results.append(
            (*parsed_url, rule, verdict or ("block" if alias else "allow"), alias)
        )
    return results


@pytest.mark.parametrize("seed", range(2))
def test_verdicts_match_brute_force_on_random_rules_and_graphs(spark, seed):
    rng = random.Random(seed)

    def make_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    deep_domain = "a." * 200 + "b"
    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(1)) for _ in range(14)
    ]
    rules.append(("block", deep_domain, ""))
    urls = sorted(
        {"http://" + "".join(make_host_and_path(2)) for _ in range(300)}
        | {f"http://x.{deep_domain}/"}
    )
    edges = [rng.sample(range(len(urls)), 2) for _ in range(90)]
    aliases_df = table(
        spark, ALIASES_SCHEMA, [(urls[src], urls[dst]) for src, dst in edges]
    )
    verdicts_df = apply_url_rules(
        table(spark, "url string", zip(urls)), create_rules_df(spark, rules), aliases_df
    )
    expected = brute_force_verdicts(urls, rules, edges)
    assert collect_multiset(verdicts_df.drop("url")) == Counter(expected)
    assert any(row[-1] for row in expected)


def test_verdicts_match_brute_force_on_sample_data(spark):
    pages = read_table_rows(get_input_data_dir("sf0.01"), "pages")
    verdicts = brute_force_verdicts([page["url"] for page in pages], URL_RULES, [])
    expected = [(page["page_id"], *verdict) for page, verdict in zip(pages, verdicts)]
    assert collect_multiset(
        url_verdicts(spark, get_input_data_dir("sf0.01"))
    ) == Counter(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/a", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "ftp://example.com/de/\n://",
            "example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://tie.test/a", "tie.test", "/a", "tie.test/a", "allow"),
        ("http://" + "a." * 5_000 + "net/", "a." * 5_000 + "net", "/", "net/", "block"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/a", "://")],
        *[("http://hot.net/a", "hot.net", "/a", "net/", "block")] * 40,
    ]
    extra_rules = [
        ("block", "tie.test", "/a"),
        ("allow", "TIE.test", "/a"),
        ("block", None, "/"),
    ]
    rules_df = create_rules_df(
        spark, [*URL_RULES, *extra_rules, (None, "com", None), *URL_RULES]
    )
    pages_df = with_conflicting_columns(
        table(spark, "url string, host int", [r[:1] for r in expected])
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, table(spark, ALIASES_SCHEMA, []))
    assert collect_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert collect_multiset(verdicts_df, "node", "best") == {
        ("mine", "mine"): len(expected)
    }


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [f"http://hop.test/{i}" for i in range(12)]
    aliases = [
        *zip(chain, [*chain[1:], "https://bad.net/x"]),
        (chain[5], chain[0]),
        ("http://mirror.test/", "http://bad.net/y"),
        ("http://bad.net/y", "http://example.net/en/y"),
        ("http://a.test/", "http://b.test/"),
        (None, "http://bad.net/x"),
        ("http://alone.test/", None),
    ]
    expected = [
        *[(url, "block", "bad.net/x") for url in (*chain, "https://HOP.test/3#top")],
        ("http://bad.net/y", "block", None),
        ("http://example.net/en/y", "allow", None),
        *[(f"http://{name}.test/", "allow", None) for name in ("a", "alone")],
        ("http://mirror.test/", "block", "bad.net/y"),
        (None, "allow", None),
    ]
    pages_df = table(spark, "url string", [row[:1] for row in expected])
    verdicts_df = apply_url_rules(
        pages_df,
        create_rules_df(spark, URL_RULES),
        table(spark, ALIASES_SCHEMA, aliases),
    )
    assert collect_multiset(verdicts_df, "url", "verdict", "blocked_as") == Counter(
        expected
    )


def test_extracts_aliases_from_html(spark):
    targets = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK HREF='/top' REL=canonical />": "http://a.test/top",
        '<link rel="canonical" href="../up/./z">': "http://a.test/one/up/z",
        '<link rel="canonical" href="//c.test/">': "http://c.test/",
        '<meta content="0; URL=next" http-equiv="Refresh">': "http://a.test/one/two/next",
    }
    html_without_aliases = [
        None,
        '<!-- <link rel="canonical" href="/no"> -->',
        '<meta http-equiv="refresh" content="30"><link rel="icon" href="/canonical">',
    ]
    rows = [
        ("http://a.test/one/two/page", html)
        for html in [*targets, *html_without_aliases]
    ]
    aliases_df = extract_url_aliases(table(spark, "url string, html string", rows))
    assert collect_multiset(aliases_df, "target") == Counter(
        (target,) for target in targets.values()
    )


def test_resolves_relative_links_with_any_number_of_dot_segments(spark):
    base_url = (
        "http://a.test/" + "".join(f"{depth}/" for depth in range(20)) + "page?q=1"
    )
    links = [
        ".",
        "..",
        "/",
        "/..",
        "x/.",
        "x/..?a=/./b/../c",
        "..x/y..",
        "./x#/../y",
        "?z",
    ]
    links += ["../" * levels + "x" for levels in (1, 9, 20, 50)]
    rows = [(base_url, f'<link rel="canonical" href="{link}">') for link in links]
    aliases_df = extract_url_aliases(table(spark, "url string, html string", rows))
    assert collect_multiset(aliases_df, "target") == Counter(
        (urljoin(base_url, link),) for link in links
    )
