import random

import pytest

from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, create_df, settings
from tillcast.llm.queries import URL_RULES
from tillcast.llm.url_rules import judge_urls


def apply_url_rules(spark, urls, rules=URL_RULES, **options):
    pages_df = add_conflicting_columns(
        create_df(spark, urls, "page_id long, url string")
    )
    return judge_urls(
        pages_df,
        create_df(spark, rules, "verdict string, host string, path string"),
        **options,
    )


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/de/" + "x/" * 100_000
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/1619": (
            "example.org",
            "/en/1619",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/\n://org/": ("É.com", "/de/\n://org/", "com/de/", "block"),
        "://com/de": ("com", "/de", None, "allow"),
        f"a://b.com{long_path}": ("b.com", long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [
        *enumerate(cases),
        *enumerate(cases),
        (None, "http://example.org/en/1619"),
        (None, None),
    ]
    assert_rows_equal(
        apply_url_rules(spark, urls), [(page_id, *cases[url]) for page_id, url in urls]
    )


def test_block_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("allow", "a.bc", "/"),
        ("block", "BC", "/xy"),
        ("allow", "d", None),
        ("allow", "d", ""),
    ]
    rules += [
        ("allow", None, "/"),
        (None, "e", "/"),
        ("maybe", "e", "/"),
        ("allow", "", ""),
    ]
    result_df = apply_url_rules(
        spark,
        enumerate(["h://a.bc/xyz", "h://d", "h://e/", None]),
        rules,
        default="block",
    )
    assert_rows_equal(
        result_df.drop("host", "path"),
        [
            (0, "bc/xy", "block"),
            (1, "d", "allow"),
            (2, None, "block"),
            (3, None, "block"),
        ],
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_matches_brute_force_when_hash_prefixes_collide(spark, threshold):
    rng = random.Random(3)

    def random_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 5))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ]
    url_parts = [random_host_and_path() for _ in range(400)]

    def find_expected_match(host, path):
        matches = [
            (
                -len(rule_host + path_prefix),
                verdict == "allow",
                rule_host + path_prefix,
                verdict,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return min(matches)[2:] if matches else (None, "allow")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = apply_url_rules(
            spark,
            enumerate(f"h://{host}{path}" for host, path in url_parts),
            rules,
            prefix_bytes=1,
        )
        assert_rows_equal(
            result_df,
            [
                (page_id, *parts, *find_expected_match(*parts))
                for page_id, parts in enumerate(url_parts)
            ],
        )


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(spark, []).collect() == []
    assert_rows_equal(
        apply_url_rules(spark, [(1, "h://org/")], []), [(1, "org", "/", None, "allow")]
    )
