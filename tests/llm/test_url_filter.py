import math
import random
from collections import Counter

import pytest

from tests.helpers import executed_plan, collect_as_dict, rows
from tests.llm.helpers import assert_columns_preserved, with_conflicting_columns, words
from tillmark.llm.boosting import BoostingConfig, fit_trees
from tillmark.llm.jobs import URL_RULES, url_verdicts
from tillmark.llm.url_filter import (
    extract_url_features,
    classify_urls,
    label_urls,
    train_url_model,
)
from tillmark.operators.frames import create_local_df


def examples(spark, pairs):
    return create_local_df(spark, pairs, "url string, blocked boolean")


def generate_labelled_url(rng):
    """Return a random (url, blocked) pair. Blocked URLs have a hex host, many query parameters or an .exe extension."""
    host, folder, page = words(rng, 3)
    return rng.choice(
        [
            (f"https://{rng.getrandbits(64):x}.example.com/{page}", True),
            (f"https://{host}.example.com/{folder}?a={page}&b=c&d=e&f=g", True),
            (f"https://{host}.example.org/{folder}/{page}.exe", True),
            (f"https://{host}.example.org/{folder}/{page}.htm", False),
            (f"https://{host}.example.com/{folder}?page={rng.randint(1, 9)}", False),
            (f"https://{host}.example.com/{folder}/{page}", False),
        ]
    )


def test_extracts_lexical_features(spark):
    url = "http://A-1.b.Example.com/x/12.HTML?q=1&r#s?t&u"
    features = extract_url_features(examples(spark, [(url, None)])).first().asDict()
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    expected = {
        **{
            "url_length": 46,
            "host_length": 17,
            "path_length": 10,
            "host_depth": 4,
            "path_depth": 2,
        },
        **{
            "host_hyphens": 1,
            "digit_ratio": 4 / 46,
            "parameters": 2,
            "entropy": pytest.approx(entropy),
        },
        **{"top_level": "com", "domain": "example.com", "extension": "html"},
    }
    assert {name: features[name] for name in expected} == expected


def test_single_stump_uses_best_split_and_newton_step(spark):
    train_df = create_local_df(
        spark,
        [(x % 2, x, int(x >= 20)) for x in range(40)],
        "noise double, x double, label int",
    )
    model = fit_trees(
        train_df,
        ["noise", "x"],
        BoostingConfig(trees=1, depth=1, bins=4, learning_rate=1.0),
    )
    assert model.base == 0 and model.trees[0].splits == {1: ("x", 19.5)}
    assert model.trees[0].values == pytest.approx(
        {1: 0, 2: -10 / (5 + 1), 3: 10 / (5 + 1)}
    )


def test_model_trained_on_bounded_sample_classifies_unseen_urls_without_python_udf_or_shuffle(
    spark,
):
    rng = random.Random(1)
    train_rows, test_rows = (
        [generate_labelled_url(rng) for _ in range(count)] for count in (1500, 400)
    )
    model = train_url_model(
        examples(spark, [*train_rows, (None, True), ("http://example.com", None)]),
        max_examples=1000,
    )
    classified_df = classify_urls(examples(spark, test_rows).coalesce(1), {}, model)
    assert (
        sum(
            (verdict == "block") == blocked
            for verdict, blocked in rows(classified_df, "verdict", "blocked")
        )
        >= 392
    )
    plan = executed_plan(classified_df)
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_rules_handle_edge_case_rows_and_empty_input(spark):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "http://É.example.com/de/\n#x://example.org/fr/",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[("://org/fr/", "org", "/fr/", "org/fr/", "allow")] * 2,
    ]
    model = train_url_model(examples(spark, []))
    urls_df = with_conflicting_columns(
        examples(spark, [(row[0], None) for row in expected]), "host", "entropy"
    )
    classified_df = classify_urls(urls_df, URL_RULES, model)
    assert Counter(
        rows(classified_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(expected)
    assert set(rows(classified_df, "entropy", "block_score")) == {("mine", 0.5)}
    assert_columns_preserved(classified_df)
    assert rows(classify_urls(examples(spark, []), URL_RULES, model), "verdict") == []


def test_labels_urls_by_rules_and_whole_word_host_matches(spark):
    expected = {
        "http://example.net/": True,
        "http://my-ads.example.org/": True,
        "http://roads.example.org/ads": False,
    }
    assert (
        collect_as_dict(
            label_urls(examples(spark, expected.items()), URL_RULES, ["ads"]),
            "url",
            "blocked",
        )
        == expected
    )


def test_job_blocks_spam_hosts_with_no_matching_rule(spark, large_sample):
    unmatched_rows = rows(
        url_verdicts(spark, large_sample).where("rule IS NULL"), "host", "verdict"
    )
    assert sum(
        ("-" in host) == (verdict == "block") for host, verdict in unmatched_rows
    ) > 0.97 * len(unmatched_rows)
    assert {verdict for _, verdict in unmatched_rows} == {"allow", "block"}
