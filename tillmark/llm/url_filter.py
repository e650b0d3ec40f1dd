"""Allow or block URLs by rules, and where no rule fits, by boosted trees on their lexical features.

Features, training and scoring use only built-in functions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from tillmark.llm.corpus import quoted
from tillmark.llm.sampling import bounded_sample
from tillmark.operators.frames import create_local_df
from tillmark.storage.workspace import ScratchSpace

ALLOW, BLOCK = "allow", "block"

# From a host and a path prefix, such as "example.com/de/", to ALLOW or BLOCK.
Rules = Mapping[str, str]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
    "entropy": """
        aggregate(
            transform(
                array_remove(array_distinct(split(url, '')), ''),
                symbol -> 1 - length(replace(url, symbol)) / length(url)),
            0D, (bits, share) -> bits - share * log2(share))""",
}

# The endings of a URL. The share of blocked examples with the same ending is a feature for each.
_SUFFIX_EXPRESSIONS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1))",
}

_FEATURES = [*_LEXICAL_FEATURES, *(f"{kind}_rate" for kind in _SUFFIX_EXPRESSIONS)]

# The rate of a rarer suffix would mostly give away the labels of its own examples.
_MIN_SUFFIX_EXAMPLES = 20

_OUTPUT_COLUMNS = ["host", "path", "rule", "verdict", "block_score"]


@dataclass(frozen=True)
class SuffixRates:
    """`(kind, suffix, share of blocked examples)` for the frequent suffixes, and the `overall` share for the rest."""

    known: list[tuple[str, str, float]]
    overall: float

    def added_to(self, described: DataFrame) -> DataFrame:
        """Add the rate of each suffix. The tables are broadcast, as they are smaller than the bounded sample."""
        for kind in _SUFFIX_EXPRESSIONS:
            rows = [(suffix, rate) for of, suffix, rate in self.known if of == kind]
            rates = create_local_df(
                described.sparkSession, rows, f"{kind} string, {kind}_rate double"
            )
            described = described.join(F.broadcast(rates), kind, "left").fillna(
                {f"{kind}_rate": self.overall}
            )
        return described


@dataclass(frozen=True)
class UrlModel:
    suffix_rates: SuffixRates
    trees: BoostedTrees


def extract_url_features(urls: DataFrame) -> DataFrame:
    """Add the host, the path, the lexical features and the suffixes of the `url` column."""
    host, path = _parse_host_and_path()
    parsed = urls.withColumns(
        {"host": host, "path": path, "url": F.coalesce("url", F.lit(""))}
    )
    lexical = {
        name: F.expr(sql).cast("double") for name, sql in _LEXICAL_FEATURES.items()
    }
    return parsed.withColumns(
        lexical | {kind: F.expr(sql) for kind, sql in _SUFFIX_EXPRESSIONS.items()}
    )


def label_urls(
    pages: DataFrame, rules: Rules, blocked_words: Sequence[str]
) -> DataFrame:
    """`(url, blocked)` examples for where none are labelled by hand.

    A URL is blocked if its host holds one of the words or a rule blocks it.
    """
    host, path = _parse_host_and_path()
    has_word = host.rlike(
        f"(?<![a-z])({'|'.join(map(re.escape, blocked_words)) or '(?!)'})(?![a-z])"
    )
    is_ruled_out = _rule_verdict(
        _longest_matching_rule(host, path, rules), rules
    ).eqNullSafe(BLOCK)
    return pages.select("url", (has_word | is_ruled_out).alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Learn from `(url, blocked)` rows, of which at most `max_examples` are used, chosen by a hash of the URL.

    Rows with a null in either column are ignored, and repeated rows count once. Without examples
    the model scores 0.5, which allows.
    """
    usable = labelled.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    with ScratchSpace() as scratch:
        described = scratch.store(
            extract_url_features(bounded_sample(usable, "url", max_examples))
        )
        pairs = ", ".join(f"'{kind}', {kind}" for kind in _SUFFIX_EXPRESSIONS)
        endings = described.selectExpr(
            "label", f"stack({len(_SUFFIX_EXPRESSIONS)}, {pairs}) AS (kind, suffix)"
        )
        shares = endings.groupBy("kind", "suffix").agg(
            F.avg("label"), F.count("*").alias("examples")
        )
        frequent = shares.where(F.col("examples") >= _MIN_SUFFIX_EXAMPLES).drop(
            "examples"
        )
        rates = SuffixRates(
            sorted(map(tuple, frequent.collect())),
            described.agg(F.avg("label")).first()[0] or 0.0,
        )
        return UrlModel(
            rates, fit_trees(rates.added_to(described), _FEATURES, boosting)
        )


def classify_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_score` to a table with a `url` column.

    The host follows the first `://` up to `/`, `?` or `#`, with A to Z in lower case, and the path follows it
    up to `?` or `#`. Both are empty for a URL that is null or has no `://`. A rule fits its host and all its
    subdomains if the path starts with the rule's, and the longest one decides, or of tied ones the first
    by name. Without a rule, a score above `threshold` blocks.

    URLs are read whole. Every row is returned, also repeated ones. An empty table stays empty, and
    columns with the names of results are replaced. Nothing is shuffled.
    """
    carried = F.struct(*map(quoted, pages.drop(*_OUTPUT_COLUMNS).columns))
    described = model.suffix_rates.added_to(
        extract_url_features(pages.select("url", carried.alias("carried")))
    )
    scored = described.withColumns(
        {
            "rule": _longest_matching_rule(F.col("host"), F.col("path"), rules),
            "block_score": model.trees.chance(),
        }
    )
    by_model = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    judged = scored.withColumn(
        "verdict", F.coalesce(_rule_verdict(F.col("rule"), rules), by_model)
    )
    return judged.select("carried.*", *_OUTPUT_COLUMNS)


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _longest_matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    fitting = []
    for rule in sorted(rules, key=lambda each: (-len(each), each)):
        domain, slash, prefix = rule.partition("/")
        fitting.append(
            F.when(
                ((host == domain) | host.endswith(f".{domain}"))
                & path.startswith(slash + prefix),
                rule,
            )
        )
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _rule_verdict(rule: Column, rules: Rules) -> Column:
    blocking = [each for each, verdict in rules.items() if verdict == BLOCK]
    return F.when(rule.isin(blocking), BLOCK).when(rule.isNotNull(), ALLOW)
