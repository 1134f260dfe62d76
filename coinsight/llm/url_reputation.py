"""URL filtering by rules and by a host reputation learned from labelled pages.

Pages with a known outcome give every host a share of bad pages.  Most hosts have
few such pages, so their share is shrunk: the suffix's rate is the prior of its
registered domains, a domain's rate the prior of its hosts.  How strongly follows
from how much the shares differ below one parent (an empirical-Bayes estimate for the
beta-binomial model).  A host without labelled pages is judged by its registered
domain, else by its suffix.  A page is blocked only if the lower bound of the
posterior rate lies above the limit, so hosts of unknown suffixes pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinsight.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    ``rules`` maps texts such as ``example.net/en/`` to ``allow`` or ``block``; a rule
    covers its host, all subdomains, and paths that start with its own.
    """
    name = verdict = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith("/" + prefix)
        name = F.when(fits, rule) if name is None else name.when(fits, rule)
        verdict = F.when(fits, rules[rule]) if verdict is None else verdict.when(fits, rules[rule])
    nothing = F.lit(None).cast("string")
    return (nothing, nothing) if name is None else (name, verdict)


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered: the label before the suffix, with it.

    The suffix is the last label, or two labels such as ``co.uk`` under a country's.
    """
    pattern = r"[^.]+\.((ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
    found = F.regexp_extract(host, pattern, 0)
    return F.when(found == "", host).otherwise(found)


def _strength(level: DataFrame, parent: str | None = None) -> float:
    """How many pages the prior of a level is worth.

    Moment estimate: how far the shares of bad pages spread around the share of their ``parent``,
    beyond what counting alone explains.
    """
    n, bad = F.col("n"), F.col("bad")
    groups = level.where("pages > 0").groupBy(*[parent] if parent else []).agg(
        F.count("*").alias("k"), F.sum("bad").alias("bad"), F.sum("pages").alias("n"),
        F.sum(F.col("pages") * F.col("pages")).alias("n2"), F.sum(bad * bad / F.col("pages")).alias("b2"),
    )
    noise = bad / n * (1 - bad / n)
    excess, free = F.col("b2") - bad * bad / n - (F.col("k") - 1) * noise, noise * (n - F.col("n2") / n)
    sums = groups.where("n > 0").agg(F.sum(excess).alias("excess"), F.sum(free).alias("free")).first()
    spread = sums.excess / sums.free if sums.free else 0
    return min(100.0, max(1.0, 1 / spread - 1)) if spread > 0 else 100.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior bad rate and its spread for each host of ``outcomes`` (host, bad 0 or 1).

    Rows with a null outcome only name a host: without other rows it has the rate of its registered
    domain, else of its suffix, else null, and spreads as much as hosts of one domain do.
    Rows with a null host take no part.
    """
    hosts = outcomes.where("host is not null").groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
    hosts = Scratch(outcomes.sparkSession, "reputation").store(hosts, "hosts")
    suffix = F.regexp_replace("domain", r"^[^.]*\.", "").alias("suffix")
    domains = hosts.groupBy("domain", suffix).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    rate = total.bad / total.pages if total.pages else 0.0

    def posterior(level: DataFrame, name: str, weight: float) -> DataFrame:
        """Shrink each rate to its prior; the variance is that of the rate and what is left of the prior's."""
        size = F.col("pages") + weight
        mean = (F.col("prior") * weight + F.col("bad")) / size
        variance = mean * (1 - mean) / (size + 1) + F.pow(weight / size, F.lit(2)) * F.col("prior_variance")
        return level.select(name, "pages", mean.alias("mean"), variance.alias("variance"))

    def prior(level: DataFrame, name: str) -> DataFrame:
        return level.select(name, F.col("mean").alias("prior"), F.col("variance").alias("prior_variance"))

    known = suffixes.where("pages > 0").select("*", F.lit(rate).alias("prior"), F.lit(0.0).alias("prior_variance"))
    suffixes = posterior(known, "suffix", _strength(suffixes))
    domain_strength, host_strength = _strength(domains, "suffix"), _strength(hosts, "domain")
    domains = posterior(domains.join(prior(suffixes, "suffix"), "suffix", "left"), "domain", domain_strength)
    hosts = posterior(hosts.join(prior(domains, "domain"), "domain"), "host", host_strength)
    return hosts.select("host", "pages", F.col("mean").alias("bad_rate"), F.sqrt("variance").alias("bad_rate_spread"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules: dict[str, str], limit: float = 0.5, z: float = 1.645) -> DataFrame:
    """A verdict for every page: the longest fitting rule's, else the host reputation's.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  A page shows the document whose
    number ends its path; it counts as bad if that document is toxic or of low
    quality.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` (null if
    no page of the host's suffix is labelled).  Null URLs have an empty host and path and are
    allowed; repeated pages are judged once each; extra columns are ignored.
    """
    host, path = url_parts(F.col("url").cast("string"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.col("toxic").isNotNull() | F.col("quality").isNotNull(), 0)
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("number")).agg(F.max(bad).alias("bad")).where("number >= 0 and bad is not null")
    # Pages without a number get negative ones that match nothing and spread over all tasks.
    number = F.expr(r"coalesce(try_cast(regexp_extract(path, '/([0-9]{1,18})([.][a-z]+)?/?$', 1) as bigint), -1 - pmod(xxhash64(page_id), 1000000))")
    outcomes = pages.select("host", number.alias("number")).join(known, "number", "left").select("host", "bad")
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate") - z * F.col("bad_rate_spread") > limit, "block").otherwise("allow")
    judged = pages.join(host_reputation(outcomes), "host", "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, learned).alias("verdict"), "bad_rate")
