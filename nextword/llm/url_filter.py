"""URL filter from host reputations learned from labelled pages.

A host's share of good pages is estimated from its own labelled pages and a prior
taken from its registered domain, whose prior comes from its suffix, whose prior is
the mean of all labelled pages. Each level is a beta-binomial: ``strength`` pages'
worth of the level above is added to the counts. The strengths are fitted to the
data from how much the shares of a level's members spread. A host is blocked when even the
upper bound of its estimate stays below what is accepted; rules written by hand
come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import settle
from nextword.sources.tables import read_table

# (verdict, host and path): the rule holds for the host, its subdomains and paths starting with its path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Second-level names under which sites register in country domains, and countries that have them.
SECOND_LEVEL = {
    "ac": "at cn id il in ir jp ke kr nz rs th tz ug uk za zw", "co": "at cr hu id il in ir jp ke kr mz nz rs th tz ug uk uz ve za zm zw",
    "com": "ar au bd bo br cn co cy do ec eg es gh gr gt hk hn kh kw lb lk mm mt mx my na ng ni np om pa pe ph pk pl pr pt py qa ro sa sg sv tr tw ua uy ve vn",
    "edu": "ar au bd br cn co ec eg gr hk in mx my ng pe ph pk pl sa sg tr tw ua vn", "gov": "ar au bd br cn co eg gr hk il in my ng ph pk pl sa sg tr tw ua uk vn za",
    "net": "ar au br cn co in my nz pk pl tr tw ua uk vn za", "org": "ar au bd br cn co eg es gr hk il in mx my ng nz pe ph pk pl pt sa sg tr tw ua uk vn za",
    "go": "id jp ke kr th tz ug", "or": "at id jp ke kr th tz ug", "ne": "jp ke kr tz ug", "me": "uk", "ltd": "uk", "plc": "uk", "gob": "ar es mx pe", "govt": "nz",
}
PUBLIC_SUFFIXES = tuple(f"{name}.{country}" for name, countries in SECOND_LEVEL.items() for country in countries.split())
ACCEPTED_SHARE = 0.5
BOUND_DEVIATIONS = 1.645


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _shrink(members: DataFrame) -> DataFrame:
    """Beta-binomial estimates of ``members`` (``n`` labelled pages, ``k`` good ones, ``prior``): ``mean, weight``.

    The prior's strength follows from how far the members' shares spread beyond
    what counting alone explains; it is worth 1 to 99 pages.
    """
    prior, n = F.col("prior"), F.col("n")
    noise = prior * (1 - prior)
    excess = F.sum(n * F.pow(F.col("k") / n - prior, 2) - noise) / F.nullif(F.sum(noise * (n - 1)), F.lit(0.0))
    overlap = F.least(F.greatest(F.coalesce(members.where("n > 0").agg(excess).scalar(), F.lit(0.01)), F.lit(0.01)), F.lit(0.5))
    fitted = members.select("*", (1 / overlap - 1).alias("strength"))
    weight = F.col("n") + F.col("strength")
    return fitted.select("*", ((F.col("k") + F.col("strength") * prior) / weight).alias("mean"), weight.alias("weight"))


def with_domain(hosts: DataFrame) -> DataFrame:
    """Adds each host's ``suffix``, one name or a listed pair, and ``domain``, the suffix and one name more; without the port."""
    name = F.regexp_replace("host", r":[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    pair = two.isin(*PUBLIC_SUFFIXES)
    return hosts.select(
        "*", F.when(pair, F.substring_index(name, ".", -3)).otherwise(two).alias("domain"),
        F.when(pair, two).otherwise(F.substring_index(name, ".", -1)).alias("suffix"),
    )


def reputations(outcomes: DataFrame) -> DataFrame:
    """Estimated share of good pages per host, from rows of ``host, good`` (1, 0 or null for unlabelled pages).

    Returns ``host, mean, upper``. Hosts of one registered
    domain share its reputation.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    # Stored, as every level is fitted to these counts.
    hosts = settle(with_domain(hosts))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    share = suffixes.agg((F.sum("k") + 1) / (F.sum("n") + 2)).scalar()
    of_suffix = _shrink(suffixes.select("*", share.alias("prior"))).select("suffix", F.col("mean").alias("prior"))
    of_domain = _shrink(domains.join(of_suffix, "suffix")).select("domain", F.col("mean").alias("prior"))
    of_host = _shrink(hosts.join(of_domain, "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return of_host.select("host", "mean", (F.col("mean") + BOUND_DEVIATIONS * deviation).alias("upper"))


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, accepted: float = ACCEPTED_SHARE
) -> DataFrame:
    """Allow or block every page by its URL; one row per input row.

    Returns ``page_id, host, path, rule, verdict, good_share, upper_bound``. A rule
    decides if one fits, else the host's reputation. ``labels`` (``doc_id, quality,
    toxic``) carry page identifiers; a page is good if its quality is 1 and it isn't
    toxic. A null URL or one without ``://`` has an empty host and path, which form a
    host like any other. An empty table gives no rows; other columns are ignored.
    """
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    outcome = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("page_id")).agg(F.min(good).alias("good"))
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = reputations(parts.join(outcome, "page_id", "left").select("host", "good"))
    judged = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("fit")).join(known, "host")
    learned = F.when(F.col("upper") < accepted, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"),
        F.col("mean").alias("good_share"), F.col("upper").alias("upper_bound"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page allowed or blocked by its URL."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url")
    return judge_urls(pages, read_table(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))
