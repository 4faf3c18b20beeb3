"""URL verdicts from listed rules and, beyond them, from each host's path templates.

Path segments that vary become wildcards. Templates of a host that differ in one
segment only are merged if their labelled urls agree, and a template is blocked
if the smoothed share of blocked urls among its labelled ones is high. One
without labelled urls joins the others only for a segment that they share and
that sets their labels apart from the rest of the host.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import carried, corpus_table, stored, unpacked

#: Host with path prefix, and the verdict for it and all subdomains.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path after the first `://`; both empty for null or a url without it."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.coalesce(F.regexp_extract(url, parts, 1), F.lit("")), UPPER, LOWER),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of `rules` that fits; null if none does."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, prefix = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith(slash + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(urls: DataFrame, rules: dict[str, str] | None = None, least_share: float = 0.02, most_blocked: float = 0.8,
               strength: float = 5.0, agree: float = 0.2) -> DataFrame:
    """Add `host`, `path`, `rule`, `template` and `verdict` to the rows of `urls` (page_id, url).

    A segment is variable if it has a digit or lies on under `least_share` of
    the host's urls. Templates that differ only in the first literal segment are
    merged if their shares of blocked urls differ by at most `agree`. Shares are
    smoothed with `strength` urls at the overall share; from `most_blocked` on
    the template is blocked. One without labelled urls is so only with merged
    templates that have a further literal segment in common with it, and if the
    host's other labelled urls are blocked less often by more than `agree`. An
    empty url belongs to the empty host's template. Columns of `urls` with a
    result's name are replaced, all others pass through.
    """
    rules = RULES if rules is None else rules
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    host, path = host_and_path(F.col("url"))
    rows = carried(urls, host=host, path=path).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("label", verdicts[F.col("rule")])
    segments = F.array_remove(F.split("path", "/"), "")

    totals = stored(rows.groupBy("host").agg(F.count("*").alias("urls")), "urls")
    steps = rows.select("host", F.posexplode(segments).alias("depth", "segment")).where(~F.col("segment").rlike("[0-9]"))
    usual = steps.groupBy("host", "depth", "segment").agg(F.count("*").alias("n")).join(totals, "host").where(
        F.col("n") >= F.col("urls") * least_share)
    literals = stored(usual.groupBy(F.col("host").alias("site")).agg(F.collect_list(F.struct("depth", "segment")).alias("literals")), "urls")

    def generalise(segment: Column, depth: Column) -> Column:
        literal = F.exists("literals", lambda known: (known["depth"] == depth) & (known["segment"] == segment))
        return F.when(F.coalesce(literal, F.lit(False)), segment).otherwise("*")

    rows = rows.join(literals, F.col("host") == F.col("site"), "left").withColumn(
        "template", F.concat(F.lit("/"), F.array_join(F.transform(segments, generalise), "/"))).drop("site", "literals")

    blocked = F.count(F.when(F.col("label") == "block", 1)).alias("blocked")
    leaves = stored(rows.groupBy(F.col("host").alias("site"), F.col("template").alias("branch")).agg(
        F.count("label").alias("labelled"), blocked), "urls")
    family = F.regexp_replace("branch", r"^((?:/\*)*)/[^/*]+", "$1/+")
    share = F.when(F.col("labelled") > 0, F.col("blocked") / F.col("labelled"))
    merged = leaves.groupBy(F.col("site").alias("of"), family.alias("kin")).agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"),
        (F.coalesce(F.max(share) - F.min(share), F.lit(0.0)) <= agree).alias("alike"))
    merged = stored(merged, "urls")
    hosts = merged.groupBy(F.col("of").alias("home")).agg(
        F.sum("all_labelled").alias("host_labelled"), F.sum("all_blocked").alias("host_blocked"))
    others = F.col("host_labelled") - F.col("all_labelled")
    apart = F.when((F.col("all_labelled") > 0) & (others > 0), F.col("all_blocked") / F.col("all_labelled")
                   - (F.col("host_blocked") - F.col("all_blocked")) / others > agree)
    telling = F.col("kin").rlike(r"^(/\*)*/\+.*/[^/*]") & F.coalesce(apart, F.lit(False))
    merged = merged.join(hosts, F.col("of") == F.col("home")).withColumn("telling", telling)
    overall = leaves.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0

    def impure(bad: Column, all_urls: Column) -> Column:
        return (all_urls > 0) & ((bad + strength * overall) / (all_urls + strength) >= most_blocked)

    judged = leaves.withColumn("family", family).join(
        stored(merged, "urls"), (F.col("site") == F.col("of")) & (F.col("family") == F.col("kin"))).select(
        "site", "branch", (F.when(F.col("alike") & ((F.col("labelled") > 0) | F.col("telling")), impure(F.col("all_blocked"), F.col("all_labelled"))).otherwise(
            impure(F.col("blocked"), F.col("labelled")))).alias("bad"))
    return unpacked(rows.join(stored(judged, "urls"), (F.col("host") == F.col("site")) & (F.col("template") == F.col("branch")), "left").withColumn(
        "verdict", F.coalesce("label", F.when(F.col("bad"), "block").otherwise("allow"))), "host", "path", "rule", "template", "verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    urls = corpus_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(urls).select("page_id", "host", "path", "rule", "verdict")
