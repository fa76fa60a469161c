"""Allow and block rules on URLs as a sorted sweep.

A rule names a host and the start of a path; it holds for the host and all of
its subdomains.  With its labels reversed (``www.example.net`` becomes
``net.example.www.``) a host's subdomains are exactly the keys that start with
the host's own key, so the hosts of a rule form one interval of the sorted keys,
and intervals of different rules are nested or disjoint.  URLs and interval ends
are sorted together; while the sweep passes them, window functions keep the stack
of open intervals: the depth is a running sum of openings and closings, and each
level holds the last rule host opened at that depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` and for NULL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", shares: int | None = None) -> DataFrame:
    """``urls`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``urls`` has a column ``url``; any other columns are kept, except that
    columns already called like the new ones are replaced.  ``rules`` has
    ``host``, ``path`` and ``verdict``.  The longest fitting rule wins; of equal
    rules with different verdicts, ``block``.  A URL that no rule fits gets a
    NULL ``rule`` and the ``default`` verdict, as does a NULL URL.  Rules with a
    NULL host or verdict are ignored; a NULL path counts as empty.  Every input
    row, repeated ones too, gives one output row.

    Keys are dealt out by top-level domain and, since one domain may hold most
    URLs, by ``shares`` hashes of the row (as many as shuffle partitions by
    default); each share gets a copy of the domain's rules.
    """
    spark = urls.sparkSession
    shares = shares or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]

    by_host = (
        rules.where("host is not null and verdict is not null")
        .select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host")
        .agg(F.collect_set(F.struct("path", F.concat("host", "path").alias("rule"), "verdict")).alias("rules"))
    )
    levels = by_host.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0

    opening, row, closing = F.lit(0), F.lit(1), F.lit(2)
    key = F.encode(host_key(F.col("host")), "UTF-8")
    # 0xFF sorts after every byte of UTF-8, hence after all keys with this start
    ends = F.array(
        F.struct(key.alias("key"), opening.alias("kind"), F.lit(1).alias("step")),
        F.struct(F.concat(key, F.unhex(F.lit("FF"))).alias("key"), closing.alias("kind"), F.lit(-1).alias("step")),
    )
    domain = F.substring_index("host", ".", -1).alias("domain")
    edges = (
        by_host.select(domain, "rules", F.explode(ends).alias("e"))
        .select("domain", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "e.*", "rules")
    )
    rows = (
        urls.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .select(domain, F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int").alias("share"), key.alias("key"), row.alias("kind"), F.lit(0).alias("step"), "row", "host", "path")
    )
    swept = Window.partitionBy("domain", "share").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    events = rows.unionByName(edges, allowMissingColumns=True).withColumn("depth", F.sum("step").over(swept).cast("int"))
    open_rules = [F.last(F.when((F.col("step") == 1) & (F.col("depth") == n), F.col("rules")), True).over(swept) for n in range(1, levels + 1)]
    stack = F.array(*open_rules) if levels else F.lit(None).cast("array<array<struct<path:string,rule:string,verdict:string>>>")
    fitting = F.filter(F.flatten(F.slice("stack", F.lit(1), F.col("depth"))), lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), (r["verdict"] == "block").alias("block"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (
        events.withColumn("stack", stack)
        .where(F.col("kind") == row)
        .select("row", "host", "path", best.alias("best"))
        .select("row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
