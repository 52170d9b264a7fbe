"""URL filtering by path templates learned per host.

The path segments of a host form a tree, which grows level by level where branches hold enough rated
pages, good and bad. Segments that vary from page to page, such as numbers or rare names, become
wildcards, so that `/en/157370.html` and `/en/204596` share the template `/en/*`. What counts is how
many pages a segment has and how they are rated, not how it is spelled.
Branches whose rate of bad pages does not differ significantly from that of their siblings are
merged and judged together. A template is rejected when most of its rated pages are bad, after
smoothing towards the rate of all pages. Hand-written rules overrule the templates.

Everything is built-in Spark functions. The tree is learned from counts per distinct path, and a path
leaves the work as soon as its branch ends. A host may hold a third of all pages: its paths are dealt
into shares, and its few segments and branches are copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column, hot_keys, look_up

#: A segment stays literal, whatever its ratings, from this share of the pages at its place in the tree.
LITERAL_SHARE = 0.02
#: Standard errors by which a branch must differ from its siblings to be told apart and judged on its own.
DIFFERENT = 2.0
#: Pages that a segment needs to stay literal, and rated pages to be compared with its siblings. A branch
#: with no more rated pages, or with only good or only bad ones, is not divided: the rest becomes `**`.
LEAST_PAGES = 5
#: Rated pages that the overall rate counts for in each template.
PRIOR_PAGES = 10
#: A template is rejected if its smoothed share of bad pages is higher.
MOST_BAD = 0.5
#: Shares into which the paths of one place in the tree are dealt.
SHARES = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, ASCII letters lower-cased, and the path of a url; both empty without `://`."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of the rules that fits, and its verdict; null if none does. A rule such as
    `example.org/fr/` fits its host and all subdomains, where the path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def segments(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def stands_out() -> Column:
    """Whether the share of bad pages among the `rated` of a segment differs significantly from that
    of the rest of its parent's pages, of which `all_rated` and `all_bad` count the whole."""
    rated, rest = F.col("rated"), F.col("all_rated") - F.col("rated")
    gap = F.try_divide("bad", "rated") - F.try_divide(F.col("all_bad") - F.col("bad"), rest)
    rate = F.try_divide("all_bad", "all_rated")
    error = F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1), rated) + F.try_divide(F.lit(1), rest)))
    return F.coalesce((rated >= LEAST_PAGES) & (F.abs(gap) > DIFFERENT * error), F.lit(False))


def for_every_share(few: DataFrame) -> DataFrame:
    return few.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def learn_templates(paths: DataFrame, overall: float) -> DataFrame:
    """(host, path, template, bad_share) for every row of `paths`, which has one row per host and path with
    its pages `n`, how many of them are `rated` and how many `bad`. `bad_share` is the smoothed share of bad
    pages in the branch that the template was merged into; `overall` is the share that smoothing leans to.
    The session needs a checkpoint folder."""
    counts = [F.sum(c).alias(c) for c in ("n", "rated", "bad")]
    depth = F.size(segments(F.col("path")))
    share = F.pmod(F.xxhash64("path"), F.lit(SHARES)).cast("int")
    tree = paths.select("host", "path", "n", "rated", "bad", share.alias("share"), F.array().cast("array<string>").alias("tree"))
    ended = tree.filter(depth == 0)
    tree = tree.filter(depth > 0)
    level = 0
    while not tree.isEmpty():
        tree = tree.withColumn("own", F.get(segments(F.col("path")), F.lit(level)))
        level += 1
        found = tree.groupBy("host", "tree", "own").agg(*counts)
        parents = found.groupBy("host", "tree").agg(
            F.sum("n").alias("all"), F.sum("rated").alias("all_rated"), F.sum("bad").alias("all_bad"))
        parents = parents.filter((F.col("all_rated") > LEAST_PAGES) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_rated")))
        # Segments stay literal that hold a good share of their parent's pages, or whose ratings stand out.
        literal = found.filter(F.col("n") >= LEAST_PAGES).join(parents, ["host", "tree"]).filter(
            (F.col("n") >= LITERAL_SHARE * F.col("all")) | stands_out()).select("host", "tree", "own", F.lit(True).alias("literal"))
        grows = parents.select("host", "tree", F.lit(True).alias("grows"))
        step = F.when(F.col("grows").isNull(), "**").when(F.col("literal"), F.col("own")).otherwise("*")
        # Stored at every level so that plans stay short.
        stepped = tree.join(for_every_share(grows), ["host", "tree", "share"], "left").join(
            for_every_share(literal), ["host", "tree", "own", "share"], "left").select(
            "host", "path", "n", "rated", "bad", "share", F.concat("tree", F.array(step)).alias("tree"),
            (F.col("grows").isNotNull() & (depth > level)).alias("open")).checkpoint()
        ended = ended.unionByName(stepped.filter("not open").drop("open"))
        tree = stepped.filter("open").drop("open")
    above = F.slice("tree", 1, F.greatest(F.size("tree") - 2, F.lit(0))).alias("above")
    branches = ended.groupBy("host", "tree").agg(*counts).select("*", above)
    siblings = branches.groupBy("host", "above").agg(F.sum("rated").alias("all_rated"), F.sum("bad").alias("all_bad"))
    rate = F.try_divide("all_bad", "all_rated")
    spread = F.sqrt(rate * (1 - rate) * F.col("rated"))
    judged = branches.join(siblings, ["host", "above"]).withColumn(
        "own_branch", F.coalesce(F.abs(F.col("bad") - rate * F.col("rated")) > DIFFERENT * spread, F.lit(False)))
    merged = judged.filter(~F.col("own_branch")).groupBy("host", "above").agg(
        F.sum("rated").alias("merged_rated"), F.sum("bad").alias("merged_bad"))
    rated, bad = (F.when(F.col("own_branch"), F.col(c)).otherwise(F.col(f"merged_{c}")) for c in ("rated", "bad"))
    judged = judged.join(merged, ["host", "above"], "left").select(
        "host", "tree", F.concat(F.lit("/"), F.array_join("tree", "/")).alias("template"),
        ((bad + PRIOR_PAGES * overall) / (rated + PRIOR_PAGES)).alias("bad_share"))
    return ended.join(for_every_share(judged), ["host", "tree", "share"]).select("host", "path", "template", "bad_share")


def judge_urls(pages: DataFrame, ratings: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, template, bad_share) per row of `pages`. The verdict is that
    of the longest fitting rule, else `block` for pages of rejected templates, else `allow`.

    `ratings` holds (key, bad) for some pages, `bad` being 0 or 1; a page rated twice is bad if any
    rating says so. Null urls, and those without `://`, have an empty host and path and are judged
    like other pages of one host. Repeated rows and null keys are kept; other columns are ignored."""
    host, path = host_and_path(column(pages, url).cast("string"))
    rule, by_rule = matching_rule(F.col("host"), F.col("path"), rules)
    # A host holds no slash and a path starts with one, so together they still tell both.
    slim = pages.select(column(pages, key).alias("key"), host.alias("host"), path.alias("path")).withColumn("place", F.concat("host", "path"))
    rated = ratings.select(column(ratings, key).alias("key"), column(ratings, "bad").cast("int").alias("bad"))
    rated = rated.dropna().groupBy("key").agg(F.max("bad").alias("bad"))
    overall = rated.agg(F.avg("bad")).first()[0] or 0.0
    paths = slim.join(rated, "key", "left").groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("bad").alias("rated"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).checkpoint()
    learned = learn_templates(paths, overall).select(F.concat("host", "path").alias("place"), "template", "bad_share")
    return look_up(slim, learned, "place", hot_keys(slim, "place")).select(
        "key", "host", "path", rule.alias("rule"),
        F.coalesce(by_rule, F.when(F.col("bad_share") > MOST_BAD, "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share")
