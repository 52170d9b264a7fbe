"""Models over the warehouse: quantity outliers, entity resolution of customers, income-range
imputation and purchase propensity. Each is built from joins and aggregations, so the work is
partitioned by key like the loads are."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.functions.columns import ntz
from sparkvault.plans.build import shared_folder, shared_warehouse
from sparkvault.plans.warehouse import Warehouse
from sparkvault.sources.feeds import Inputs

INCOME_RANGES = ("<25k", "25k-50k", "50k-75k", "75k-100k", ">100k")


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of `value` per `key` (mean of the two middle values for an even count).

    Rows are first counted per (key, value), so a key with many rows costs one row per distinct
    value; a running count over those distinct values finds the middle positions."""
    counted = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_upto", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(key))
    )
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1

    def covers(pos):
        return (F.col("_upto") - F.col("_n") < pos) & (pos <= F.col("_upto"))

    return ranked.groupBy(key).agg(
        F.max(F.when(covers(lo_pos), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi_pos), F.col(value))).alias("_hi"),
        F.max("_total").alias("rows"),
    ).select(key, ((F.col("_lo") + F.col("_hi")) / 2).cast("decimal(12,3)").alias("median"), "rows")


def quantity_outliers(spark: SparkSession, input_dir: str, min_rows: int = 30, factor: int = 10) -> DataFrame:
    """Link rows with a non-positive quantity, or above `factor` times their product's median
    quantity when the product has at least `min_rows` link rows."""
    wh = shared_warehouse(spark, input_dir)
    link = wh.view("link_sales")
    medians = exact_medians(link, "hub_product_id", "quantity")
    flagged = link.join(medians, "hub_product_id").withColumn(
        "kind",
        F.when(F.col("quantity") <= 0, "non_positive")
        .when((F.col("rows") >= min_rows) & (F.col("quantity") > F.col("median") * factor), "high"),
    )
    return flagged.filter(F.col("kind").isNotNull()).select(
        "sales_link_id", "hub_product_id", "quantity", F.col("median").alias("median_quantity"), "kind"
    )


# Entity resolution

@F.pandas_udf(T.StringType())
def _nfc_fold(s):
    """Trim, Unicode NFC-normalise and lower-case text (vectorised over an Arrow batch)."""
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


def match_keys(versions: DataFrame) -> DataFrame:
    """(customer_id, match key) pairs: one per normalised personal id and one per full name,
    birth year and country, taken from every version of the customer."""
    pid = F.upper(F.regexp_replace(F.col("personal_id"), r"[-\s]", ""))
    by_pid = versions.filter(pid.isNotNull() & (pid != "")).select("customer_id", F.concat(F.lit("p:"), pid).alias("match_key"))
    parts = [_nfc_fold(F.col(c)) for c in ("first_name", "last_name", "country")]
    complete = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull() & F.col("year_of_birth").isNotNull()
    by_name = versions.filter(complete).select(
        "customer_id",
        F.concat_ws("\u0001", F.lit("n"), parts[0], parts[1], F.col("year_of_birth").cast("string"), parts[2]).alias("match_key"),
    )
    return by_pid.unionByName(by_name).distinct()


def connected_groups(edges: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) edges: each node gets the
    smallest node id of its component.

    Every round, each node takes the smallest label among itself and its neighbours, then jumps
    to the label of its label (pointer jumping), which shortens long chains quickly. Rounds
    repeat until no label changes, so the result is exact whatever the graph's diameter. Each
    round is checkpointed to keep its lineage one round long."""
    spark = edges.sparkSession
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).withColumnRenamed(
        "src", "node"
    ).checkpoint()
    while True:
        proposed = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy("src").agg(F.min("label").alias("_in"))
            .withColumnRenamed("src", "node")
        )
        spread = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("_in", "label")).alias("label")
        )
        jumped = spread.join(
            spread.select(F.col("node").alias("label"), F.col("label").alias("_via")), "label", "left"
        ).select("node", F.least("label", F.coalesce("_via", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(F.col("label") != F.col("_old"))
        done = not changed.limit(1).collect()
        labels = jumped
        if done:
            return labels


def customer_entity_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group hub customers that are probably one person: customers match when any of their
    versions share a normalised personal id, or full name, birth year and country; matching is
    transitive. Each customer gets the smallest customer_id of its group and the group size.

    Customers sharing a match key are linked to that key's smallest customer id (a star, not all
    pairs), then labels propagate over those links."""
    wh = shared_warehouse(spark, input_dir)
    hub = wh.view("hub_customer").select("hub_customer_id", "customer_id")
    versions = wh.view("sat_customer").join(hub, "hub_customer_id").select(
        "customer_id", F.col("hub_personal_id").alias("personal_id"), F.col("hub_first_name").alias("first_name"),
        F.col("hub_last_name").alias("last_name"), F.col("hub_year_of_birth").alias("year_of_birth"),
        F.col("hub_country").alias("country"),
    )
    keys = match_keys(versions)
    anchors = keys.groupBy("match_key").agg(F.min("customer_id").alias("dst"))
    edges = keys.join(anchors, "match_key").select(F.col("customer_id").alias("src"), "dst")
    labels = connected_groups(edges, shared_folder(spark) + "/sparkvault/rdd-checkpoints")
    resolved = hub.select("customer_id").join(labels.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("entity_id")
    )
    sizes = resolved.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    return resolved.join(sizes, "entity_id").select("customer_id", "entity_id", F.col("entity_size").cast("long"))


# Income-range imputation

def customer_features(wh: Warehouse) -> DataFrame:
    """Current customer attributes and link aggregates, as categorical features."""
    hub = wh.view("hub_customer").select("hub_customer_id", "customer_id")
    current = wh.view("sat_customer").filter("is_current")
    per = wh.view("link_sales").groupBy("hub_customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty"), F.countDistinct("hub_product_id").alias("_products")
    )
    base = hub.join(current, "hub_customer_id").join(per, "hub_customer_id", "left")

    def log_bucket(c):
        return F.coalesce(F.floor(F.log2(F.col(c).cast("double") + 1)).cast("string"), F.lit("none"))

    return base.select(
        "customer_id", F.col("hub_income_range").alias("income_range"),
        F.coalesce(F.lower(F.trim("hub_country")), F.lit("?")).alias("f_country"),
        F.coalesce((F.floor(F.col("hub_year_of_birth") / 5) * 5).cast("string"), F.lit("?")).alias("f_birth"),
        log_bucket("_rows").alias("f_rows"), log_bucket("_qty").alias("f_qty"), log_bucket("_products").alias("f_products"),
    )


FEATURES = ("f_country", "f_birth", "f_rows", "f_qty", "f_products")


def _combinations(customers: DataFrame, *also: str) -> DataFrame:
    """How many customers (`_n`) share each income range and combination of features. Features have few
    values each, so the counts stay small however many customers there are."""
    return customers.groupBy(*also, "income_range", *FEATURES).agg(F.count(F.lit(1)).alias("_n"))


def _naive_bayes(train: DataFrame, score: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes over categorical features, from the counts of `_combinations`: adds to each
    scored row the class with the highest posterior and that posterior as confidence. Rows with the same
    features get the same answer, so each combination is worked out once."""
    classes = train.groupBy("income_range").agg(F.sum("_n").alias("_class_n"))
    n = train.agg(F.sum("_n")).first()[0] or 0
    k = len(INCOME_RANGES)
    logp = classes.select("income_range", F.log((F.col("_class_n") + alpha) / (n + alpha * k)).alias("_lp"))
    values = train.agg(*[F.countDistinct(f).alias(f) for f in FEATURES]).first()
    feats = None
    for f in FEATURES:
        cells = train.groupBy("income_range", F.col(f).alias("value")).agg(F.sum("_n").alias("_c"))
        distinct = values[f] + 1
        part = cells.join(classes, "income_range").select(
            F.lit(f).alias("feature"), "value", "income_range",
            F.log((F.col("_c") + alpha) / (F.col("_class_n") + alpha * distinct)).alias("_l"),
            F.log(alpha / (F.col("_class_n") + alpha * distinct)).alias("_unseen"),
        )
        feats = part if feats is None else feats.unionByName(part)
    unseen = feats.groupBy("feature", "income_range").agg(F.first("_unseen").alias("_unseen"))
    long = score.select(*FEATURES).distinct().select(*FEATURES, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES
    ])).alias("_x")).select(*FEATURES, "_x.feature", "_x.value")
    # Each feature value against each of the five classes.
    grid = long.withColumn("income_range", F.explode(F.array(*[F.lit(c) for c in INCOME_RANGES])))
    scored = (
        grid.join(feats.select("feature", "value", "income_range", "_l"), ["feature", "value", "income_range"], "left")
        .join(F.broadcast(unseen), ["feature", "income_range"], "left")
        .groupBy(*FEATURES, "income_range").agg(F.sum(F.coalesce("_l", "_unseen")).alias("_ll"))
        .join(F.broadcast(logp), "income_range")
        .withColumn("_post", F.col("_ll") + F.col("_lp"))
    )
    w = Window.partitionBy(*FEATURES)
    norm = scored.withColumn("_max", F.max("_post").over(w)).withColumn(
        "_z", F.sum(F.exp(F.col("_post") - F.col("_max"))).over(w)
    )
    best = norm.withColumn("_rank", F.row_number().over(w.orderBy(F.desc("_post"), F.asc("income_range"))))
    answers = best.filter("_rank = 1").select(
        *FEATURES, F.col("income_range").alias("predicted_income_range"), (F.lit(1.0) / F.col("_z")).alias("confidence"),
    )
    return score.join(answers, list(FEATURES))


def _income_split(spark: SparkSession, input_dir: str):
    wh = shared_warehouse(spark, input_dir)
    feats = customer_features(wh).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = feats.filter(F.col("income_range").isin(list(INCOME_RANGES)))
    train = labelled.filter(F.pmod(F.col("customer_id"), F.lit(5)) != 0)
    held_out = labelled.filter(F.pmod(F.col("customer_id"), F.lit(5)) == 0)
    unknown = feats.filter(~F.coalesce(F.col("income_range").isin(list(INCOME_RANGES)), F.lit(False)))
    return train, held_out, unknown


def _majority(train: DataFrame, score: DataFrame) -> DataFrame:
    """Predict the most frequent training class, with its share as confidence."""
    counts = train.groupBy("income_range").agg(F.sum("_n").alias("_n")).collect()
    top = min(counts, key=lambda r: (-r["_n"], r["income_range"]))
    share = top["_n"] / sum(r["_n"] for r in counts)
    return score.withColumns({"predicted_income_range": F.lit(top["income_range"]), "confidence": F.lit(float(share))})


def _accuracy(predicted: DataFrame) -> float:
    """Share of customers whose range was predicted, given predictions for `_combinations`."""
    right = F.sum(F.when(F.col("predicted_income_range") == F.col("income_range"), F.col("_n")).otherwise(0))
    row = predicted.agg(right.alias("right"), F.sum("_n").alias("all")).first()
    return row["right"] / row["all"] if row["all"] else 0.0


def income_model(train: DataFrame):
    """Choose between naive Bayes and the majority class on a validation fold carved out of the
    training customers (by a hash of the id), then return a predictor trained on all of them. It adds
    `predicted_income_range` and `confidence` to rows with features.

    When the features carry no signal the majority class wins, so the model never does worse
    than the baseline on data like its training data."""
    folds = train.withColumn("_check", F.pmod(F.xxhash64("customer_id"), F.lit(4)) == 0)
    counts = _combinations(folds, "_check").persist(StorageLevel.MEMORY_AND_DISK)
    fit, check = counts.filter(~F.col("_check")), counts.filter("_check")
    bayes = _accuracy(_naive_bayes(fit, check))
    baseline = _accuracy(_majority(fit, check))
    if bayes > baseline:
        return lambda score: _naive_bayes(counts, score)
    return lambda score: _majority(counts, score)


def impute_income_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted income range, with a confidence, for current customers whose range is missing
    or not one of the five known ranges."""
    train, _, unknown = _income_split(spark, input_dir)
    return income_model(train)(unknown).select("customer_id", "predicted_income_range", "confidence")


def impute_income_range_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out accuracy of the income-range model next to the majority-class baseline."""
    train, held_out, _ = _income_split(spark, input_dir)
    accuracy = _accuracy(income_model(train)(_combinations(held_out)))
    majority = train.groupBy("income_range").agg(F.count(F.lit(1)).alias("_n")).agg(
        (F.max("_n") / F.sum("_n")).alias("majority_share")
    )
    return majority.select(
        F.lit(accuracy).cast("double").alias("held_out_accuracy"),
        F.col("majority_share").cast("double"),
        F.lit(held_out.count()).cast("long").alias("held_out_customers"),
    )


def purchase_propensity(spark: SparkSession, input_dir: str, half_life_quarters: float = 16.0) -> DataFrame:
    """Likelihood that each current customer buys in the quarter after the last loaded sale."""
    wh = shared_warehouse(spark, input_dir)
    return propensity_scores(wh, wh.published(), half_life_quarters)


def propensity_scores(wh: Warehouse, batches: dict[int, str], half_life_quarters: float = 16.0) -> DataFrame:
    """Purchase likelihood from the warehouse as it stood after the given batches.

    A customer's sales per quarter are averaged over the whole link, a quarter counting half as much
    every `half_life_quarters` back, and drawn towards the average of all customers as if two more
    quarters had been average. At that rate, the chance of at least one sale in a quarter is
    1 - exp(-rate)."""
    link = wh.view("link_sales", batches)

    def q_index(ts):
        return F.year(ts) * 4 + F.quarter(ts)

    ends = link.agg(F.max(q_index("sale_date")).alias("last"), F.min(q_index("sale_date")).alias("first")).first()
    last, first = ends["last"] or 0, ends["first"] or 0
    decay = math.log(2) / half_life_quarters
    per = link.groupBy("hub_customer_id", (F.lit(last) - q_index("sale_date")).alias("_age")).agg(
        F.count("*").alias("_n")).groupBy("hub_customer_id").agg(
        F.sum(F.col("_n") * F.exp(-decay * F.col("_age"))).alias("_w"), F.count("*").alias("active_quarters"),
        F.min("_age").alias("quarters_since_last"),
    )
    quarters = sum(math.exp(-decay * age) for age in range(last - first + 1))
    hub = wh.view("hub_customer", batches).select("hub_customer_id", "customer_id")
    current = wh.view("sat_customer", batches).filter("is_current").select("hub_customer_id")
    scored = hub.join(current, "hub_customer_id").join(per, "hub_customer_id", "left")
    average = (per.agg(F.sum("_w")).first()[0] or 0.0) / max(1, hub.count()) / quarters
    rate = (F.coalesce("_w", F.lit(0.0)) + 2 * average) / (quarters + 2)
    return scored.select(
        "customer_id", (1 - F.exp(-rate)).cast("double").alias("propensity"),
        F.coalesce(F.col("active_quarters"), F.lit(0)).cast("long").alias("active_quarters"),
        F.col("quarters_since_last").cast("int"),
    )


def purchase_propensity_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scores of all customers as of the last batch but one, next to whether they then bought.

    A customer bought if the link, after the last batch, has a sale of theirs between the load
    times of the two batches. Without two published batches there are no rows."""
    wh = shared_warehouse(spark, input_dir)
    published = wh.published()
    if len(published) < 2:
        return spark.createDataFrame([], "customer_id long, score double, bought boolean")
    before, last = sorted(published)[-2:]
    calendar = Inputs(spark, input_dir).calendar()
    known = {b: a for b, a in published.items() if b <= before}
    hub = wh.view("hub_customer", known).select("hub_customer_id", "customer_id")
    buyers = wh.view("link_sales").filter(
        (F.col("sale_date") >= ntz(calendar[before])) & (F.col("sale_date") < ntz(calendar[last]))
    ).select("hub_customer_id").distinct().withColumn("_bought", F.lit(True))
    scores = propensity_scores(wh, known).select("customer_id", F.col("propensity").alias("score"))
    return hub.join(scores, "customer_id", "left").join(buyers, "hub_customer_id", "left").select(
        "customer_id", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("_bought", F.lit(False)).alias("bought"))


def ranking_quality(judged: DataFrame, score: str = "score", outcome: str = "bought") -> float | None:
    """The chance that a random row with the outcome has a higher score than a random row without,
    ties counting half; null unless there are both kinds."""
    per = judged.groupBy(F.round(score, 6).alias("s")).agg(
        F.count_if(outcome).alias("yes"), F.count_if(~F.col(outcome)).alias("no")).toPandas().sort_values("s")
    below = per["no"].cumsum() - per["no"]
    pairs = int(per["yes"].sum()) * int(per["no"].sum())
    return float((per["yes"] * (below + per["no"] / 2)).sum() / pairs) if pairs else None


# Flagged quantities stated in SQL (every batch published).

def _outliers_sql() -> str:
    from sparkvault.plans.build import LINK_ROWS_SQL, WAREHOUSE_CTES

    return WAREHOUSE_CTES + "," + LINK_ROWS_SQL + """,
  med AS (SELECT hub_product_id, CAST(median(CAST(quantity AS DOUBLE)) AS DECIMAL(12,3)) AS m, count(*) AS n
          FROM link GROUP BY hub_product_id)
SELECT l.sales_link_id, l.hub_product_id, l.quantity, m.m AS median_quantity,
       CASE WHEN l.quantity <= 0 THEN 'non_positive' ELSE 'high' END AS kind
FROM link l JOIN med m USING (hub_product_id)
WHERE l.quantity <= 0 OR (m.n >= 30 AND l.quantity > 10 * m.m)"""


QUANTITY_OUTLIERS_SQL = _outliers_sql()


def _entity_groups_sql() -> str:
    from sparkvault.plans.history import CUSTOMER_SATELLITE_CTES, with_satellites

    return with_satellites(CUSTOMER_SATELLITE_CTES) + r""",
  versions AS (SELECT h.customer_id, v.* FROM sc_versions v JOIN hub_c h USING (hub_customer_id)),
  match_keys AS (
    SELECT customer_id, 'p:' || upper(regexp_replace(hub_personal_id, '[-\s]', '', 'g')) AS k
    FROM versions WHERE upper(regexp_replace(hub_personal_id, '[-\s]', '', 'g')) <> ''
    UNION
    SELECT customer_id, 'n:' || lower(nfc_normalize(trim(hub_first_name))) || chr(1) || lower(nfc_normalize(trim(hub_last_name)))
                        || chr(1) || CAST(hub_year_of_birth AS VARCHAR) || chr(1) || lower(nfc_normalize(trim(hub_country)))
    FROM versions
    WHERE hub_first_name IS NOT NULL AND hub_last_name IS NOT NULL AND hub_year_of_birth IS NOT NULL
      AND hub_country IS NOT NULL),
  edges AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM match_keys a JOIN match_keys b USING (k)),
  reach(node, label) AS (
    SELECT customer_id, customer_id FROM hub_c
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node),
  entity AS (SELECT node AS customer_id, min(label) AS entity_id FROM reach GROUP BY node)
SELECT customer_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM entity"""


ENTITY_GROUPS_SQL = _entity_groups_sql()
