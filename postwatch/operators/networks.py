"""Who reposts whom and what: influence, communities and accounts that act alike.

Influence and communities follow links for a number of rounds. Each round is one join and one
aggregation over the link table. State is written every few rounds, so a lost
executor never costs more than those, and an account that very many repost
is summed per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.session import shared_root

ROUNDS_PER_WRITE = 4


def repost_links(reposts: DataFrame) -> DataFrame:
    """`(user_id, author_id)`: each pair of a reposting account and another account it reposts, once."""
    author = F.col("retweeted_user_id")
    links = reposts.where(F.col("user_id").isNotNull() & author.isNotNull() & (F.col("user_id") != author))
    return links.select("user_id", author.alias("author_id")).distinct()


def influential_authors(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """`(user_id, reposters, influence)` for every account in `links`.

    `influence` is PageRank: it sums to 1, and no account's is off by more than
    `tolerance` of itself. What random jumps and accounts without links give is
    the same for all. So each account's weight is found as 1 plus `damping` times
    what the accounts linking to it pass on, and weights are scaled at the end.
    They only grow from round to round, by less each time; the sum of that growth
    bounds what is still missing anywhere.
    """
    shared_root(links.sparkSession)  # sets the checkpoint folder
    links = links.checkpoint()
    passed_on = F.lit(damping) / F.col("n")
    out = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select("user_id", passed_on.alias("share"))
    weighted = links.join(out, "user_id").checkpoint()
    nodes = links.select("user_id").union(links.select("author_id")).distinct().checkpoint()
    weights, total = nodes.select("user_id", F.lit(1.0).alias("weight")), float(nodes.count())
    while total:
        for _ in range(ROUNDS_PER_WRITE):
            received = weighted.join(weights, "user_id").select(
                F.col("author_id").alias("user_id"), (F.col("share") * F.col("weight")).alias("weight")
            )
            received = received.union(nodes.select("user_id", F.lit(1.0)))
            weights = received.groupBy("user_id").agg(F.sum("weight").alias("weight"))
        weights = weights.checkpoint()
        before, total = total, weights.agg(F.sum("weight")).first()[0]
        # The second bound is the precision of the sum itself.
        if total - before <= max(tolerance * (1 - damping) / damping, 1e-13 * total):
            break
    reposters = links.groupBy(F.col("author_id").alias("user_id")).agg(F.count(F.lit(1)).alias("reposters"))
    return weights.join(reposters, "user_id", "left").select(
        "user_id",
        F.coalesce("reposters", F.lit(0)).cast("long").alias("reposters"),
        (F.col("weight") / F.lit(total or 1.0)).alias("influence"),
    )


def repost_communities(links: DataFrame, rounds: int = 20) -> DataFrame:
    """`(user_id, community, members)` for every account in `links`.

    Every account starts with its own id as label. In each round all take the
    label most frequent among their neighbours' and their own (ties: the smallest),
    whichever way the links point. So the result doesn't depend on how the
    accounts are dealt to tasks.
    """
    shared_root(links.sparkSession)
    both = links.union(links.select("author_id", "user_id")).distinct()
    # Accounts vote for themselves, too.
    voters = both.union(both.select("user_id", "user_id").distinct()).toDF("user_id", "voter").checkpoint()
    labels = voters.select("user_id", F.col("user_id").alias("community")).distinct()
    for done in range(1, rounds + 1):
        votes = voters.join(labels.withColumnRenamed("user_id", "voter"), "voter").groupBy("user_id", "community").count()
        favourite = F.max(F.struct("count", (-F.col("community")).alias("label")))["label"]
        labels = votes.groupBy("user_id").agg((-favourite).alias("community"))
        if done % ROUNDS_PER_WRITE == 0 or done == rounds:
            labels = labels.checkpoint()
    members = labels.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(members, "community").select("user_id", "community", "members")


# Sizes of repost sets are told apart in steps of about a fifth.
SIZE_STEPS = 5


def coordinated_accounts(reposts: DataFrame, similarity: float = 0.5) -> DataFrame:
    """`(user_id, partner_id, common, similarity)` for accounts that repost largely the same posts.

    Two accounts match if the posts that both repost are at least the share
    `similarity` of those that either does. An account's partner is the match with most
    posts in common, then the most similar, then the smallest id. Accounts
    without a match have no row; reposts without an account or original are left out.

    Accounts with equal sets are each other's partners and need no search, so a
    post that very many repost and nothing else makes one set, not pairs. An account whose
    set is its own looks for others by its rarest posts only: with so much in
    common, two sets must share one of those.
    """
    shared_root(reposts.sparkSession)
    pairs = reposts.select("user_id", F.col("retweeted_id").alias("original")).dropna().distinct()
    accounts = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("original")).alias("originals"))
    digest = F.sha2(F.array_join(F.col("originals").cast("array<string>"), ","), 256)
    accounts = accounts.withColumn("set_id", digest).checkpoint()
    first = accounts.groupBy("set_id").agg(F.min("user_id").alias("first"))
    others = accounts.join(first.select(F.col("first").alias("user_id")), "user_id", "left_anti")
    second = others.groupBy("set_id").agg(F.min("user_id").alias("second"))
    # Written, so that Spark can split the accounts of a very common set.
    sets = first.join(second, "set_id", "left").checkpoint()

    equal = accounts.join(sets.where("second IS NOT NULL"), "set_id").select(
        "user_id",
        F.when(F.col("user_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("partner_id"),
        F.size("originals").cast("long").alias("common"),
        F.lit(1.0).alias("similarity"),
    )
    distinct = accounts.join(sets.select(F.col("first").alias("user_id"), F.isnull("second").alias("alone")), "user_id")
    return equal.unionByName(_closest_sets(distinct.select("user_id", "alone", "originals"), similarity))


def _closest_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """The closest match of every set marked `alone` among all `sets`, no two of which are equal."""
    rows = sets.select("user_id", "alone", F.explode("originals").alias("original"))
    spread = rows.groupBy("original").agg(F.count(F.lit(1)).alias("sets")).checkpoint()
    rarest_first = F.array_sort(F.collect_list(F.struct("sets", "original"))).alias("items")
    ordered = rows.join(spread, "original").groupBy("user_id", "alone").agg(rarest_first)
    ordered = ordered.withColumn("n", F.size("items")).checkpoint()

    step = lambda size: F.floor(F.log(size) * SIZE_STEPS).cast("int")
    n, smallest = F.col("n"), F.ceil(F.col("n") * similarity - 1e-9)
    sizes = F.sequence(step(smallest), step(F.floor(n / similarity + 1e-9)))
    # What a match of the other size has in common at least; all but one of those may come last.
    other = F.greatest(F.ceil(F.exp(F.col("other") / SIZE_STEPS) - 1e-6), smallest)
    shared = F.ceil((n + other) * (similarity / (1 + similarity)) - 1e-9)
    keys = (
        ordered.withColumn("other", F.explode(sizes))
        .select("user_id", "alone", step(n).alias("own"), "other", F.explode(F.slice("items", 1, (n - shared + 1).cast("int"))).alias("i"))
        .where("i.sets > 1")
        .select("user_id", "alone", "own", "other", "i.original")
    )
    found = keys.where("alone").drop("alone").join(
        keys.select(F.col("user_id").alias("partner_id"), F.col("own").alias("other"), F.col("other").alias("own"), "original"),
        ["original", "own", "other"],
    )
    found = found.where("user_id != partner_id").select("user_id", "partner_id").distinct()
    items = ordered.select("user_id", F.col("items.original").alias("mine"))
    partners = items.toDF("partner_id", "theirs")
    common = F.size(F.array_intersect("mine", "theirs"))
    compared = found.join(items, "user_id").join(partners, "partner_id").select(
        "user_id", "partner_id", common.cast("long").alias("common"), (F.size("mine") + F.size("theirs")).alias("both")
    )
    compared = compared.withColumn("similarity", F.col("common") / (F.col("both") - F.col("common")))
    best = F.max(F.struct("common", "similarity", (-F.col("partner_id")).alias("last"))).alias("best")
    return (
        compared.where(F.col("similarity") >= similarity)
        .groupBy("user_id")
        .agg(best)
        .select("user_id", (-F.col("best.last")).alias("partner_id"), "best.common", "best.similarity")
    )
