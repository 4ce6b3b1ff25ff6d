"""Graph jobs on Spark: referral chains by pointer jumping, connected
components by star contraction and identity clusters built on them.  Each
round is a few joins and aggregations; its result is written to the
checkpoint folder so the plan (and recomputation after a lost executor)
stays one step long.  Rounds go on until nothing changes; their number grows
with the logarithm of the longest chain, not with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.session import discard, materialize


def referral_parents(invites: DataFrame, accounts: DataFrame) -> DataFrame:
    """Who referred each account: an invite to its address (trimmed,
    lower-cased) sent before it was created, by an account created before
    it; the earliest invite wins, ties to the lowest invite id."""
    inv = (invites.where(F.col("sent_to_email").isNotNull())
           .select("invite_id", F.col("referrer_internal_user_id").alias("parent_user_id"), "sent_at",
                   F.lower(F.trim(F.col("sent_to_email"))).alias("k")))
    acc = (accounts.where(F.col("email").isNotNull())
           .select(F.col("internal_user_id").alias("user_id"), "created_at", F.lower(F.trim(F.col("email"))).alias("k")))
    ref_created = accounts.select(F.col("internal_user_id").alias("parent_user_id"),
                                  F.col("created_at").alias("parent_created_at"))
    cand = (inv.join(acc, "k").where(F.col("sent_at") < F.col("created_at"))
            .join(ref_created, "parent_user_id").where(F.col("parent_created_at") < F.col("created_at")))
    return (cand.groupBy("user_id")
            .agg(F.min_by("parent_user_id", F.struct("sent_at", "invite_id")).alias("parent_user_id")))


def referral_chains(invites: DataFrame, accounts: DataFrame) -> DataFrame:
    """Parent, root and depth of every referred account.

    Pointer jumping: each round replaces a pointer by its target's pointer
    and adds the distances, so after round ``r`` every pointer spans up to
    ``2^r`` steps.  Chains end because creation times fall along them.
    """
    parents = materialize(referral_parents(invites, accounts), "referral-parents")
    state = parents.select("user_id", "parent_user_id", F.col("parent_user_id").alias("anc"), F.lit(1).alias("depth"))
    while True:
        jumps = (state.join(state.select(F.col("user_id").alias("anc2"), F.col("anc").alias("anc_of_anc"),
                                    F.col("depth").alias("d2")), F.col("anc") == F.col("anc2"), "left"))
        moved = jumps.where(F.col("anc_of_anc").isNotNull()).limit(1).count() > 0
        state = materialize(jumps.select(
            "user_id", "parent_user_id",
            F.coalesce("anc_of_anc", "anc").alias("anc"),
            (F.col("depth") + F.coalesce("d2", F.lit(0))).alias("depth")), "referral-chains")
        if not moved:
            break
    return state.select("user_id", "parent_user_id", F.col("anc").alias("root_user_id"), F.col("depth").cast("int"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node named by ``edges (a, b)``, the
    component being its smallest reachable node.

    Alternates two star operations until the edges stay as they are: each
    node's larger neighbours are hung on its smallest neighbour, then each
    node with its smaller neighbours on the smallest of them.  A chain of
    ``n`` nodes takes a number of rounds that grows with ``log n``.  The
    minima are partial aggregations and the join back can be split, so a
    hub's neighbours never meet in one task.
    """
    pairs = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    pairs = materialize(pairs, "component-edges")
    seen = _fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = (both.join(least, "hi").where(F.col("lo") > F.col("hi"))
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())
        large = materialize(large, "component-large")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").select(F.explode(F.array("lo", "hi")).alias("hi"), F.col("m").alias("lo"))
                 .where(F.col("hi") != F.col("lo")).distinct())
        small = materialize(small, "component-small")
        discard(pairs, large)
        pairs, before, seen = small, seen, _fingerprint(small)
        if seen == before:
            break
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _fingerprint(pairs: DataFrame):
    """Equal for equal sets of pairs: their number and a sum of hashes."""
    return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Accounts linked through a shared e-mail (trimmed, lower-cased),
    external id or prospect id, grouped transitively; clusters of two or
    more, labelled by their smallest account id.

    Every account is linked to the smallest account that holds the same
    identifier value, so a value shared by very many accounts gives one link
    per account.
    """
    a = accounts.select(F.col("internal_user_id").alias("user_id"),
                        F.lower(F.trim(F.col("email"))).alias("email"), "external_id",
                        F.col("internal_marketing_prospect_id").cast("string").alias("prospect"))
    held = a.select("user_id", F.explode(F.array(
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.col("email"))),
        F.when(F.col("external_id").isNotNull(), F.concat(F.lit("x:"), F.col("external_id"))),
        F.when(F.col("prospect").isNotNull(), F.concat(F.lit("p:"), F.col("prospect"))))).alias("key")
    ).where(F.col("key").isNotNull())
    first = held.groupBy("key").agg(F.min("user_id").alias("first"))
    links = held.join(first, "key").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (found.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "size"))
