"""Resolve send-list recipients to registered user ids.

Each campaign matches on one identifier (user id, else prospect id,
external id, e-mail).  Matching is one left join of the list rows against
a long ``(kind, key, user_id)`` view of the accounts, so all campaigns and
identifier kinds share a single shuffle; a row matching several accounts
yields a row per account, a row matching none keeps a null ``user_id``.
Adaptive execution splits a skewed key on the list side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import digits_to_long


def account_keys(user_accounts: DataFrame) -> DataFrame:
    """``kind, key, user_id`` for every non-null prospect id, external id and
    e-mail of an account; keys are compared exactly."""
    a = user_accounts.select(
        "internal_user_id",
        F.col("internal_marketing_prospect_id").cast("string").alias("prospect_id"),
        "external_id", "email")
    return a.select(
        F.col("internal_user_id").alias("user_id"),
        F.explode(F.array(
            F.struct(F.lit("prospect_id").alias("kind"), F.col("prospect_id").alias("key")),
            F.struct(F.lit("external_id").alias("kind"), F.col("external_id").alias("key")),
            F.struct(F.lit("email").alias("kind"), F.col("email").alias("key")),
        )).alias("k")).select("k.kind", "k.key", "user_id").where(F.col("key").isNotNull())


def _match_key(kind, cell):
    # prospect ids compare as integers (trimmed, digits only); other kinds exactly
    return (F.when(kind == "prospect_id", digits_to_long(cell).cast("string"))
            .otherwise(cell))


def resolve_rows(rows: DataFrame, user_accounts: DataFrame, kind_col: str = "id_kind",
                 cell_col: str = "identifier") -> DataFrame:
    """Attach ``user_id`` to list rows by the identifier kind in ``kind_col``
    and its cell text in ``cell_col``.

    ``user_id`` cells are read as integers and kept unchecked; other kinds
    are matched against the accounts.  Rows with a null cell or kind keep a
    null ``user_id``.
    """
    kind, cell = F.col(kind_col), F.col(cell_col)
    direct = rows.where(kind == "user_id").withColumn("user_id", digits_to_long(cell))
    others = rows.where(kind.isNull() | (kind != "user_id")).withColumn("_key", _match_key(kind, cell))
    keys = account_keys(user_accounts).select(
        F.col("kind").alias("_kind"), F.col("key").alias("_key2"), "user_id")
    joined = others.join(keys, (F.col(kind_col) == F.col("_kind")) & (F.col("_key") == F.col("_key2")), "left")
    return direct.unionByName(joined.drop("_key", "_kind", "_key2"))


def resolve_by(send_rows: DataFrame, user_accounts: DataFrame, kind: str) -> DataFrame:
    """Rows whose ``kind`` cell is filled, with each matching account (or one
    row with a null ``user_id``): ``file_path, line_no, <kind>, user_id``."""
    rows = (send_rows.where(F.col(kind).isNotNull())
            .select("file_path", "line_no", kind)
            .withColumn("id_kind", F.lit(kind))
            .withColumn("identifier", F.col(kind)))
    return resolve_rows(rows, user_accounts).select("file_path", "line_no", kind, "user_id")


def resolve_by_prospect(send_rows: DataFrame, user_accounts: DataFrame) -> DataFrame:
    return resolve_by(send_rows, user_accounts, "prospect_id")


def resolve_by_external_id(send_rows: DataFrame, user_accounts: DataFrame) -> DataFrame:
    return resolve_by(send_rows, user_accounts, "external_id")


def resolve_by_email(send_rows: DataFrame, user_accounts: DataFrame) -> DataFrame:
    return resolve_by(send_rows, user_accounts, "email")


def resolve_identity(send_rows: DataFrame, choices: DataFrame, matrix: DataFrame,
                     user_accounts: DataFrame) -> DataFrame:
    """Every list row resolved by its campaign's chosen identifier:
    ``campaign, target_name, test_group, file_path, line_no, identifier,
    user_id``.  Campaigns without an identifier give no rows."""
    chosen = F.col("id_kind")
    cell = F.coalesce(*[F.when(chosen == k, F.col(k)) for k in ("user_id", "prospect_id", "external_id", "email")])
    rows = (send_rows.join(choices.where(F.col("identifier").isNotNull())
                           .select("campaign", F.col("identifier").alias("id_kind")), "campaign")
            .select("campaign", "target_name", "file_path", "line_no", "id_kind",
                    cell.alias("identifier")))
    resolved = resolve_rows(rows, user_accounts)
    tm = matrix.select("campaign", "target_name", "test_group")
    return (resolved.join(tm, ["campaign", "target_name"], "left")
            .select("campaign", "target_name", "test_group", "file_path", "line_no",
                    "identifier", F.col("user_id").cast("bigint")))


def unresolved_recipients(resolved: DataFrame, choices: DataFrame) -> DataFrame:
    """Rows left without a user, with why: ``empty`` (no identifier cell),
    ``bad_format`` (an id that is not digits only) or ``no_match``."""
    kind = F.col("id_kind")
    t = F.trim(F.col("identifier"))
    reason = (F.when(F.col("identifier").isNull(), F.lit("empty"))
              .when(kind.isin("user_id", "prospect_id") & ~t.rlike(r"^[0-9]+$"), F.lit("bad_format"))
              .otherwise(F.lit("no_match")))
    return (resolved.where(F.col("user_id").isNull())
            .join(choices.select("campaign", F.col("identifier").alias("id_kind")), "campaign")
            .select("campaign", "target_name", "file_path", "line_no", "identifier", reason.alias("reason")))


def email_identity_conflicts(user_accounts: DataFrame) -> DataFrame:
    """E-mail addresses held by several accounts once case and surrounding
    spaces are ignored: ``email_key, accounts, user_ids`` (ascending)."""
    key = F.lower(F.trim(F.col("email")))
    return (user_accounts.where(F.col("email").isNotNull())
            .groupBy(key.alias("email_key"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("internal_user_id")).alias("user_ids"))
            .where(F.col("accounts") >= 2))
