"""Account listings, lookups and maintenance jobs.

Emails compare trimmed and lower-cased. Requests are checked against the
accounts as they stand before the batch, and within a batch the first claimant
(lowest seq) of an email wins. Accounts sharing one email are reduced to their
two lowest ids with a row_number filter that Spark applies as a partial limit
before the shuffle, so a popular address never joins against all its holders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokodata.functions.text import contains_any, empty_to_null, is_blank, is_empty, trim_ws
from tokodata.operators.catalog import flip_status
from tokodata.plans.ordering import earliest_per_key, latest_per_key, with_position

LISTED = ["id", "name", "email", "phone", "role", "status"]


def norm_email(c):
    return F.lower(trim_ws(c))


def list_users(accounts: DataFrame) -> DataFrame:
    """Accounts newest first with an active flag."""
    active = F.coalesce(F.col("status") == "active", F.lit(False))
    base = accounts.select(*LISTED, active.alias("is_active"), "created_at")
    ranked = with_position(base)
    return ranked.select("position", *LISTED, "is_active", "created_at")


def email_holders(accounts: DataFrame, blank: bool = False) -> DataFrame:
    """Per normalised email: the lowest and second-lowest account id. With `blank`,
    an email of white space counts like any other."""
    a = accounts.filter(F.col("email").isNotNull() if blank else ~is_blank("email")).select(norm_email("email").alias("email_key"), "id")
    w = Window.partitionBy("email_key").orderBy("id")
    top2 = a.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    return top2.groupBy("email_key").agg(
        F.min("id").alias("holder1"),
        F.max(F.when(F.col("_rn") == 2, F.col("id"))).alias("holder2"),
    )


def users_by_key(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Profile of the lowest-id account per email key, ignoring case and spaces."""
    k = keys.select(F.col("key")).filter(F.col("key").isNotNull()).distinct()
    holders = email_holders(accounts, blank=True).select("email_key", F.col("holder1").alias("id"))
    prof = accounts.select("id", "name", "email", "role", "status")
    found = holders.join(prof, "id")
    return k.withColumn("email_key", norm_email("key")).join(found, "email_key", "left").select(
        "key", F.col("id").isNotNull().alias("found"), "id", "name", "email", "role", "status"
    )


def users_by_id(accounts: DataFrame, keys: DataFrame, role: str | None = None) -> DataFrame:
    """Profiles for a table of account ids (`user_id`); with `role`, an account with
    another role looks like one that does not exist."""
    shown = ["name", "email", "phone", "role", "created_at", "updated_at"]
    k = keys.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    a = accounts if role is None else accounts.filter(F.col("role") == role)
    profiles = a.select(F.col("id").alias("user_id"), F.lit(True).alias("found"), *shown)
    return k.join(profiles, "user_id", "left").select("user_id", F.coalesce("found", F.lit(False)).alias("found"), *shown)


def search_users(accounts: DataFrame, term: str | None) -> DataFrame:
    """Accounts whose name, email or phone contains the term, ignoring case."""
    return accounts.filter(contains_any(["name", "email", "phone"], term)).select(
        "id", "name", "email", "role", "status"
    )


EDITS = ("update", "profile")


def email_conflicts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests whose email belongs to an existing account (for edits, another one)."""
    req = changes.filter(
        F.col("action").isin("register", "signup", *EDITS) & ~is_blank("email")
    ).select("seq", "action", "id", norm_email("email").alias("email_key"))
    j = req.join(email_holders(accounts), "email_key")
    is_edit = F.col("action").isin(*EDITS)
    conflict = (
        F.when(~is_edit, F.col("holder1"))
        .when(F.col("id").isNull() | (F.col("holder1") != F.col("id")), F.col("holder1"))
        .otherwise(F.col("holder2"))
    )
    return j.select("seq", "action", "id", conflict.alias("conflict_id")).filter(
        F.col("conflict_id").isNotNull()
    )


def register_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome per registration or sign-up: missing, email_taken or duplicate."""
    req = changes.filter(F.col("action").isin("register", "signup")).select(
        "seq", "ts", "action", "name", "email", "phone", "role", "status",
        norm_email("email").alias("email_key"),
    )
    taken = email_holders(accounts).select("email_key", F.lit(True).alias("taken"))
    r = req.join(taken, "email_key", "left")
    missing = is_blank("name") | is_blank("email")
    first = (
        r.filter(~missing & F.col("taken").isNull())
        .groupBy("email_key").agg(F.min("seq").alias("first_seq"))
    )
    r = r.join(first, "email_key", "left")
    reason = (
        F.when(missing, "missing")
        .when(F.col("taken").isNotNull(), "email_taken")
        .when(F.col("seq") != F.col("first_seq"), "duplicate")
    )
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    signup = F.col("action") == "signup"

    def keep(c):
        return F.when(ok, c)

    return r.select(
        "seq", ok.alias("accepted"), "reason",
        keep(trim_ws("name")).alias("name"), keep(trim_ws("email")).alias("email"),
        keep(F.when(signup | is_empty("role"), F.lit("user")).otherwise(F.col("role"))).alias("role"),
        keep(F.when(signup | is_empty("status"), F.lit("active")).otherwise(F.col("status"))).alias("status"),
        keep(empty_to_null(trim_ws("phone"))).alias("phone"),
        "ts",
    )


def new_accounts(accounts: DataFrame, registered: DataFrame) -> DataFrame:
    """Account rows for accepted registrations, ids after the current maximum."""
    ok = registered.filter("accepted")
    base = accounts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).crossJoin(
        ok.agg(F.min("seq").alias("_min"))
    )
    return ok.crossJoin(base).select(
        (F.col("_max") + F.col("seq") - F.col("_min") + 1).alias("id"),
        "name", "email", "phone", "role", "status",
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def review_updates(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per admin edit of an existing account: refused reason or NULL.

    Refused as email_taken if another account holds the email before the batch,
    or as email_claimed if an earlier edit of a different account claims it.
    """
    ed = changes.filter(F.col("action") == "update").join(accounts.select("id"), "id", "left_semi")
    ed = ed.withColumn("email_key", norm_email("email"))
    j = ed.join(email_holders(accounts, blank=True), "email_key", "left")
    other = F.col("holder1").isNotNull() & (
        (F.col("holder1") != F.col("id")) | F.col("holder2").isNotNull()
    )
    j = j.withColumn("taken", other)
    claims = earliest_per_key(
        j.filter(~F.col("taken") & F.col("email_key").isNotNull()).select(
            "email_key", "seq", F.col("id").alias("claimant")
        ),
        "email_key",
    ).select("email_key", "claimant")
    j = j.join(claims, "email_key", "left")
    reason = F.when(F.col("taken"), "email_taken").when(
        F.col("claimant").isNotNull() & (F.col("claimant") != F.col("id")), "email_claimed"
    )
    return j.withColumn("reason", reason)


def update_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts after their latest accepted admin edit."""
    return winning_updates(review_updates(changes, accounts))


def winning_updates(reviewed: DataFrame) -> DataFrame:
    """The latest accepted edit per account, as the account's new values."""
    ok = reviewed.filter(F.col("reason").isNull())
    win = latest_per_key(ok.select("id", "seq", "ts", "name", "email", "phone", "role", "status"), "id")
    return win.select(
        "id", trim_ws("name").alias("name"), trim_ws("email").alias("email"),
        trim_ws("phone").alias("phone"), trim_ws("role").alias("role"),
        F.when(is_empty("status"), F.lit("active")).otherwise(F.col("status")).alias("status"),
        F.col("ts").alias("updated_at"),
    )


def update_profiles(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of each customer profile change, listing every failure."""
    req = changes.filter(F.col("action") == "profile").select(
        "seq", "id", trim_ws("name").alias("name"), trim_ws("email").alias("email"),
        trim_ws("phone").alias("phone"),
    )
    req = req.withColumn("email_key", F.when(~is_blank("email"), F.lower("email")))
    known = accounts.select("id", F.lit(True).alias("known"))
    j = req.join(email_holders(accounts), "email_key", "left").join(known, "id", "left")
    name_missing, email_missing = is_blank("name"), is_blank("email")
    taken = F.col("holder1").isNotNull() & (
        F.col("id").isNull() | (F.col("holder1") != F.col("id")) | F.col("holder2").isNotNull()
    )
    errs = F.array_compact(F.array(
        F.when(name_missing, F.lit("name_required")),
        F.when(email_missing, F.lit("email_required")),
        F.when(~name_missing & ~email_missing & taken, F.lit("email_taken")),
        F.when(F.col("known").isNull(), F.lit("unknown_account")),
    ))
    j = j.withColumn("errors", F.when(F.size(errs) > 0, F.array_join(errs, ", ")))
    ok = F.col("errors").isNull()
    return j.select(
        "seq", "id", ok.alias("accepted"), "errors",
        F.when(ok, F.col("name")).alias("name"), F.when(ok, F.col("email")).alias("email"),
        F.when(ok, empty_to_null("phone")).alias("phone"),
    )


def flip_role(role, times):
    """Role after `times` toggles: admin<->user, anything else to admin."""
    once = F.when(role == "admin", "user").otherwise("admin")
    twice = F.when(role == "admin", "admin").otherwise("user")
    return F.when(times == 0, role).when(times % 2 == 1, once).otherwise(twice)


def toggle_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Final status and role of each toggled account, applied by parity."""
    t = changes.filter(F.col("action").isin("toggle_status", "toggle_role") & F.col("id").isNotNull())
    counts = t.groupBy("id").agg(
        F.count_if(F.col("action") == "toggle_status").alias("status_toggles"),
        F.count_if(F.col("action") == "toggle_role").alias("role_toggles"),
    )
    return accounts.select("id", "status", "role").join(counts, "id").select(
        "id", flip_status(F.col("status"), F.col("status_toggles")).alias("status"),
        flip_role(F.col("role"), F.col("role_toggles")).alias("role"),
        F.col("status_toggles").cast("bigint"), F.col("role_toggles").cast("bigint"),
    )


def delete_accounts(changes: DataFrame, accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per requested deletion: an account owning any order is blocked."""
    req = changes.filter((F.col("action") == "delete") & F.col("id").isNotNull()).select("id").distinct()
    found = req.join(accounts.select("id"), "id", "left_semi").withColumn("found", F.lit(True))
    owners = orders.select(F.col("user_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    owns = req.join(owners, "id", "left_semi").withColumn("owns", F.lit(True))
    out = req.join(found, "id", "left").join(owns, "id", "left")
    f = F.coalesce("found", F.lit(False))
    o = F.coalesce("owns", F.lit(False))
    return out.select("id", f.alias("found"), (f & o).alias("blocked"), (f & ~o).alias("deleted"))


def accounts_after_changes(changes: DataFrame, accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts after a feed of registrations, edits, profile changes, toggles
    and guarded deletions.

    Name, email and phone come from the latest accepted admin edit or profile
    change. Role and status come from the latest accepted admin edit, then flip
    by parity for each toggle after it (profile changes leave them alone).
    Accounts without orders are deleted on request, and accepted registrations
    are appended with new ids. updated_at is the time of the last change
    applied, by arrival order.
    """
    upd = review_updates(changes, accounts).filter(F.col("reason").isNull()).select(
        "id", "seq", "ts", trim_ws("name").alias("name"), trim_ws("email").alias("email"),
        trim_ws("phone").alias("phone"), trim_ws("role").alias("role"),
        F.when(is_empty("status"), F.lit("active")).otherwise(F.col("status")).alias("status"),
    )
    prof = update_profiles(changes, accounts).filter("accepted").join(
        changes.select("seq", "ts"), "seq"
    ).select("id", "seq", "ts", "name", "email", "phone")
    contact = latest_per_key(
        upd.select("id", "seq", "name", "email", "phone").unionByName(prof.drop("ts")), "id"
    ).select("id", *[F.col(c).alias(f"c_{c}") for c in ["name", "email", "phone"]], F.lit(True).alias("c_hit"))
    full = latest_per_key(upd.select("id", "seq", "role", "status"), "id").select(
        "id", F.col("seq").alias("f_seq"), F.col("role").alias("f_role"), F.col("status").alias("f_status")
    )
    toggles = changes.filter(F.col("action").isin("toggle_status", "toggle_role") & F.col("id").isNotNull())
    gone = delete_accounts(changes, accounts, orders).filter("deleted").select("id")
    base = accounts.join(gone, "id", "left_anti").join(contact, "id", "left").join(full, "id", "left")
    late = base.select("id", "f_seq").join(toggles.select("id", "seq", "action"), "id").filter(
        F.col("f_seq").isNull() | (F.col("seq") > F.col("f_seq"))
    ).groupBy("id").agg(
        F.count_if(F.col("action") == "toggle_status").alias("n_status"),
        F.count_if(F.col("action") == "toggle_role").alias("n_role"),
    )
    applied = (
        upd.select("id", "seq", "ts").unionByName(prof.select("id", "seq", "ts"))
        .unionByName(toggles.join(accounts.select("id"), "id", "left_semi").select("id", "seq", "ts"))
    )
    last_change = applied.groupBy("id").agg(F.max_by("ts", "seq").alias("last_ts"))
    edited = F.col("f_seq").isNotNull()

    def contact_col(c):
        return F.when(F.col("c_hit"), F.col(f"c_{c}")).otherwise(F.col(c)).alias(c)

    status_base = F.when(edited, F.col("f_status")).otherwise(F.col("status"))
    role_base = F.when(edited, F.col("f_role")).otherwise(F.col("role"))
    status = flip_status(status_base, F.coalesce("n_status", F.lit(0)))
    role = flip_role(role_base, F.coalesce("n_role", F.lit(0)))
    out = (
        base.join(late, "id", "left").join(last_change, "id", "left")
        .select(
            "id", contact_col("name"), contact_col("email"), contact_col("phone"),
            role.alias("role"), status.alias("status"), "created_at",
            F.coalesce("last_ts", "updated_at").alias("updated_at"),
        )
    )
    return out.unionByName(new_accounts(accounts, register_accounts(changes, accounts)))


def apply_account_rows(accounts: DataFrame, changed: DataFrame) -> DataFrame:
    """Accounts with the columns present in `changed` overwritten for its ids."""
    fields = [c for c in changed.columns if c != "id"]
    c = changed.select("id", *[F.col(x).alias(f"c_{x}") for x in fields], F.lit(True).alias("c_hit"))
    return accounts.join(c, "id", "left").select(
        "id",
        *[
            (F.when(F.col("c_hit"), F.col(f"c_{x}")).otherwise(F.col(x)) if x in fields else F.col(x)).alias(x)
            for x in accounts.columns if x != "id"
        ],
    )
