"""Resolve people's names to registry users, employees and contacts.

The daily runs looked names up one at a time. Here every resolver works on the
distinct names only, expresses each lookup tier as an aggregation of the
directory keyed the way the tier compares, and joins the names to it once.
Wildcard lookups (a name containing or ending with a token) become equi-joins
on pieces or endings of the directory's names, never nested loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.functions.text import name_match_key, split_last_first, whitespace_tokens
from reqsync.operators.containment import containing_pairs
from reqsync.operators.ids import number_rows


def recruiter_tiers(names: DataFrame, users: DataFrame, col: str = "recruiter") -> DataFrame:
    """Tier counts for 'Last, First' names against active users.

    Tier 1: users whose last name equals the name's last part; tier 2: those whose
    first name also equals its first word; both ignore case and outer spaces.
    Returns ``col``, ``has_comma``, ``n1``, ``n2`` and the single user of each tier
    (``u1``, ``u2`` structs of user_id, name and coach).
    """
    last, first = split_last_first(F.col(col))
    probe = (names.select(col).where(F.col(col).isNotNull()).distinct()
             .withColumn("has_comma", F.col(col).contains(","))
             .withColumn("_lk", F.lower(last)).withColumn("_fk", F.lower(first)))
    act = users.where(F.col("is_active")).select(
        "user_id", "name", "coach", name_match_key(F.col("last_name")).alias("_lk"),
        name_match_key(F.col("first_name")).alias("_fk"))
    user = F.min(F.struct("user_id", "name", "coach"))
    tier1 = act.groupBy("_lk").agg(F.count("*").alias("n1"), user.alias("u1"))
    tier2 = (act.groupBy("_lk", "_fk")
                              .agg(F.count("*").alias("n2"), user.alias("u2")))
    out = probe.join(tier1, "_lk", "left").join(tier2, ["_lk", "_fk"], "left")
    return (out.withColumn("n1", F.coalesce(F.col("n1"), F.lit(0)))
            .withColumn("n2", F.coalesce(F.col("n2"), F.lit(0)))
            .withColumn("n1", F.when(F.col("has_comma"), F.col("n1")).otherwise(F.lit(0)))
            .withColumn("n2", F.when(F.col("has_comma"), F.col("n2")).otherwise(F.lit(0)))
            .drop("_lk", "_fk"))


def resolve_recruiter(names: DataFrame, users: DataFrame, col: str = "recruiter") -> DataFrame:
    """Canonical owner and coach of each distinct 'Last, First' name.

    ``match_tier`` is 'last' (one user by last name), 'last_first' (one user by
    last and first name), 'ambiguous' or 'none'. Without a match the owner stays
    the raw name and the coach is null.
    """
    t = recruiter_tiers(names, users, col).where(F.col("has_comma"))
    tier = (F.when(F.col("n1") == 1, F.lit("last"))
            .when((F.col("n1") > 1) & (F.col("n2") == 1), F.lit("last_first"))
            .when((F.col("n1") > 1) & (F.col("n2") > 1), F.lit("ambiguous"))
            .otherwise(F.lit("none")))
    t = t.withColumn("match_tier", tier)
    u = (F.when(F.col("match_tier") == "last", F.col("u1"))
         .when(F.col("match_tier") == "last_first", F.col("u2")))
    return t.select(col, "match_tier", u.user_id.alias("user_id"),
                    F.coalesce(u["name"], F.col(col)).alias("owner"), u.coach.alias("coach"))


def admit_recruiters(names: DataFrame, users: DataFrame, overrides: tuple[str, ...] = (),
                     col: str = "recruiter") -> DataFrame:
    """Whether each distinct name belongs to the service team, with the reason."""
    t = recruiter_tiers(names, users, col)
    override = F.lit(False)
    for s in overrides:
        override = override | F.col(col).contains(s)
    reason = (F.when(F.col("has_comma") & (F.col("n1") == 1), F.lit("unique_last"))
              .when(F.col("has_comma") & (F.col("n1") > 1) & (F.col("n2") >= 1),
                    F.lit("first_name"))
              .when(override, F.lit("override"))
              .when(~F.col("has_comma"), F.lit("no_comma"))
              .otherwise(F.lit("no_match")))
    return (t.withColumn("reason", reason)
            .select(col, F.col("reason").isin("unique_last", "first_name", "override")
                    .alias("admitted"), "reason"))


def resolve_employee(names: DataFrame, employees: DataFrame, col: str = "recruiter") -> DataFrame:
    """Employee id of each distinct 'First Last M' name by containment.

    Hits are employees whose last name contains the second token (ignoring
    case). One hit gives its id; otherwise the hits whose first name contains
    the first token are kept and the lowest id wins.
    """
    toks = whitespace_tokens(F.col(col))
    probe = (names.select(col).where(F.col(col).isNotNull()).distinct()
             .withColumn("_t1", F.lower(F.get(toks, 0)))
             .withColumn("_t2", F.lower(F.get(toks, 1))))
    emp = employees.select("employee_id", F.lower("first_name").alias("_first"),
                           F.lower("last_name").alias("_last"))
    pairs = containing_pairs(emp.select(F.col("_last").alias("text")),
                             probe.select(F.col("_t2").alias("part")))
    hits = (probe.join(pairs.select(F.col("part").alias("_t2"), F.col("text").alias("_last")), "_t2")
            .join(emp, "_last"))
    per_name = hits.groupBy(col).agg(
        F.countDistinct("employee_id").alias("n_last_hits"),
        F.min("employee_id").alias("_only"),
        F.min(F.when(F.col("_first").contains(F.col("_t1")), F.col("employee_id"))).alias("_both"))
    out = probe.join(per_name, col, "left")
    n = F.coalesce(F.col("n_last_hits"), F.lit(0))
    return out.select(col, F.when(n == 1, F.col("_only")).otherwise(F.col("_both"))
                      .alias("employee_id"), n.cast("bigint").alias("n_last_hits"))


def _suffixes(c: str) -> str:
    return f"transform(sequence(1, length({c})), s -> substr({c}, s))"


def resolve_user(names: DataFrame, users: DataFrame, col: str = "owner",
                 fallback_col: str = "_fallback") -> DataFrame:
    """User id of each distinct name: exact name first, then a name ending with the
    fallback text; lowest id wins in each tier. ``names`` must carry the fallback
    text in ``fallback_col``. Returns ``user_id`` and ``match``.

    Quotes, '%' and '_' are ordinary characters: the comparison is an equi-join.
    """
    ukey = users.select("user_id", name_match_key(F.col("name")).alias("_k"))
    exact = ukey.groupBy("_k").agg(F.min("user_id").alias("_exact"))
    suffix = (ukey.where(F.length("_k") > 0)
        .select("user_id", F.explode(F.expr(_suffixes("_k"))).alias("_sfx"))
        .groupBy("_sfx").agg(F.min("user_id").alias("_suffix")))
    probe = (names.withColumn("_k", name_match_key(F.col(col)))
             .withColumn("_sfx", F.lower(F.trim(F.col(fallback_col)))))
    out = probe.join(exact, "_k", "left").join(suffix, "_sfx", "left")
    match = (F.when(F.col("_exact").isNotNull(), F.lit("exact"))
             .when(F.col("_suffix").isNotNull(), F.lit("suffix")).otherwise(F.lit("none")))
    return (out.withColumn("user_id", F.coalesce("_exact", "_suffix")).withColumn("match", match)
            .drop("_k", "_sfx", "_exact", "_suffix", fallback_col))


def owner_fallback(owner, feed):
    """Fallback text of an owner: before its first comma for feed B, else its last
    single-space token; outer spaces removed first, empty means none."""
    o = F.trim(owner)
    parts = F.split(o, " ")
    text = F.when(feed == "B", F.trim(F.substring_index(o, ",", 1))).otherwise(
        F.get(parts, F.size(parts) - 1))
    return F.when(F.length(F.trim(text)) > 0, text)


def get_or_create_contacts(names: DataFrame, contacts: DataFrame, col: str = "contact"):
    """Contact id of each distinct name, creating two-token contacts that are missing.

    'found': a contact of the same name (ignoring case and outer spaces), lowest
    id. Otherwise the first two single-space tokens form a short name: 'found_short'
    when a contact has it, else 'created'. One token gives 'none'. Returns
    ``(resolved, created)``; ``created`` holds one new contact per distinct short
    name, numbered after the greatest existing id.
    """
    ckey = contacts.select("contact_id", "name", name_match_key(F.col("name")).alias("_k"))
    by_name = ckey.groupBy("_k").agg(F.min(F.struct("contact_id", "name")).alias("_c"))
    probe = names.select(col).where(F.col(col).isNotNull()).distinct()
    toks = F.split(F.trim(F.col(col)), " ")
    probe = (probe.withColumn("_k", name_match_key(F.col(col)))
             .withColumn("_short", F.when(F.size(toks) >= 2,
                                          F.concat(F.get(toks, 0), F.lit(" "), F.get(toks, 1))))
             .withColumn("_sk", name_match_key(F.col("_short"))))
    found = probe.join(by_name, "_k", "left")
    short_hit = by_name.select(F.col("_k").alias("_sk"), F.col("_c").alias("_cs"))
    found = found.join(short_hit, "_sk", "left")
    status = (F.when(F.col("_c").isNotNull(), F.lit("found"))
              .when(F.col("_short").isNull(), F.lit("none"))
              .when(F.col("_cs").isNotNull(), F.lit("found_short"))
              .otherwise(F.lit("created")))
    found = found.withColumn("status", status)
    # New contacts: one per distinct short name ignoring case, numbered after the
    # greatest existing id in parallel hash buckets.
    max_id = contacts.agg(F.max("contact_id")).first()[0] or 0
    to_create = (found.where(F.col("status") == "created")
                 .groupBy("_sk").agg(F.min("_short").alias("name")))
    created = number_rows(to_create, "_sk", max_id, "contact_id").select(
        "contact_id", "name", "_sk")
    resolved = found.join(created.select("_sk", F.col("contact_id").alias("_new_id"),
                                         F.col("name").alias("_new_name")), "_sk", "left")
    cid = (F.when(F.col("status") == "found", F.col("_c.contact_id"))
           .when(F.col("status") == "found_short", F.col("_cs.contact_id"))
           .when(F.col("status") == "created", F.col("_new_id")))
    cname = (F.when(F.col("status") == "found", F.col("_c.name"))
             .when(F.col("status") == "found_short", F.col("_cs.name"))
             .when(F.col("status") == "created", F.col("_new_name")))
    resolved = resolved.select(col, "status", cid.alias("contact_id"), cname.alias("contact_name"))
    toks_new = F.split(F.col("name"), " ")
    created = created.select("contact_id", "name", F.get(toks_new, 0).alias("first_name"),
                             F.get(toks_new, 1).alias("last_name"))
    return resolved, created
