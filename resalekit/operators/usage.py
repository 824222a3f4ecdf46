"""Usage-log, account and review analytics over whole tables.

The log may deliver a row twice (same id); every query first keeps one row
per id. Top-k listings filter on ``row_number() <= k`` so Spark keeps only
the top rows of each group per partition before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalekit.functions import collapse_spaces, round_half_even
from resalekit.sources.tables import Tables

LOCAL_OFFSET_HOURS = 8
SUSPENDED_PREFIX = "__SUSPENDED__::"
DEFAULT_PRICE = 4.9
WEEKS_PER_MONTH = 4.345


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per log id (redelivered rows are exact copies)."""
    return log.dropDuplicates(["id"])


def latest_time(log: DataFrame):
    """The latest ``created_at`` as a Python datetime (one scalar to the driver)."""
    return log.agg(F.max("created_at")).first()[0]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


# ------------------------------------------------------------ activity series

GRAINS = {
    "hour": (12, "hour"),
    "day": (7, "day"),
    "week": (5, "week"),
    "month": (12, "month"),
}


def activity_series(log: DataFrame, as_of=None) -> DataFrame:
    """Events and distinct users per local-time bucket (UTC+8), zero-filled.

    Grains: the 12 hours, 7 days, 5 Monday-start weeks and 12 months ending
    with the bucket containing ``as_of``. Rows after ``as_of`` are ignored.
    The bucket spine is a generated sequence joined to the grouped counts.
    """
    as_of = as_of or latest_time(log)
    local = F.col("created_at") + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")
    as_of_local = _ts(as_of) + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")
    frames = []
    for grain, (n, unit) in GRAINS.items():
        last = F.date_trunc(unit, as_of_local)
        first = last - F.expr(f"INTERVAL {n - 1} {unit.upper()}S") if unit != "week" else last - F.expr(f"INTERVAL {7 * (n - 1)} DAYS")
        step = F.expr(f"INTERVAL 1 {unit.upper()}") if unit != "week" else F.expr("INTERVAL 7 DAYS")
        spine = log.sparkSession.range(1).select(F.explode(F.sequence(first, last, step)).alias("bucket_start"))
        recent = (F.col("created_at") <= _ts(as_of)) & (local >= first)
        rows = dedup_log(log.filter(recent)).select(F.date_trunc(unit, local).alias("bucket_start"), "user_id")
        rows = rows.filter(F.col("bucket_start") >= first)
        counts = rows.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        frames.append(
            spine.join(counts, "bucket_start", "left").select(
                F.lit(grain).alias("grain"), "bucket_start",
                F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                F.coalesce("users", F.lit(0)).cast("long").alias("users"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


ACTIVITY_SERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (id) id, user_id, CAST(created_at AS TIMESTAMP) AS ts FROM feature_view_log),
a AS (SELECT max(ts) AS t, max(ts) + INTERVAL 8 HOURS AS lt FROM d),
g AS (
  SELECT * FROM (VALUES ('hour', 12), ('day', 7), ('week', 5), ('month', 12)) v(grain, n)
), spine AS (
  SELECT grain, unnest(generate_series(
           CASE grain WHEN 'week' THEN date_trunc('week', lt) - to_days(7 * (n - 1))
                      WHEN 'hour' THEN date_trunc('hour', lt) - to_hours(n - 1)
                      WHEN 'day' THEN date_trunc('day', lt) - to_days(n - 1)
                      ELSE date_trunc('month', lt) - to_months(n - 1) END,
           date_trunc(CASE grain WHEN 'week' THEN 'week' ELSE grain END, lt),
           CASE grain WHEN 'week' THEN INTERVAL 7 DAYS WHEN 'hour' THEN INTERVAL 1 HOUR
                      WHEN 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 1 MONTH END)) AS bucket_start
  FROM g, a
), e AS (
  SELECT g.grain, date_trunc(g.grain, d.ts + INTERVAL 8 HOURS) AS bucket_start, d.user_id
  FROM d, g WHERE d.ts <= (SELECT t FROM a)
), c AS (SELECT grain, bucket_start, count(*) AS events, count(DISTINCT user_id) AS users FROM e GROUP BY 1, 2)
SELECT s.grain, s.bucket_start, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users
FROM spine s LEFT JOIN c USING (grain, bucket_start)
"""


def activity_series_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return activity_series(Tables(spark, tables_dir).feature_view_log, as_of)


# --------------------------------------------------------------- online users


def online_users(log: DataFrame, as_of=None, minutes: int = 15) -> DataFrame:
    """Distinct users and events in ``(as_of - 15 minutes, as_of]``."""
    as_of = as_of or latest_time(log)
    lo = _ts(as_of) - F.expr(f"INTERVAL {minutes} MINUTES")
    span = log.filter((F.col("created_at") > lo) & (F.col("created_at") <= _ts(as_of)))
    return span.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("id").alias("events")).select(
        _ts(as_of).alias("as_of"), "users", "events"
    )


def online_users_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return online_users(Tables(spark, tables_dir).feature_view_log, as_of)


ONLINE_USERS_SQL = """
WITH a AS (SELECT max(created_at) AS t FROM feature_view_log)
SELECT CAST((SELECT t FROM a) AS TIMESTAMP) AS as_of, count(DISTINCT user_id) AS users, count(DISTINCT id) AS events
FROM feature_view_log
WHERE created_at > (SELECT t FROM a) - INTERVAL 15 MINUTES AND created_at <= (SELECT t FROM a)
"""


# ---------------------------------------------------------------- usage quota

# Metered features: (name, window, limit). 'week' is the trailing 7 days, 'day' the UTC day so far.
METERED_FEATURES = (
    ("map", "week", 3),
    ("analytics", "week", 3),
    ("comparison", "week", 3),
    ("ai_answer", "day", 3),
)


def is_premium(tier: Column) -> Column:
    return F.lower(F.trim(tier)) == "premium"


def usage_quota(log: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Per user and metered feature: uses in its window, the limit, and whether another use is allowed."""
    as_of = as_of or latest_time(log)
    t = _ts(as_of)
    week = (F.col("created_at") >= t - F.expr("INTERVAL 7 DAYS")) & (F.col("created_at") <= t)
    day = (F.col("created_at") >= F.date_trunc("day", t)) & (F.col("created_at") <= t)
    conds = [F.when((F.col("feature") == name) & (week if span == "week" else day), F.lit(name)) for name, span, _ in METERED_FEATURES]
    used = dedup_log(log.select("id", "user_id", F.coalesce(*conds).alias("feature")).filter(F.col("feature").isNotNull()))
    counts = used.groupBy("user_id", "feature").agg(F.count(F.lit(1)).alias("used"))
    feats = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(lim).alias("limit")) for n, _, lim in METERED_FEATURES]))
    grid = users.select(F.col("id").alias("user_id"), "subscription_tier", feats.alias("f")).select(
        "user_id", "subscription_tier", "f.feature", "f.limit"
    )
    out = grid.join(counts, ["user_id", "feature"], "left").withColumn("used", F.coalesce("used", F.lit(0)).cast("long"))
    allowed = F.coalesce(is_premium(F.col("subscription_tier")), F.lit(False)) | (F.col("used") < F.col("limit"))
    return out.select("user_id", "feature", "used", F.col("limit").cast("int").alias("limit"), allowed.alias("allowed"))


USAGE_QUOTA_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM feature_view_log),
a AS (SELECT max(created_at) AS t FROM d),
f AS (SELECT * FROM (VALUES ('map', 'week', 3), ('analytics', 'week', 3), ('comparison', 'week', 3), ('ai_answer', 'day', 3)) v(feature, span, lim)),
u AS (
  SELECT d.user_id, f.feature, count(*) AS used FROM d JOIN f ON d.feature = f.feature, a
  WHERE d.created_at <= a.t AND ((f.span = 'week' AND d.created_at >= a.t - INTERVAL 7 DAYS)
                              OR (f.span = 'day' AND d.created_at >= date_trunc('day', a.t)))
  GROUP BY 1, 2
)
SELECT us.id AS user_id, f.feature, coalesce(u.used, 0) AS used, CAST(f.lim AS INTEGER) AS "limit",
       coalesce(lower(trim(us.subscription_tier)) = 'premium', false) OR coalesce(u.used, 0) < f.lim AS allowed
FROM users us CROSS JOIN f LEFT JOIN u ON u.user_id = us.id AND u.feature = f.feature
"""


def usage_quota_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return usage_quota(t.feature_view_log, t.users, as_of)


# ------------------------------------------------------------- debounce views


def with_previous(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``rows`` with ``previous``: the value of ``column`` in the key's row before, by time and id.

    Rows are sorted within a key and day only; each day passes its last value on to the next one. So a
    key with a large part of the log is the work of many tasks.
    """
    day, order = F.to_date("created_at").alias("day"), ("created_at", "id")
    last = rows.groupBy(*keys, day).agg(F.max_by(F.struct(column), F.struct(*order)).alias("last"))
    passed_on = last.select(*keys, "day", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")).alias("_before"))
    inside = F.lag(F.struct(column)).over(Window.partitionBy(*keys, "day").orderBy(*order))
    joined = rows.withColumn("day", day).join(passed_on, [*keys, "day"])
    return joined.withColumn("previous", F.coalesce(inside, "_before")[column]).drop("_before", "day")


def _kept_views(batches: Iterator[pa.RecordBatch], gap: int) -> Iterator[pa.RecordBatch]:
    """The views that are kept, of whole bursts in order; column ``starts`` marks the first view of each.

    On a clock on which bursts are ``gap`` apart, the next kept view after a kept one is the first that is
    ``gap`` later. All bursts follow these pointers at the same time.
    """
    last = None  # the last kept view of the batch before
    for batch in batches:
        times = batch.column("created_at").cast(pa.int64()).to_numpy()
        starts = batch.column("starts").to_numpy(zero_copy_only=False)
        if not len(times):
            continue
        steps = np.where(starts, gap, np.diff(times, prepend=times[0] if last is None else last))
        clock = np.cumsum(np.minimum(steps, gap))  # the last kept view is at 0
        follower = np.searchsorted(clock, clock + gap)
        kept = starts.copy()
        first = int(np.searchsorted(clock, gap))
        at = np.union1d(np.flatnonzero(starts), [first] if first < len(clock) else []).astype(np.int64)
        while len(at):
            kept[at] = True
            at = follower[at]
            at = at[at < len(clock)]
            at = at[~kept[at]]
        if kept.any():
            last = times[np.flatnonzero(kept)[-1]]
        yield batch.select(["id", "user_id", "feature", "created_at"]).filter(pa.array(kept))


def debounce_views(log: DataFrame, seconds: float = 20.0) -> DataFrame:
    """Drop views less than ``seconds`` after the last kept view of the same feature by the same user.

    A view at least ``seconds`` after the one before it is always kept and starts a burst. Bursts do not
    affect each other, so they are spread over all tasks, whoever they belong to.
    """
    keys, gap = ["user_id", "feature"], int(round(seconds * 1_000_000))
    columns = ["id", *keys, "created_at"]
    views = with_previous(dedup_log(log.select(*columns)), keys, "created_at")
    pause = F.unix_micros("created_at") - F.unix_micros("previous")
    views = views.withColumn("starts", F.coalesce(pause >= gap, F.lit(True))).drop("previous")
    views = views.withColumns({"day": F.to_date("created_at"), "_start": F.when(F.col("starts"), F.col("created_at"))})
    by_day = views.groupBy(*keys, "day").agg(F.max("_start").alias("_latest"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select(*keys, "day", F.max("_latest").over(earlier).alias("_earlier"))
    so_far = Window.partitionBy(*keys, "day").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    views = views.join(by_day, [*keys, "day"]).withColumn("burst", F.coalesce(F.max("_start").over(so_far), "_earlier"))
    order = [*keys, "burst"]
    ordered = views.repartition(*order).sortWithinPartitions(*order, "created_at", "id").select(*columns, "starts")
    return ordered.mapInArrow(lambda batches: _kept_views(batches, gap), "id long, user_id long, feature string, created_at timestamp")


def debounce_views_job(spark: SparkSession, tables_dir: str, seconds: float = 20.0) -> DataFrame:
    return debounce_views(Tables(spark, tables_dir).feature_view_log, seconds)


# -------------------------------------------------------------- scope changes


def scope_changes(log: DataFrame) -> DataFrame:
    """Per user: analytics scope events and changes of scope.

    The first event is not a change, nor is the first move away from an
    initial all-towns scope (which is necessarily a move to a town).
    """
    is_scope = (F.col("feature") == "analytics") | F.col("feature").startswith("analytics:")
    scope = F.when(F.col("feature") == "analytics", F.lit("ALL")).otherwise(F.expr("substring(feature, 11)"))
    ev = dedup_log(log.filter(is_scope)).select("user_id", "id", "created_at", scope.alias("scope"))
    changed = F.coalesce(F.col("previous") != F.col("scope"), F.lit(False))
    marked = with_previous(ev, ["user_id"], "scope").withColumn("_chg", changed.cast("int"))
    per_user = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("_chg").alias("_raw"),
        F.min_by("scope", F.struct("created_at", "id")).alias("_first"),
    )
    changes = F.col("_raw") - F.when((F.col("_first") == "ALL") & (F.col("_raw") > 0), 1).otherwise(0)
    return per_user.select("user_id", "events", changes.cast("long").alias("changes"))


def scope_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_changes(Tables(spark, tables_dir).feature_view_log)


SCOPE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM feature_view_log),
e AS (
  SELECT user_id, id, created_at, CASE WHEN feature = 'analytics' THEN 'ALL' ELSE substr(feature, 11) END AS scope
  FROM d WHERE feature = 'analytics' OR feature LIKE 'analytics:%'
), l AS (
  SELECT *, lag(scope) OVER (PARTITION BY user_id ORDER BY created_at, id) AS prev,
         first_value(scope) OVER (PARTITION BY user_id ORDER BY created_at, id) AS first_scope FROM e
), u AS (
  SELECT user_id, count(*) AS events, sum(CASE WHEN prev IS NOT NULL AND prev <> scope THEN 1 ELSE 0 END) AS raw,
         any_value(first_scope) AS first_scope FROM l GROUP BY user_id
)
SELECT user_id, events, CAST(raw - CASE WHEN first_scope = 'ALL' AND raw > 0 THEN 1 ELSE 0 END AS BIGINT) AS changes FROM u
"""


# -------------------------------------------------------------- user activity


def user_activity(users: DataFrame, log: DataFrame, saved: DataFrame) -> DataFrame:
    """Per user: valuations logged (else saved), tier and suspension."""
    logged = log.filter(F.col("feature") == "predict").groupBy("user_id").agg(F.count_distinct("id").alias("logged"))
    stored = saved.groupBy("user_id").agg(F.count(F.lit(1)).alias("saved"))
    out = users.select(F.col("id").alias("user_id"), "subscription_tier", "password_hash").join(logged, "user_id", "left").join(
        stored, "user_id", "left"
    )
    lg, sv = F.coalesce("logged", F.lit(0)).cast("long"), F.coalesce("saved", F.lit(0)).cast("long")
    return out.select(
        "user_id",
        F.lower(F.trim("subscription_tier")).alias("tier"),
        F.coalesce(F.col("password_hash").startswith(SUSPENDED_PREFIX), F.lit(False)).alias("suspended"),
        lg.alias("logged"), sv.alias("saved"),
        F.when(lg > 0, lg).otherwise(sv).alias("predictions"),
    )


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_activity(t.users, t.feature_view_log, t.saved_predictions)


USER_ACTIVITY_SQL = """
WITH l AS (SELECT user_id, count(DISTINCT id) AS logged FROM feature_view_log WHERE feature = 'predict' GROUP BY user_id),
s AS (SELECT user_id, count(*) AS saved FROM saved_predictions GROUP BY user_id)
SELECT u.id AS user_id, lower(trim(u.subscription_tier)) AS tier,
       coalesce(starts_with(u.password_hash, '__SUSPENDED__::'), false) AS suspended,
       coalesce(l.logged, 0) AS logged, coalesce(s.saved, 0) AS saved,
       CASE WHEN coalesce(l.logged, 0) > 0 THEN coalesce(l.logged, 0) ELSE coalesce(s.saved, 0) END AS predictions
FROM users u LEFT JOIN l ON l.user_id = u.id LEFT JOIN s ON s.user_id = u.id
"""


# ------------------------------------------------------- subscription figures


def subscription_kpis(users: DataFrame, price: float = DEFAULT_PRICE) -> DataFrame:
    """Users by tier and suspension, with monthly and weekly subscription revenue."""
    tier = F.lower(F.trim("subscription_tier"))
    agg = users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(tier == "premium").alias("premium_users"),
        F.count_if(tier == "general").alias("general_users"),
        F.count_if(F.coalesce(F.col("password_hash").startswith(SUSPENDED_PREFIX), F.lit(False)) | (tier == "suspended")).alias("suspended_users"),
    )
    monthly = round_half_even(F.col("premium_users") * F.lit(price), 2)
    return agg.select("*", monthly.alias("monthly_revenue")).withColumn(
        "weekly_revenue", round_half_even(F.col("monthly_revenue") / F.lit(WEEKS_PER_MONTH), 2)
    )


def subscription_kpis_job(spark: SparkSession, tables_dir: str, price: float = DEFAULT_PRICE) -> DataFrame:
    return subscription_kpis(Tables(spark, tables_dir).users, price)


SUBSCRIPTION_KPIS_SQL = """
WITH a AS (
  SELECT count(*) AS total_users,
         count(*) FILTER (WHERE lower(trim(subscription_tier)) = 'premium') AS premium_users,
         count(*) FILTER (WHERE lower(trim(subscription_tier)) = 'general') AS general_users,
         count(*) FILTER (WHERE starts_with(password_hash, '__SUSPENDED__::') OR lower(trim(subscription_tier)) = 'suspended') AS suspended_users
  FROM users
)
SELECT *, round_even(premium_users * 4.9, 2) AS monthly_revenue, round_even(round_even(premium_users * 4.9, 2) / 4.345, 2) AS weekly_revenue FROM a
"""


def revenue_trend(users: DataFrame, as_of=None, price: float = DEFAULT_PRICE, months: int = 12) -> DataFrame:
    """Premium sign-ups per UTC month over the 12 months ending with ``as_of``'s month, running total and revenue."""
    as_of = as_of or users.agg(F.max("created_at")).first()[0]
    last = F.date_trunc("month", _ts(as_of))
    first = F.add_months(last, -(months - 1)).cast("timestamp")
    spine = users.sparkSession.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    premium = users.filter(is_premium(F.col("subscription_tier")) & (F.col("created_at") <= _ts(as_of)))
    signups = premium.groupBy(F.date_trunc("month", "created_at").alias("m")).agg(F.count(F.lit(1)).alias("signups"))
    out = spine.join(signups, "m", "left").withColumn("signups", F.coalesce("signups", F.lit(0)).cast("long"))
    cum = F.sum("signups").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0))
    return out.select(F.date_format("m", "yyyy-MM").alias("month"), "signups", cum.cast("long").alias("cumulative")).withColumn(
        "revenue", round_half_even(F.col("cumulative") * F.lit(price), 2)
    ).orderBy("month")


REVENUE_TREND_SQL = """
WITH a AS (SELECT max(CAST(created_at AS TIMESTAMP)) AS t FROM users),
m AS (SELECT unnest(generate_series(date_trunc('month', (SELECT t FROM a)) - INTERVAL 11 MONTH,
                                    date_trunc('month', (SELECT t FROM a)), INTERVAL 1 MONTH)) AS m),
s AS (
  SELECT date_trunc('month', CAST(created_at AS TIMESTAMP)) AS m, count(*) AS signups FROM users
  WHERE lower(trim(subscription_tier)) = 'premium' AND CAST(created_at AS TIMESTAMP) <= (SELECT t FROM a) GROUP BY 1
), j AS (SELECT m.m, coalesce(s.signups, 0) AS signups FROM m LEFT JOIN s USING (m))
SELECT strftime(m, '%Y-%m') AS month, signups,
       CAST(sum(signups) OVER (ORDER BY m) AS BIGINT) AS cumulative,
       round_even(sum(signups) OVER (ORDER BY m) * 4.9, 2) AS revenue
FROM j ORDER BY month
"""


def revenue_trend_job(spark: SparkSession, tables_dir: str, as_of=None, price: float = DEFAULT_PRICE) -> DataFrame:
    return revenue_trend(Tables(spark, tables_dir).users, as_of, price)


# ------------------------------------------------------------------ top towns


def top_towns(log: DataFrame, saved: DataFrame, k: int = 5) -> DataFrame:
    """Towns ranked by logged valuation events, saved valuations standing in for towns without events."""
    ev = dedup_log(log.filter(F.col("feature").startswith("predict:"))).select(
        F.upper(F.trim(F.expr("substring(feature, 9)"))).alias("town")
    ).groupBy("town").agg(F.count(F.lit(1)).alias("_log"))
    sv = saved.select(F.upper(F.trim("town")).alias("town")).groupBy("town").agg(F.count(F.lit(1)).alias("_saved"))
    both = ev.join(sv, "town", "full")
    ranked = both.select(
        "town",
        F.when(F.col("_log").isNotNull(), F.col("_log")).otherwise(F.col("_saved")).cast("long").alias("count"),
        F.when(F.col("_log").isNotNull(), "log").otherwise("saved").alias("source"),
    )
    w = Window.orderBy(F.desc("count"), "town")
    return ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "town", "count", "source"
    )


def top_towns_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_towns(t.feature_view_log, t.saved_predictions, k)


TOP_TOWNS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM feature_view_log),
e AS (SELECT upper(trim(substr(feature, 9))) AS town, count(*) AS c FROM d WHERE feature LIKE 'predict:%' GROUP BY 1),
s AS (SELECT upper(trim(town)) AS town, count(*) AS c FROM saved_predictions GROUP BY 1),
b AS (
  SELECT coalesce(e.town, s.town) AS town, CASE WHEN e.c IS NOT NULL THEN e.c ELSE s.c END AS count,
         CASE WHEN e.c IS NOT NULL THEN 'log' ELSE 'saved' END AS source
  FROM e FULL OUTER JOIN s ON e.town = s.town
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, town) AS INTEGER) AS rank, town, count, source
FROM b QUALIFY rank <= 5
"""


# -------------------------------------------------------------- activity feed

ADMIN_PATTERN = r"^admin:([^:|]*)(?::([^|]*))?(?:\|actor:(.*))?$"


def activity_feed(users: DataFrame, log: DataFrame, signups: int = 5, admin_events: int = 20, keep: int = 15) -> DataFrame:
    """Newest sign-ups and admin actions merged, newest first, with a rank."""
    s = users.orderBy(F.desc("created_at"), F.desc("id")).limit(signups).select(
        F.lit("signup").alias("kind"), F.col("created_at").alias("at"), "id",
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("target"), F.col("username").alias("actor"),
    )
    admin = dedup_log(log.filter(F.col("feature").startswith("admin:")))
    part = lambda i: F.when(F.regexp_extract("feature", ADMIN_PATTERN, i) != "", F.regexp_extract("feature", ADMIN_PATTERN, i))
    a = admin.orderBy(F.desc("created_at"), F.desc("id")).limit(admin_events).select(
        F.lit("admin").alias("kind"), F.col("created_at").alias("at"), "id",
        F.regexp_extract("feature", ADMIN_PATTERN, 1).alias("action"), part(2).alias("target"), part(3).alias("actor"),
    )
    merged = s.unionByName(a)
    w = Window.orderBy(F.desc("at"), F.desc("id"))
    return merged.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= keep).select(
        "rank", "kind", "at", "id", "action", "target", "actor"
    )


ACTIVITY_FEED_SQL = r"""
WITH s AS (
  SELECT 'signup' AS kind, CAST(created_at AS TIMESTAMP) AS "at", id, CAST(NULL AS VARCHAR) AS action,
         CAST(NULL AS VARCHAR) AS target, username AS actor
  FROM users ORDER BY created_at DESC, id DESC LIMIT 5
), d AS (SELECT DISTINCT ON (id) * FROM feature_view_log),
a AS (
  SELECT 'admin' AS kind, CAST(created_at AS TIMESTAMP) AS "at", id,
         regexp_extract(feature, '^admin:([^:|]*)(?::([^|]*))?(?:\|actor:(.*))?$', 1) AS action,
         NULLIF(regexp_extract(feature, '^admin:([^:|]*)(?::([^|]*))?(?:\|actor:(.*))?$', 2), '') AS target,
         NULLIF(regexp_extract(feature, '^admin:([^:|]*)(?::([^|]*))?(?:\|actor:(.*))?$', 3), '') AS actor
  FROM d WHERE feature LIKE 'admin:%' ORDER BY created_at DESC, id DESC LIMIT 20
), m AS (SELECT * FROM s UNION ALL SELECT * FROM a)
SELECT CAST(row_number() OVER (ORDER BY "at" DESC, id DESC) AS INTEGER) AS rank, kind, "at", id, action, target, actor
FROM m QUALIFY rank <= 15
"""


def activity_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity_feed(t.users, t.feature_view_log)


# -------------------------------------------------------- conversation digest


def conversation_digest(turns: DataFrame, roles=("user", "model"), max_chars: int = 4000, last_n: int = 60,
                        title_chars: int = 70) -> DataFrame:
    """Per conversation: number of kept turns and a title from the first kept user turn.

    Kept turns have an accepted role and non-blank text, cut to ``max_chars``;
    only the last ``last_n`` by turn number count. The ``row_number`` limit
    is applied per partition before the shuffle.
    """
    kept = turns.filter(F.col("role").isin(*roles) & F.col("text").isNotNull() & (F.trim("text") != "")).select(
        "conv_id", "turn", "role", F.substring(F.trim("text"), 1, max_chars).alias("text")
    )
    w = Window.partitionBy("conv_id").orderBy(F.desc("turn"))
    last = kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last_n)
    title_src = F.when(F.col("role") == "user", F.struct("turn", "text"))
    out = last.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"), F.min(title_src).alias("_t"))
    title = F.substring(collapse_spaces(F.col("_t.text")), 1, title_chars)
    return out.select("conv_id", "turns", title.alias("title"))


def conversation_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversation_digest(Tables(spark, tables_dir).conversations)


CONVERSATION_DIGEST_SQL = r"""
WITH k AS (
  SELECT conv_id, turn, role, substr(trim(text), 1, 4000) AS text FROM conversations
  WHERE role IN ('user', 'model') AND text IS NOT NULL AND trim(text) <> ''
), l AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM k
)
SELECT conv_id, count(*) AS turns,
       substr(trim(regexp_replace(arg_min(CASE WHEN role = 'user' THEN text END, CASE WHEN role = 'user' THEN turn END), '\s+', ' ', 'g')), 1, 70) AS title
FROM l WHERE rn <= 60 GROUP BY conv_id
"""


# ------------------------------------------------------------ saved listings


def latest_saved_per_user(users: DataFrame, saved: DataFrame, sales: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` newest saved valuations with the mean coordinates of their town's located sales."""
    w = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("id"))
    top = saved.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    top = top.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    located = sales.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    centres = located.groupBy(F.upper(F.trim("town")).alias("_town")).agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lng"))
    out = top.join(centres, F.upper(F.trim(top["town"])) == centres["_town"], "left")
    return out.select(
        "user_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("saved_id"), "town", "flat_type", "predicted_price", "lat", "lng"
    )


def latest_saved_per_user_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latest_saved_per_user(t.users, t.saved_predictions, t.resale_prices, k)


LATEST_SAVED_PER_USER_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rn FROM saved_predictions
  WHERE user_id IN (SELECT id FROM users)
), c AS (
  SELECT upper(trim(town)) AS t, avg(latitude) AS lat, avg(longitude) AS lng FROM resale_prices
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
)
SELECT user_id, CAST(rn AS INTEGER) AS rank, id AS saved_id, town, flat_type, predicted_price, c.lat, c.lng
FROM r LEFT JOIN c ON upper(trim(r.town)) = c.t WHERE rn <= 3
"""


def review_listing(reviews: DataFrame, users: DataFrame, limit: int = 500) -> DataFrame:
    """Newest reviews with the author's username and email ('' when the author is unknown)."""
    top = reviews.orderBy(F.desc("created_at"), F.desc("id")).limit(limit)
    u = users.select(F.col("id").alias("_uid"), "username", "email")
    out = top.join(u, top["user_id"] == u["_uid"], "left")
    return out.select(
        "id", "rating", "is_approved", "created_at",
        F.coalesce("username", F.lit("")).alias("username"), F.coalesce("email", F.lit("")).alias("email"),
    )


def review_listing_job(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review_listing(t.reviews, t.users, limit)


REVIEW_LISTING_SQL = """
WITH t AS (SELECT * FROM reviews ORDER BY created_at DESC, id DESC LIMIT 500)
SELECT t.id, t.rating, t.is_approved, CAST(t.created_at AS TIMESTAMP) AS created_at,
       coalesce(u.username, '') AS username, coalesce(u.email, '') AS email
FROM t LEFT JOIN users u ON u.id = t.user_id
"""


# ------------------------------------------------------------------- samples


def seeded_order(seed: int, *cols) -> Column:
    """A pseudo-random order that depends only on the seed and the row's key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_reviews(reviews: DataFrame, users: DataFrame, n: int = 5, min_rating: int = 4, seed: int = 0) -> DataFrame:
    """``n`` approved reviews rated at least ``min_rating``, chosen by seeded hash, with the author's tier."""
    n = max(1, min(20, int(n)))
    min_rating = max(1, min(5, int(min_rating)))
    cand = reviews.filter(F.col("is_approved") & (F.col("rating") >= F.lit(min_rating)))
    chosen = cand.orderBy(seeded_order(seed, "id"), "id").limit(n)
    u = users.select(F.col("id").alias("_uid"), "subscription_tier")
    out = chosen.join(u, chosen["user_id"] == u["_uid"], "left")
    return out.select("id", "rating", "content", F.coalesce("subscription_tier", F.lit("general")).alias("tier"))


def sample_reviews_job(spark: SparkSession, tables_dir: str, n: int = 5, min_rating: int = 4, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sample_reviews(t.reviews, t.users, n, min_rating, seed)


def sample_rows(sales: DataFrame, n: int = 20_000, seed: int = 0) -> DataFrame:
    """``min(n, candidates)`` complete sales chosen by seeded hash of ``txn_id``; independent of partitioning.

    Each task keeps its first ``n`` rows before the final merge. Spark reserves memory for ``n`` rows
    in every task, so the sort is left out when all candidates are wanted anyway.
    """
    cols = ["txn_id", "resale_price", "floor_area_sqm", "flat_type", "town"]
    cand = sales.select(*cols).dropna(subset=cols[1:])
    if cand.count() <= n:
        return cand
    return cand.orderBy(seeded_order(seed, "txn_id"), "txn_id").limit(n)


def sample_rows_job(spark: SparkSession, tables_dir: str, n: int = 20_000, seed: int = 0) -> DataFrame:
    return sample_rows(Tables(spark, tables_dir).resale_prices, n, seed)
