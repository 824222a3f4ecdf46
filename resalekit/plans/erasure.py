"""Erasing accounts together with everything stored about them.

An erasure first writes down its accounts and how many rows go with each. It then rewrites the
dependent tables and the accounts, in this order, and records itself in an audit table. A stopped
erasure is one that was written down but not recorded; the next run finishes it before anything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators.usage import SUSPENDED_PREFIX
from resalekit.session import scratch_path
from resalekit.sources import sinks
from resalekit.sources.tables import Tables

#: The tables that name an account in ``user_id``, and the audit column that counts their erased rows.
DEPENDENT = {"feature_view_log": "log_rows", "saved_predictions": "saved_rows", "reviews": "review_rows"}


def stored_tables(given: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """The tables as earlier erasures left them; those not rewritten yet are as ``given``."""
    spark = given["users"].sparkSession
    found = {name: sinks.read_current(spark, f"{out_dir}/{name}") for name in given}
    return {name: given[name] if found[name] is None else found[name] for name in given}


def accounts_to_erase(tables: dict[str, DataFrame], user_ids: DataFrame | None) -> DataFrame:
    """One row per chosen account that exists, with the number of its rows in each dependent table."""
    users = tables["users"]
    if user_ids is None:
        chosen = users.where(F.col("password_hash").startswith(SUSPENDED_PREFIX))
    else:
        chosen = users.join(user_ids.select(F.col("user_id").alias("_wanted")), F.col("id") == F.col("_wanted"), "left_semi")
    out = chosen.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    for name, counted in DEPENDENT.items():
        out = out.join(tables[name].groupBy("user_id").agg(F.count("*").alias(counted)), "user_id", "left")
    return out.fillna(0, list(DEPENDENT.values()))


def _unfinished(spark: SparkSession, out_dir: str) -> str | None:
    latest = sinks.current_version(spark, f"{out_dir}/erasure_requests")
    audit = sinks.read_current(spark, f"{out_dir}/erasure_audit")
    return latest if latest and (audit is None or audit.where(F.col("request") == latest).isEmpty()) else None


def _finish(given: dict[str, DataFrame], request: str, out_dir: str) -> DataFrame:
    """Carry out a written request, leaving out what an earlier run has done of it."""
    accounts = given["users"].sparkSession.read.parquet(request)
    gone = accounts.select(F.col("user_id").alias("_gone"))
    for name in (*DEPENDENT, "users"):
        table = stored_tables(given, out_dir)[name]
        erased = table["id" if name == "users" else "user_id"] == gone["_gone"]
        if not table.join(gone, erased, "left_semi").isEmpty():
            sinks.write_version(table.join(gone, erased, "left_anti"), f"{out_dir}/{name}")
    sinks.append_part(accounts.select(F.lit(request).alias("request"), F.current_timestamp().alias("erased_at"), "*"), f"{out_dir}/erasure_audit")
    return accounts


def erase_accounts(given: dict[str, DataFrame], out_dir: str, user_ids: DataFrame | None = None) -> DataFrame:
    """Erase accounts from ``users`` and the dependent tables under ``out_dir``; returns one row per erased account.

    ``user_ids`` (a column ``user_id``) names the accounts, by default all suspended ones; ids without an
    account are ignored, and so are rows of accounts that do not exist. The result includes the accounts of
    a stopped erasure that this run finished. Repeating a finished erasure changes nothing.
    """
    spark = given["users"].sparkSession
    stopped = _unfinished(spark, out_dir)
    done = [_finish(given, stopped, out_dir)] if stopped else []
    accounts = accounts_to_erase(stored_tables(given, out_dir), user_ids)
    if not accounts.isEmpty():
        done.append(_finish(given, sinks.write_version(accounts, f"{out_dir}/erasure_requests"), out_dir))
    return reduce(DataFrame.unionByName, done) if done else accounts


def account_erasure_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase all suspended accounts."""
    t = Tables(spark, tables_dir)
    given = {name: getattr(t, name) for name in ("users", *DEPENDENT)}
    return erase_accounts(given, out_dir or scratch_path(spark, "erasure")).select("user_id", *DEPENDENT.values())
