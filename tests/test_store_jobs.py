"""Jobs over the stored tables: the refresh, the audit against raw lines, and account erasure."""

import pytest
from resalekit.plans import erasure
from resalekit.sources import sinks


def account_tables(spark):
    users = [(1, "__SUSPENDED__::x"), (2, "ok"), (3, "__SUSPENDED__::y"), (4, None)]
    rows = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 9), (13, None)], "id long, user_id long")
    return {"users": spark.createDataFrame(users, "id long, password_hash string"), "feature_view_log": rows, "saved_predictions": rows.where("id > 10"), "reviews": rows.where("id = 10").distinct()}


@pytest.mark.parametrize("stop_at", [None, "feature_view_log", "users", "audit"])
def test_erasure_takes_everything_of_an_account_also_after_a_stop(spark, tmp_out, monkeypatch, stop_at):
    given = account_tables(spark)
    if stop_at:
        write = "append_part" if stop_at == "audit" else "write_version"
        whole = getattr(sinks, write)

        def stopping(df, dest, **options):
            if dest.endswith(stop_at):
                raise InterruptedError
            return whole(df, dest, **options)

        with monkeypatch.context() as broken, pytest.raises(InterruptedError):
            broken.setattr(sinks, write, stopping)
            erasure.erase_accounts(given, tmp_out)
    done = erasure.erase_accounts(given, tmp_out)
    assert sorted(map(tuple, done.collect())) == [(1, 2, 0, 1), (3, 0, 0, 0)]
    left = erasure.stored_tables(given, tmp_out)
    assert sorted(r.id for r in left["users"].collect()) == [2, 4]
    assert sorted(r.id for r in left["feature_view_log"].collect()) == [11, 12, 13] and left["reviews"].isEmpty() and left["saved_predictions"].count() == 3
    assert erasure.erase_accounts(given, tmp_out).isEmpty()
    assert sinks.read_current(spark, f"{tmp_out}/erasure_audit").count() == 2


def test_erasure_of_named_accounts_ignores_unknown_ids(spark, tmp_out):
    wanted = spark.createDataFrame([(2,), (2,), (9,)], "user_id long")
    assert list(map(tuple, erasure.erase_accounts(account_tables(spark), tmp_out, wanted).collect())) == [(2, 1, 1, 0)]
