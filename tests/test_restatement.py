"""Restated deliveries change only their own weeks and brands, and end in the state of a full rebuild."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from mixweek.config import checkpoint_root, cut_lineage, work_tables
from mixweek.plans import model, restatement, stack


def written(folder) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def assert_rebuilt(spark, base, run, report) -> None:
    """The stored tables and the report equal a stack and a fit made from nothing."""
    st = cut_lineage(stack.weekly_stack(spark, base))
    stored = spark.read.parquet(f"{run}/weekly_stack").select(*st.columns)
    assert st.count() == stored.count() and st.exceptAll(stored).isEmpty()
    full = {(r["brand"], r["term"]): r["estimate"] for r in model.fit(st).collect()}
    found = {(r["brand"], r["term"]): r["estimate"] for r in report.collect()}
    assert found == pytest.approx(full, rel=1e-6, abs=1e-9)


def test_a_restated_week_touches_only_its_brand(spark, odd_dir, tmp_path, monkeypatch):
    base, run = tmp_path / "base", tmp_path / "run"
    shutil.copytree(odd_dir, base, copy_function=shutil.copyfile)
    os.chmod(base, 0o755)
    display = spark.read.parquet(f"{odd_dir}/display_delivery.parquet")
    first = restatement.restatement_model_refresh(spark, str(base), str(run))
    assert_rebuilt(spark, str(base), run, first)
    same = [r for r in first.collect() if r["weeks_changed"] == 0]
    assert all(r["estimate"] == r["previous_estimate"] for r in same)

    # Made up for the test: one brand delivers one week again, with a thousand impressions a row.
    brand, week = display.groupBy("brand").agg(F.max("date")).orderBy("brand").first()
    again = display.where((F.col("brand") == brand) & (F.col("date") == week)).withColumns({
        "served_impressions": F.lit("1,000"), "delivery_id": F.lit(10**9).cast("bigint"),
        "received_at": F.lit("2030-01-01").cast("timestamp")})
    os.mkdir(f"{base}/both")
    display.unionByName(again).write.parquet(f"{base}/both/display_delivery.parquet")
    os.remove(f"{base}/display_delivery.parquet")
    os.rename(f"{base}/both/display_delivery.parquet", f"{base}/display_delivery.parquet")
    before = written(run)

    def stop(weekly):
        raise InterruptedError("stopped between the weekly table and the model")

    with monkeypatch.context() as patched:
        patched.setattr(restatement, "model_terms", stop)
        with pytest.raises(InterruptedError):
            restatement.restatement_model_refresh(spark, str(base), str(run))
    report = restatement.restatement_model_refresh(spark, str(base), str(run))
    assert_rebuilt(spark, str(base), run, report)
    after = written(run)
    changed = {p.rsplit("/", 2)[1] for p in before.keys() - after.keys()}
    assert len(changed) == 1 and len(before.keys() - after.keys()) == 2
    assert all(after[p] == before[p] for p in before.keys() & after.keys())
    restatement.restatement_model_refresh(spark, str(base), str(run))
    assert written(run) == after


def test_work_tables_are_removed_after_their_block(spark):
    def stored() -> set:
        folder = checkpoint_root(spark).removeprefix("file:") + "/mixweek/stage"
        return set(os.listdir(folder)) if os.path.exists(folder) else set()

    kept = cut_lineage(spark.range(3))
    before = stored()
    with pytest.raises(ValueError), work_tables(spark):
        assert cut_lineage(spark.range(5)).count() == 5
        with work_tables(spark):
            cut_lineage(spark.range(7))
        assert len(stored() - before) == 1
        raise ValueError("a job that fails")
    assert stored() == before and kept.count() == 3
