"""Where the streaming jobs keep the ids they have seen."""

import pytest

from lakeshore.sources.schemas import LANDED_SCHEMAS
from lakeshore.streaming import jobs


@pytest.mark.parametrize("in_one_process", [False, True])
def test_seen_ids_are_kept_on_disk_on_a_cluster(spark, tmp_path, monkeypatch, in_one_process):
    monkeypatch.setattr(jobs, "_in_one_process", lambda spark: in_one_process)
    source, target, checkpoint = (str(tmp_path / name) for name in ("source", "landed", "checkpoint"))
    columns = [f"cast({'id' if f.name == 'RECID' else 'null'} as {f.dataType.simpleString()}) as {f.name}" for f in LANDED_SCHEMAS["ledger_trans"]]
    for delivery in (spark.range(0, 60), spark.range(40, 100)):
        delivery.selectExpr(*columns).write.mode("append").parquet(source)
        query = jobs.land_ledger_stream(spark, source, target, checkpoint, files_per_batch=100)
        metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
        assert any(name.startswith("rocksdb") for name in metrics) is not in_one_process
    assert sorted(r.RECID for r in jobs.read_landed_stream(spark, target).collect()) == list(range(100))
    assert spark.conf.get(jobs.STATE_STORE_CONF, None) is None
