import os

from lakeloom.operators import rejects


def test_rejects_are_stored_compressed(spark, scratch):
    rows = spark.sql("select 1L id, array('id_null') failed_rules, 'no id' reject_reason, timestamp_seconds(5) rejected_at")
    assert rejects.write_rejects(rows, scratch, "a")
    files = [name for name in os.listdir(f"{scratch}/batch_id=a") if name.startswith("part-")]
    assert files and all(name.endswith(".json.gz") for name in files)
    assert rejects.read_rejects(spark, scratch, rejects.reject_ddl([("id", "bigint")])).collect() == rows.collect()
