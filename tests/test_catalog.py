"""Every report answers through spark.sql with the rows of its DataFrame job."""

from __future__ import annotations

import os

from feedwatch import catalog, jobs


def test_views_answer_through_sql(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    names = catalog.register(spark, tables_dir, as_of="2024-04-01 00:20:00")
    assert len(names) == 35
    for name in ("vw_dashboard_route_delay_rank", "vw_poll_health_score",
                 "vw_batch_volume_anomaly", "vw_dashboard_quality_timeline"):
        via_sql = sorted(map(tuple, spark.sql(f"SELECT * FROM {name}").collect()))
        direct = sorted(map(tuple, getattr(jobs, name[3:])(spark, tables_dir).collect()))
        assert via_sql == direct, name
    row = spark.sql("SELECT count(*) FROM vw_trip_delay_by_route WHERE stop_update_count >= 10"
                    ).first()[0]
    assert row == spark.sql("SELECT count(*) FROM vw_dashboard_route_delay_rank").first()[0]
