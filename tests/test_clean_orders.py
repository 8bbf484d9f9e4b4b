"""The clean orders table and its rejected lines."""

from __future__ import annotations

import pytest

from tallyframe.plans import orders
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_orders_match_reference_sql(spark, scratch_dir, request, folder):
    data = request.getfixturevalue(folder)
    for _ in range(2):  # a rerun replaces both tables
        clean = orders.publish_clean_orders(spark, data, scratch_dir)
    assert_same(clean, data, orders.CLEAN_ORDERS_SQL)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    lines = spark.read.parquet(f"{data}/order_lines.parquet")
    assert clean.count() + rejected.count() == lines.count()
    assert rejected.select("line_no", "line").exceptAll(lines.select("line_no", "line")).isEmpty()


def test_reasons_and_values(spark, scratch_dir):
    header = "game_id,unit_id,unit_order,location,target,target_dest,success,reason,turn_num"
    rows = [
        (1, header), (2, '1,7,MOVE," Kiel ",Holland,,1,,3'), (3, '"1","7","move","kiel","HOLLAND","","1","","3"\r'),
        (4, "1,7,MOVE,Kiel,Holland,,2,,3"), (5, "1,7,,Kiel,Holland,,1,,3"), (6, "99999999999999999999,7,MOVE,,,,1,,3"),
        (7, ""), (8, None), (9, '1,7,HOLD,"Kiel, north",,,0,Bounced ,4'), (10, "1,7,MOVE,Kiel,Holland,,1,,3,extra"),
    ]
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(f"{scratch_dir}/in/order_lines.parquet")
    clean = orders.publish_clean_orders(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("line_no").collect()
    assert [tuple(r) for r in clean] == [
        (2, 1, 7, "move", "kiel", "holland", None, True, None, 3),
        (9, 1, 7, "hold", "kiel, north", None, None, False, "Bounced", 4)]
    rejected = spark.read.parquet(f"{scratch_dir}/out/rejected").collect()
    assert {r.line_no: r.reason for r in rejected} == {
        1: "header", 3: "repeated", 4: "bad value", 5: "bad value", 6: "bad value", 7: "bad value", 8: "bad value", 10: "repeated"}
    assert {r.line_no: r.line for r in rejected} == {n: line for n, line in rows if n not in (2, 9)}
