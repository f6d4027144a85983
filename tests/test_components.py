"""Run families over long chains of links."""

from __future__ import annotations

from lanevault.operators.components import flowcell_run_components


def test_a_long_chain_is_one_family(spark):
    rows = [(f"run{n:03}{half}", f"FC{n + half}", "A1", str(1000 + n), None) for n in range(200) for half in (0, 1)]
    rows.append(("alone", "FCX", "A2", "1", None))
    names = spark.createDataFrame(rows, "name string, flowcell_id string, instrument string, run_number string, parse_error string")
    found = {row.name: (row.family, row.family_size) for row in flowcell_run_components(names).collect()}
    assert found.pop("alone") == ("alone", 1)
    assert set(found.values()) == {("run0000", 400)}
