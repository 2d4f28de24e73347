"""Plan checks: batch jobs stay in the JVM and read only the columns they use."""

import importlib

import pytest

BATCH = {
    "telemetry": ["app_lifecycle", "app_events", "app_inventory", "firmware_fingerprints",
                  "firmware_build_counts", "package_device_counts", "top_packages",
                  "approx_package_devices", "collector_line_counts", "log_line_quarantine",
                  "late_upload_counts"],
    "logs": ["log_join", "log_cogroup_report", "net_asset_enrich"],
    "assets": ["asset_update_match", "asset_upsert", "asset_text_search"],
    "members": ["member_age_groups", "teen_member_value_maps"],
    "names": ["top_names", "births_by_year"],
    "series": ["site_moving_average", "device_trailing_sum"],
    "lines": ["word_count", "trimmed_length_total"],
    "graph": ["graph_triplets", "member_degrees", "max_degree", "inbound_labels",
              "oldest_follower", "neighbor_ids", "adult_subgraph"],
}
CASES = [(m, q) for m, qs in BATCH.items() for q in qs]


@pytest.mark.parametrize("mod,name", CASES)
def test_no_python_in_plan(spark, data_dir, mod, name):
    df = getattr(importlib.import_module(f"fleetlens.plans.{mod}"), name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_lifecycle_reads_only_the_line_text(spark, data_dir):
    from fleetlens.plans import telemetry
    plan = telemetry.app_lifecycle(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
