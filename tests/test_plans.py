"""Physical plans of the relational jobs stay in the JVM and never pair every row with every row."""

import pytest

from scanfiler import jobs
from scanfiler.operators import naming

RELATIONAL = [
    "list_entries", "filter_pdfs", "parse_paths", "clean_names", "invalid_names", "shared_output_folders",
    "unlisted_files", "file_type_inventory", "duplicate_documents", "resolve_orientation", "trial_acceptance",
    "orientation_summary", "detector_error_summary", "folder_presence", "empty_folders", "skip_processed",
    "pending_backlog", "progress_summary", "progress_by_batch", "reprocessed_documents", "ledger_orphans",
    "customer_last_activity", "ready_files", "admission_latency", "arrivals_from_events", "late_events",
    "stale_arrivals", "update_ledger", "filed_tree_growth",
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_plan(spark, small, name, capsys):
    capsys.readouterr()
    getattr(jobs, name)(spark, small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRING if n in plan]


def test_skip_processed_reads_no_document_bytes(spark, small, capsys):
    capsys.readouterr()
    jobs.skip_processed(spark, small).explain(mode="formatted")
    plan = capsys.readouterr().out
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not [s for s in schemas if "content" in s]


@pytest.mark.parametrize("name", ["resolve_collisions", "pages_per_customer"])
def test_python_gets_few_documents_at_a_time(spark, small, name, monkeypatch, capsys):
    """An Arrow batch would hold the bytes of thousands of documents."""
    monkeypatch.setattr(naming, "resolve_collisions", lambda named, occupied: named)
    capsys.readouterr()
    getattr(jobs, name)(spark, small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
