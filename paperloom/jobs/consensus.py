"""Jobs that persist consensus labels and rater reliability estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paperloom.operators.consensus import EM_ITERATIONS, ConsensusResult, fit_consensus
from paperloom.sources.lake import Lake
from paperloom.sources.layers import LayeredStore, LayeredTable

_TABLES = {
    "verdicts": LayeredTable(
        "name string, trace_id string, chunk_key string, raters bigint, consensus int, confidence double"
    ),
    "priors": LayeredTable("name string, true_value int, chance double"),
    "confusion": LayeredTable(
        "name string, source_type string, source_id string, true_value int, value int, chance double"
    ),
}


def store_consensus(
    lake: Lake, assessments: DataFrame, rounds: int = EM_ITERATIONS
) -> ConsensusResult:
    """Refit the consensus model on all assessments, overwrite its three tables in one commit, and return them."""
    _store(lake).commit(
        fit_consensus(assessments, rounds)._asdict(), replace=True, rounds=rounds
    )
    return load_consensus(lake)


def load_consensus(lake: Lake) -> ConsensusResult:
    """Load the latest consensus result. Its tables are empty if no model has been fitted."""
    return ConsensusResult(*map(_store(lake).read, ConsensusResult._fields))


def _store(lake: Lake) -> LayeredStore:
    return LayeredStore(lake.spark, lake.path("consensus"), _TABLES)
