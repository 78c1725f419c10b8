"""Jobs that maintain the service's monitoring tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.functions.times import utc_date
from paperloom.operators import profiles
from paperloom.operators.conversations import build_inference_records
from paperloom.operators.traces import assembled_traces, deduplicate_and_sort_spans
from paperloom.sources.lake import Lake, Table, TableSpec
from paperloom.sources.layers import KeyedTable

_INFERENCE_LOG_SCHEMA = """
    request_id string, client_request_id string, status_code int, duration_ms bigint, model_version string,
    output_items bigint, request string, response string, request_date date"""


def log_requests(
    lake: Lake, prefix: str, requests: DataFrame, events: DataFrame
) -> Table:
    """Append requests that are not already logged to the date-partitioned ``<prefix>_payload`` table."""
    table = lake.table(
        TableSpec(f"{prefix}_payload", _INFERENCE_LOG_SCHEMA, "request_date")
    )
    min_date, max_date = requests.agg(
        utc_date(F.min("received_at")), utc_date(F.max("received_at"))
    ).first()
    table.append_new(
        build_inference_records(requests, events),
        ["request_id"],
        F.col("request_date").between(min_date, max_date),
    )
    return table


def ordered_spans_table(lake: Lake) -> KeyedTable:
    """Return the table of all spans with their inputs and outputs, sorted so that reading a trace is one range scan."""
    return KeyedTable(
        lake.spark, lake.path("ordered_spans"), schemas.SPANS, ["trace_id", "span_id"]
    )


def store_traces(lake: Lake, spans: DataFrame, traces: DataFrame) -> DataFrame:
    """Upsert the sorted spans and return one summary row per affected trace, computed from all its stored spans."""
    table = ordered_spans_table(lake)
    table.upsert(deduplicate_and_sort_spans(spans))
    return assembled_traces(table.read_touched("trace_id"), traces)


def value_dictionary_table(lake: Lake) -> KeyedTable:
    """Return the table of distinct values in the paper table's text columns. It is empty until first built."""
    schema = "column_name string, value string, row_count bigint, papers bigint"
    return KeyedTable(
        lake.spark, lake.path("value_dictionary"), schema, ["column_name", "value"]
    )


def store_value_dictionary(
    lake: Lake, papers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rebuild and return the value dictionary for the given columns of the paper table."""
    table = value_dictionary_table(lake)
    table.replace(profiles.value_dictionary(papers, columns))
    return table.read()


def column_examples_table(lake: Lake) -> KeyedTable:
    """Return the table of example values for each column of the paper table. It is empty until first built."""
    schema = "column_name string, position int, value string"
    return KeyedTable(
        lake.spark, lake.path("column_examples"), schema, ["column_name", "position"]
    )


def store_paper_profile(lake: Lake, papers: DataFrame) -> profiles.TableProfile:
    """Rebuild and return the paper table's column examples and value dictionary."""
    examples = column_examples_table(lake)
    examples.replace(profiles.column_examples(papers, profiles.EXAMPLE_COLUMNS))
    return profiles.TableProfile(
        examples.read(),
        store_value_dictionary(lake, papers, profiles.DICTIONARY_COLUMNS),
    )


def load_paper_profile(lake: Lake) -> profiles.TableProfile | None:
    """Load the latest profile written by ``store_paper_profile``, or return None if it has never run."""
    examples = column_examples_table(lake)
    dictionary = value_dictionary_table(lake)
    return (
        profiles.TableProfile(examples.read(), dictionary.read())
        if dictionary.store.version
        else None
    )
