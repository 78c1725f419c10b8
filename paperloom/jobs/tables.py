"""Specs for the lake tables maintained by batch jobs."""

from paperloom import schemas
from paperloom.sources.fetch import DOWNLOAD_RESULT_SCHEMA
from paperloom.sources.lake import TableSpec

PAPERS = TableSpec("papers", schemas.PAPERS, "processed")
PARSED_DOCS = TableSpec("parsed_docs", schemas.PARSED_DOCS, "processed")
CHUNKS = TableSpec("chunks", f"{schemas.CHUNKS}, processed bigint", "processed")
CHUNK_CHANGES = TableSpec("chunk_changes", schemas.CHUNK_CHANGES, "commit_version")
CHUNK_VECTORS = TableSpec(
    "chunk_vectors",
    "id string, has_terms boolean, embedding array<float>, model string",
    "model",
)

# The download result for every paper a batch attempted. Restarted jobs resume from this table.
DOWNLOAD_LOG = TableSpec(
    "download_log",
    f"""paper_id string, title string, authors array<string>, summary string, pdf_url string,
    published bigint, volume_path string, {DOWNLOAD_RESULT_SCHEMA}, tried_at timestamp, processed bigint""",
    "processed",
)
FAILED_DOWNLOADS = TableSpec(
    "failed_downloads",
    "paper_id string, pdf_url string, attempts int, last_status int, error string, processed bigint",
    "processed",
)
UNREADABLE_FILES = TableSpec(
    "unreadable_files", "path string, error string, processed bigint", "processed"
)
QUARANTINED_DOCS = TableSpec(
    "quarantined_docs",
    "path string, parsed_content string, reason string, processed bigint",
    "processed",
)

MODEL_REPLIES = TableSpec(
    "model_replies",
    "prompt_key binary, reply string, error string, attempts int, duration_ms bigint, model string",
    "model",
)
# Traces and spans of the library's own agent runs. These extend the served agent's log schemas with extra columns.
RUN_TRACES = TableSpec(
    "run_traces", f"{schemas.TRACES}, request_id string, run string", "run"
)
RUN_SPANS = TableSpec(
    "run_spans",
    f"{schemas.SPANS}, request_id string, step int, messages_sent int, tool_name string, run string",
    "run",
)

ASSESSMENTS = TableSpec("assessments", schemas.ASSESSMENTS)
UNUSABLE_REPLIES = TableSpec(
    "unusable_replies",
    "trace_id string, name string, source_id string, reply string, error string",
)
EVALUATION_SETUPS = TableSpec(
    "evaluation_setups",
    "git_sha string, setup map<string, string>, logged_at timestamp, run_id string",
    "run_id",
)
EVALUATION_ANSWERS = TableSpec(
    "evaluation_answers", "question string, answer string, run_id string", "run_id"
)
EVALUATION_SCORES = TableSpec(
    "evaluation_scores",
    """example_id string, question string, scorer string, given_output string, prediction string, reply string,
    score int, run_id string""",
    "run_id",
)
