"""Schema definitions for the service's tables.

A *packed minute* is a UTC timestamp encoded as a yyyyMMddHHmm integer. ``published`` and ``processed``
use this encoding, and ``processed`` also serves as the id of the ingest batch that wrote the row.
"""

FEED_ENTRIES = """
    entry_id string, title string, authors array<struct<name: string>>, summary string, pdf_url string,
    published timestamp, categories array<string>, listed_at timestamp"""

DOWNLOADS = "pdf_url string, attempt int, status int, content binary"

PAPERS = """
    paper_id string, title string, authors array<string>, summary string, pdf_url string,
    published bigint, processed bigint, volume_path string, ingest_ts timestamp"""

PARSED_DOCS = "path string, parsed_content string, processed bigint"

PAGES = "page_id bigint, url string, html string"

METADATA_COLUMNS = ("title", "summary", "authors", "year", "month", "day")
CHUNK_COLUMNS = ("paper_id", "chunk_id", "text", "id", *METADATA_COLUMNS)

CHUNKS = """
    paper_id string, chunk_id string, text string, id string,
    title string, summary string, authors string, year int, month int, day int"""

INDEXED_CHUNKS = f"{CHUNKS}, embedding array<float>"

CHUNK_CHANGES = (
    f"{CHUNKS}, change_type string, commit_ts timestamp, commit_version bigint"
)

HOSTED_VECTORS = "id string, text string, embedding array<float>"

QUESTIONS = (
    "query_id bigint, query_text string, filter_year string, query_vector array<float>"
)

# A structured request against the paper table. Both bounds are packed minutes; unspecified fields are null.
REQUEST_FIELDS = """
    kind: string, paper_id: string, topic: string, author: string,
    published_from: bigint, published_to: bigint, newest: int"""

TABLE_QUESTIONS = f"question_id bigint, conversation_id bigint, question string, request struct<{REQUEST_FIELDS}>"

AGENT_REQUESTS = """
    request_id string, received_at timestamp, messages array<struct<role: string, content: string>>,
    custom_inputs struct<session_id: string, request_id: string>,
    git_sha string, endpoint_name string, model_version string, status_code int, duration_ms bigint"""

RESPONSE_EVENTS = """
    request_id string, seq bigint, event_type string,
    item struct<type: string, role: string, content: array<struct<text: string>>,
                call_id: string, name: string, arguments: string>,
    delta string, emitted_at timestamp"""

TRACES = """
    trace_id string, experiment_name string, client_request_id string, request_time timestamp,
    tags map<string, string>, metadata map<string, string>,
    inputs string, outputs array<struct<text: string>>"""

SPANS = """
    span_id bigint, trace_id string, parent_id bigint, name string, span_type string,
    start_ts timestamp, duration_ms bigint, status string, inputs string, outputs string"""

ASSESSMENTS = """
    assessment_id bigint, trace_id string, name string, source_type string, source_id string,
    value int, chunk_key string, created_at timestamp"""

TABLE_SCHEMAS = {
    "feed_entries": FEED_ENTRIES,
    "downloads": DOWNLOADS,
    "papers": PAPERS,
    "parsed_docs": PARSED_DOCS,
    "indexed_chunks": INDEXED_CHUNKS,
    "chunk_changes": CHUNK_CHANGES,
    "questions": QUESTIONS,
    "table_questions": TABLE_QUESTIONS,
    "agent_requests": AGENT_REQUESTS,
    "response_events": RESPONSE_EVENTS,
    "traces": TRACES,
    "spans": SPANS,
    "assessments": ASSESSMENTS,
    "hosted_vectors": HOSTED_VECTORS,
    "pages": PAGES,
}

# The embedding model that produced the vectors in these tables.
HOSTED_MODEL = "hosted"
EMBEDDING_DIMENSIONS = 64
