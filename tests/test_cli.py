"""End-to-end CLI tests, from a settings file to stored results. The questions are synthetic test data."""

import uuid
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.cli import main
from paperloom.config import ENVIRONMENTS, Settings
from paperloom.environment import Environment
from paperloom.jobs import tables
from paperloom.jobs.evaluation import metrics_table
from paperloom.models.prompts import RUBRIC_TEMPLATE
from paperloom.plans import load_sql
from paperloom.session import materialize
from tests.comparing import assert_same_rows, rows, run_sql, values
from tests.datasets import document, make_df

FIRST_RUN = "202603020500"
SECOND_RUN = "202603030500"


@dataclass
class Deployment:
    """Test deployment with a settings file for an empty lake that reads its feed, downloads and logs from a dataset."""

    spark: SparkSession
    folder: Path
    dataset: str

    def __post_init__(self):
        self.config = self.folder / "paperloom.toml"
        self.config.write_text(f"""
            [shared]
            feed = "{self.dataset}/feed_entries.parquet"
            feed_format = "parquet"
            logs = "{self.dataset}"
            root = "overridden"

            [dev]
            namespace = "test_{uuid.uuid4().hex}"
            root = "{self.folder}/the lake"
            recorded_downloads = "{self.dataset}/downloads.parquet"
            download_limits = {{ concurrency = 2, per_second = 10000 }}
        """)

    @property
    def env(self) -> Environment:
        return Environment(self.spark, Settings.load(self.config))

    def configure(self, **settings):
        with self.config.open("a") as config_file:
            config_file.writelines(
                f'{name} = "{value}"\n' for name, value in settings.items()
            )

    def questions(self, *lines) -> Path:
        path = self.folder / f"{uuid.uuid4().hex}.txt"
        path.write_text("\n".join(lines))
        return path

    def run(self, *arguments):
        main([*map(str, arguments), "--config", str(self.config)])

    def result(self, *arguments) -> DataFrame:
        output_path = self.folder / uuid.uuid4().hex
        self.run(*arguments, "--output", output_path)
        return self.spark.read.parquet(str(output_path))


@pytest.fixture
def fresh(spark, sample, tmp_path):
    return Deployment(spark, tmp_path, sample)


@pytest.fixture
def ingested(fresh):
    fresh.run("ingest", "--minute", FIRST_RUN)
    return fresh


def get_longest_chunk(chunks_df):
    return chunks_df.orderBy(F.length("text").desc(), "id").first()


def test_ingest_then_evaluate(ingested, sample, capsys):
    ingested.run(
        "evaluate", ingested.questions("What is new in the field?"), "--git-sha", "abc"
    )

    paper_ids = values(ingested.env.papers(), "paper_id")
    assert set(paper_ids) == {
        row["paper_id"] for row in run_sql(load_sql("ingest_first_run"), sample)
    }
    [answer] = values(
        ingested.env.lake.table(tables.EVALUATION_ANSWERS).read(), "answer"
    )
    assert any(f"[{paper_id}]" in answer for paper_id in paper_ids)
    assert (
        values(metrics_table(ingested.env.lake).read(), "run_id", "git_sha", "scored")
        == [("local", "abc", 1)] * 3
    )
    assert "word_count_check" in capsys.readouterr().out
    setup = (
        ingested.env.lake.table(tables.EVALUATION_SETUPS)
        .read_partition("local")
        .first()["setup"]
    )
    assert (setup["writer"], setup["papers_version"], setup["reranker"]) == (
        "offline-writer",
        FIRST_RUN,
        None,
    )
    assert "title" in values(ingested.result("profile-papers"), "column_name")
    count_df = ingested.result(
        "ask-table", ingested.questions("How many papers are there?")
    )
    assert values(count_df, "papers") == [len(paper_ids)]


def test_incremental_ingest_updates_cell_index(ingested):
    ingested.run("cluster-index")
    ingested.run("ingest", "--minute", SECOND_RUN)

    assert ingested.env.search().cells is not None
    new_chunk = get_longest_chunk(
        ingested.env.lake.table(tables.CHUNKS).read_partition(int(SECOND_RUN))
    )
    questions_path = ingested.questions(new_chunk["text"])
    hits_df = ingested.result(
        "search", questions_path, "--hits", 1, "--where", f"year={new_chunk['year']}"
    )
    assert values(hits_df, "id") == [new_chunk["id"]]


def test_backfill_propagates_corrected_parser_output_to_index(ingested):
    parsed_docs_table = ingested.env.lake.table(tables.PARSED_DOCS)
    corrected_content = F.lit(
        document({"id": 1, "type": "text", "content": "corrected"})
    )
    parsed_docs_table.replace_partition(
        materialize(
            parsed_docs_table.read().withColumn("parsed_content", corrected_content)
        ),
        int(FIRST_RUN),
    )
    ingested.run("backfill")

    chunks = values(
        ingested.env.lake.table(tables.CHUNKS).read(), "id", "text", "title"
    )
    for options in ([], ["--compare"]):
        ingested.run("sync-index", *options)
        assert values(ingested.env.index().chunks, "id", "text", "title") == chunks
    assert {text for _, text, _ in chunks} == {"corrected"}


def test_learned_embedder_requires_separate_index(ingested):
    chunk_ids = values(ingested.env.index().chunks, "id")
    ingested.run("train", "embedder", ingested.folder / "embedder")
    ingested.configure(learned_embedder=ingested.folder / "embedder")
    with pytest.raises(ValueError, match="was embedded with"):
        ingested.run("sync-index")

    ingested.configure(index="learned")
    ingested.run("sync-index")
    assert values(ingested.env.index().chunks, "id") == chunk_ids


def test_streamed_documents_become_searchable(fresh):
    parsed_content = document({"id": 1, "type": "text", "content": "streamed text"})
    landing_dir = str(fresh.folder / "landing")
    make_df(
        fresh.spark,
        "parsed_docs",
        [{"path": "/p.pdf", "parsed_content": parsed_content, "processed": 1}],
    ).write.save(landing_dir)
    assert values(fresh.result("stream", "documents", landing_dir), "id") == ["p_1"]
    assert values(fresh.result("search", fresh.questions("streamed")), "id") == ["p_1"]


def test_streamed_files_are_indexed(fresh):
    landing_dir = fresh.folder / "landing"
    landing_dir.mkdir()
    (landing_dir / "unlisted.pdf").write_text("streamed text")
    fresh.run("stream", "files", landing_dir)
    assert values(fresh.env.index().chunks, "id", "text") == [
        ("unlisted_0", "streamed text")
    ]


def test_judge_command_is_idempotent(fresh):
    fresh.run("judge")
    assessment_ids = values(fresh.env.assessments(), "assessment_id")
    fresh.run("judge")
    assert values(fresh.env.assessments(), "assessment_id") == assessment_ids
    assert (
        len(assessment_ids)
        == len(set(assessment_ids))
        > fresh.env.log("assessments").count()
    )


def test_tune_judge_updates_current_rubric(fresh):
    assert fresh.env.rubric() == RUBRIC_TEMPLATE
    [tuned_rubric] = values(
        fresh.result("tune-judge", "--generations", 1).filter("chosen"), "instructions"
    )
    assert fresh.env.rubric() == tuned_rubric != RUBRIC_TEMPLATE


@pytest.mark.parametrize(
    "command, statement",
    [("align-judge", "judge_alignment"), ("log-runs", "evaluate_recorded_runs")],
)
def test_log_commands_match_reference_sql(fresh, sample, command, statement):
    assert_same_rows(rows(fresh.result(command)), run_sql(load_sql(statement), sample))


def test_plan_command_writes_output(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    main(["plan", "latest_papers", sample, "--output", output_path])
    assert_same_rows(
        rows(spark.read.parquet(output_path)),
        run_sql(load_sql("latest_papers"), sample),
    )


def test_rejects_unknown_and_undefined_environments(fresh):
    with pytest.raises(SystemExit):
        fresh.run("ingest", "--env", "shared")
    for environment in ("shared", "prd"):
        with pytest.raises(ValueError, match=environment):
            Settings.load(fresh.config, environment)


@pytest.mark.parametrize("environment", ENVIRONMENTS)
def test_example_settings_load(environment):
    settings = Settings.load(
        Path(__file__).parent.parent / "paperloom.example.toml", environment
    )
    assert settings.namespace.endswith(environment)


def test_pages_are_indexed_and_pack_keywords_preserves_stored_answers(ingested, sample):
    ingested.run("add-pages", f"{sample}/pages.parquet", "--batch", 202603020600)
    ingested.run("sync-index")
    assert not ingested.env.index().chunks.filter("paper_id = '0'").isEmpty()
    assert ingested.result("pending-vectors").isEmpty()

    questions_path = ingested.questions(
        get_longest_chunk(ingested.env.index().chunks.dropna(subset=["year"]))["text"]
    )
    assert values(
        ingested.result("refresh-answers", questions_path), "action", "status"
    ) == [("asked", "answered")]
    ingested.run("pack-keywords")
    assert values(
        ingested.result("refresh-answers", questions_path), "action", "status"
    ) == [("kept", "answered")]


def test_compare_runs_and_consensus_commands_return_results(fresh):
    assert (
        not fresh.result("compare-runs", "--confidence", 0.9)
        .filter("score_low < score_high")
        .isEmpty()
    )
    assert "polite_tone" in values(
        fresh.result("consensus", "--rounds", 1, "--table", "priors"), "name"
    )
