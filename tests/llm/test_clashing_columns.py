"""Operator output columns overwrite input columns of the same name, regardless of their type."""

import pytest
from pyspark.sql import functions as F

from paperloom.llm.mixing import plan_mix, build_ramp_schedules, with_training_index
from paperloom.llm.plans import load_tokenizer
from paperloom.llm.quality import apply_quality_rules
from paperloom.llm.secret_scan import SecretScanner, build_training_samples
from paperloom.llm.sharding import assign_shards
from paperloom.llm.substrings import remove_repeated_passages
from paperloom.llm.toxicity import ToxicityModel
from paperloom.llm.urls import UrlModel, label_by_host_words
from tests.llm.corpus import collect_sorted, make_documents_df

OPERATORS = {
    "urls": lambda df: UrlModel.fit(label_by_host_words(df)).judge(df),
    "secrets": lambda df: SecretScanner.fit(build_training_samples(df)).scan(df),
    "toxicity": lambda df: ToxicityModel.fit(
        df, df.selectExpr("doc_id", "0 AS toxic")
    ).score(df),
    "tokens": lambda df: load_tokenizer().round_trip(with_training_index(df)),
    "mixing": lambda df: plan_mix(df, build_ramp_schedules(df, [1])),
    "sharding": lambda df: assign_shards(df, 2, F.col("size"), F.col("text")),
    "passages": remove_repeated_passages,
    "quality": apply_quality_rules,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_columns_overwrite_input_columns(spark, name):
    documents = make_documents_df(spark, ["a b", None]).selectExpr(
        "*", "'http://a.org/' AS url", "'web' AS source", "2 AS size"
    )
    expected = OPERATORS[name](documents)
    clashing_columns = {
        column: F.array(F.lit("stale"))
        for column in expected.columns
        if column not in documents.columns
    }
    actual = OPERATORS[name](documents.withColumns(clashing_columns))
    assert (
        clashing_columns
        and sorted(actual.columns) == sorted(expected.columns)
        and collect_sorted(actual) == collect_sorted(expected)
    )
