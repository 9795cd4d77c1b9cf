"""Tests comparing the corpus queries expressible in plain SQL with their reference SQL."""

import duckdb
import pytest

from starmart.llm import queries
from starmart.llm.__main__ import main
from tests.support import SQL_DEFINITIONS, assert_rows_equal, sample_dir


@pytest.mark.parametrize(
    ("query", "scale"),
    [
        (queries.archived_pages, "sf0.01"),
        (queries.nearest_embeddings, "sf0.1"),
        (queries.embedding_groups, "sf0.1"),
        (queries.document_groups, "sf0.01"),
    ],
)
def test_queries_match_reference_sql(spark, query, scale):
    data_dir = sample_dir(scale)
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(SQL_DEFINITIONS.statement(query.__name__))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_cli_writes_full_result(spark, tmp_path, capsys):
    main(["nearest_embeddings", sample_dir("sf0.01"), f"{tmp_path}/result"])
    assert "query_id" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 50
