"""Test that text jobs return one row per document on edge-case input and match any reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import support
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from wardway import cli, statements
from wardway.llm import jobs
from wardway.llm.corpus import TABLES

JOBS = {
    name: job
    for name, job in cli.discover_jobs(jobs).items()
    if job is not jobs.whitened_embeddings
}
# The operators' output and intermediate column names, plus two names that require quoting.
CONFLICTING_COLUMNS = (
    "band block count curve_index documents held_out ids keep_bitmap kept key lang_pred n_dropped"
    " n_tokens part position quality score secrets SHARD size slot text_hash toxic a.b a`b"
).split()


def write_tables(output_dir, **tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CONFLICTING_COLUMNS:
            if column not in schema.names:
                table = table.append_column(column, pa.repeat("mine", len(rows)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_nulls_duplicates_and_conflicting_columns(spark, tmp_path, name):
    docs = [(n, random_text(n, 40), "xx", "web", 200) for n in range(12)]
    docs += [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 100)]
    docs += [docs[0], (None, *docs[1][1:]), (None,) * 5, (-(2**63), None, "yy", "", -1)]
    labels = [(n, n % 2, n % 3 % 2) for n in range(12)]
    labels += [(0, 1, 1), (100, 0, 1), (101, None, None), (None, 1, 1), (999, 1, 0)]
    benchmark = [
        (1, random_text(3, 20)),
        (1, random_text(3, 20)),
        (None, random_text(4, 20)),
        (2, None),
        (3, ""),
    ]
    data_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark
    )
    actual_ids = [row[:1] for row in support.collect_rows(JOBS[name](spark, data_dir))]
    support.assert_same_rows(actual_ids, [row[:1] for row in docs])


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in statements.available()]
)
def test_job_matches_reference_sql(spark, sample, tmp_path, name):
    edge_case_rows = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 10, 1)]
    data_dir = write_tables(
        tmp_path, documents=[*corpora.read_sample_texts(sample), *edge_case_rows]
    )
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    support.assert_matches_sql(
        JOBS[name](spark, data_dir), connection, statements.load(name)
    )
