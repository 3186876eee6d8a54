"""Helpers for reading the sample tables without Spark."""

import duckdb
import pyarrow.parquet as pq


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def read_document_rows(data_dir):
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def query_documents(data_dir, sql):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return conn.execute(sql).fetchall()
