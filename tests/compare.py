"""Compare Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtrust.queries import expected
from airtrust.sources.inputs import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_expected_rows(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expected.build_sql_statement(name)).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, then by the float columns at reduced precision."""
    exact_keys, float_keys = [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            float_keys.append(pc.cast(column, pa.float32(), safe=False))
        elif pa.types.is_list(column.type):
            exact_keys.append(pc.binary_join(column.cast(pa.list_(pa.string())), "\0"))
        else:
            exact_keys.append(column)
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(exact_keys + float_keys)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, reference: pa.Table) -> None:
    assert (
        actual.column_names == reference.column_names
    ), f"{actual.column_names} instead of {reference.column_names}"
    assert len(actual) == len(
        reference
    ), f"{len(actual)} rows instead of {len(reference)}"
    actual = _sort_for_comparison(actual)
    reference = _sort_for_comparison(reference)
    for name in actual.column_names:
        actual_col, reference_col = actual[name], reference[name].cast(
            actual[name].type
        )
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                reference_col.to_numpy(),
                rtol=1e-7,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == reference_col.is_null().to_numpy()
            )
        elif actual_col.equals(reference_col):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), reference_col.to_pylist()
                    )
                ]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, first "
                f"{actual.slice(first_mismatch, 1).to_pylist()} instead of {reference.slice(first_mismatch, 1).to_pylist()}"
            )
