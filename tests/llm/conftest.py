import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import uses_python_workers


@pytest.fixture
def only_spark_sql(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if any intermediate table needs a Python worker."""
    original_parquet = DataFrameWriter.parquet

    def checked_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not uses_python_workers(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_parquet)
