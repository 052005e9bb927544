import pytest

from panelcast.llm.staging import ScratchDirectory
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Nulls, empty and very long texts, duplicate IDs and rows, and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def plans_behind(monkeypatch):
    """Return a function that renders the physical plans of all staged DataFrames and a result."""
    original_stage = ScratchDirectory.stage
    staged_dfs = []

    def spy_stage(self, df):
        staged_dfs.append(df)
        return original_stage(self, df)

    monkeypatch.setattr(ScratchDirectory, "stage", spy_stage)
    return lambda result: "\n".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*staged_dfs, result]
    )
