import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from billfold.llm import chosen_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Return docs with null, blank and long texts, null and duplicate IDs, and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def branchings(spark, monkeypatch):
    """Return an accumulator that records (doc_id, node) for each Chosen Path node expansion."""
    expansions = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_children = chosen_path._children

    @F.udf("array<long>")
    def record_expansion(doc_id, node, children):
        expansions.add([(doc_id, node)])
        return children

    monkeypatch.setattr(
        chosen_path,
        "_children",
        lambda threshold: record_expansion(
            "doc_id", "node", original_children(threshold)
        ),
    )
    return expansions
