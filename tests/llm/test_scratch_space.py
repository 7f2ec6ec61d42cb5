"""Test that text operators clean up intermediate tables in the shared scratch folder."""

from pathlib import Path
from urllib.parse import urlparse

from pitwall.llm.corpus import apply_steps, materialise
from pitwall.scratch import get_shared_folder
from tests.support import rows


def tables(spark):
    return set(Path(urlparse(get_shared_folder(spark)).path).rglob("_SUCCESS"))


def test_apply_steps_retains_only_final_table(spark):
    def double_ids(df):
        return materialise(df).selectExpr("2 * id AS id")

    tables_before = tables(spark)
    result_df = apply_steps(spark.range(3), double_ids, double_ids, double_ids)
    assert rows(result_df) == [(0,), (8,), (16,)]
    assert len(tables(spark) ^ tables_before) == 1
