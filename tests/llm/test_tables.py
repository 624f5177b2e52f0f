from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tests.llm.support import sort_rows, table
from tests.support import setting
from tillflow.llm.tables import interim, with_row_index


def test_row_index_is_contiguous_across_partitions_with_ties_and_null_groups(spark):
    rows = [
        (group, value) for group in (None, 1, 2) for value in [7] * 40 + list(range(20))
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = with_row_index(
            table(spark, "g int, v int", rows, ["rows", "first"]),
            [F.desc("v")],
            "n",
            ["g"],
        )
    sorted_values = sorted([7] * 40 + list(range(20)), reverse=True)
    expected = [
        (group, value, row_index)
        for group in (None, 1, 2)
        for row_index, value in enumerate(sorted_values)
    ]
    assert sort_rows(result_df.select("g", "v", "n").collect()) == sort_rows(expected)


def test_interim_table_is_deleted_on_context_exit(spark):
    with interim(spark.range(3)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
