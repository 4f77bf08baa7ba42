"""Test ingestion of files and database tables into the raw layer. The malformed records are synthetic."""

import uuid

import pytest
from starmart.frames import local_frame
from starmart.quality.copies import compare_contents
from starmart.sources.files import FileTable
from tests.support import parse_instant, collect_sorted_rows


def make_parquet_source(df, folder, name, **table_options):
    path = str(folder / uuid.uuid4().hex)
    df.write.parquet(path)
    return FileTable(name=name, path=path, **table_options)


@pytest.mark.parametrize(
    ("copy", "same"),
    [
        ([(2, 2), (1, None), (1, None)], True),
        ([(1, None), (2, 2), (2, 2)], False),
        ([(None, 1), (1, None), (2, 2)], False),
    ],
)
def test_table_contents_are_compared_as_multisets(spark, copy, same):
    source, copy = (
        local_frame(spark, rows, "a int, b int")
        for rows in ([(1, None), (1, None), (2, 2)], copy)
    )
    assert collect_sorted_rows(compare_contents(source, copy)) == [(3, 3, same)]
