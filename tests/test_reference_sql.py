"""Every query with a reference SQL statement matches it on the small and the odd tables."""

import os

import pytest

from lanewise import jobs
from lanewise.reference_sql import all_reference_sql
from tests.compare import compare_with_sql

SQL = all_reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    compare_with_sql(df, data_dir, SQL[name])
