"""Every report against its reference SQL, on the dirty copy of the tables."""

import pytest

from hirescope.plans import queries
from hirescope.plans import reference_sql as sql
from tests.support import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    return folder, duck(folder)


def test_flagship_on_small_scale(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(queries.postings_by_job(spark, folder), duck(folder), sql.POSTINGS_BY_JOB_SQL)
