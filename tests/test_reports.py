"""Every report and data check with an exact answer equals its plain-SQL statement."""

import pytest

from marketstar import jobs
from marketstar.plans import statements
from marketstar.plans.star import MODEL_ORDER
from tests.conftest import assert_same_rows, data_dir, duck_for

MODELS = {name for name, _ in MODEL_ORDER}
REPORTS = [name for name in statements.available() if name not in MODELS and hasattr(jobs, name)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_and_duck(request):
    folder = data_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, folder_and_duck, name):
    folder, duck = folder_and_duck
    df = getattr(jobs, name)(spark, folder)
    expected = duck.sql(statements.statement(name))
    assert df.columns == expected.columns
    assert_same_rows(df, expected)
