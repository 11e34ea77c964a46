"""Each of the sixteen models equals its plain-SQL statement on real and odd data."""

import pytest

from marketstar.plans.statements import statement
from marketstar.plans.star import MODEL_ORDER, StarSchema
from tests.conftest import assert_same_rows, data_dir, duck_for

MODELS = [name for name, _ in MODEL_ORDER]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star_and_duck(request, spark):
    folder = data_dir(request.param)
    return StarSchema.from_parquet(spark, folder), duck_for(folder)


@pytest.mark.parametrize("model", MODELS)
def test_model_matches_sql(star_and_duck, model):
    star, duck = star_and_duck
    df = star.model(model)
    expected = duck.sql(statement(model))
    assert df.columns == expected.columns
    assert_same_rows(df, expected)
