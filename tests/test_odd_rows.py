"""Every job with a SQL statement, on the small tables full of odd rows.

The ``odd`` folder beside the scale factors holds nulls, repeated rows,
repeated keys, dirty members and broken messages.
"""

import os

import pytest

from spendflow.plans import analysis, archive, measures, messages, report, segments, shoppers, spend, streaming, warehouse
from spendflow.plans import reference_sql_names
from tests.compare import assert_matches_sql
from tests.conftest import data_root

MODULES = [spend, report, messages, measures, archive, streaming, segments, analysis, shoppers, warehouse]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", reference_sql_names())
def test_odd_rows_match_sql(spark, odd, name):
    assert_matches_sql(job(name)(spark, odd), odd, name)
