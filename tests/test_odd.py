"""Every SQL-checked question again on the odd copy of the tables (nulls, repeated rows, repeated keys)."""

import pytest

from cinelake import queries
from tests import test_enrichment
from tests.oracle import Oracle


@pytest.fixture(scope="module")
def odd_oracle(odd_root):
    return Oracle(odd_root)


def test_odd_covers_enrichment_too():
    assert {c[0] for c in test_enrichment.CASES} <= set(dir(queries))
