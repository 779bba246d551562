"""Plan against reality: queries equal their reference SQL."""

from __future__ import annotations

import pytest

from bagtrail.plans import reconciliation
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["load_reconciliation", "carousel_delivery_times", "connection_time_risk", "scan_read_rates"])
def test_query_equals_reference_sql(spark, tables_dir, name):
    found = getattr(reconciliation, name)(spark, tables_dir)
    assert found.count() > 0
    assert_same_rows(found, duck(tables_dir), getattr(reconciliation, f"{name.upper()}_SQL"))
