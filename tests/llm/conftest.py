from __future__ import annotations

import pytest

from follownet.llm.tables import let_workers_import


@pytest.fixture(autouse=True)
def importing_workers(spark):
    let_workers_import(spark)
