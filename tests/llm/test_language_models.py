import math
import zlib

import pyarrow as pa
import pytest

from poolbuy.llm import ppm
from tests.compare import get_physical_plan

END = 0xFF


def test_log_probabilities_use_one_shuffle_per_trie_level_and_no_joins(spark):
    plan = get_physical_plan(
        ppm._compute_log_probabilities(
            spark.range(9).selectExpr("id AS key", "id AS n", "id AS uses"), 3
        )
    )
    assert "Join" not in plan and plan.count("Exchange hashpartitioning(parent#") == 3
