"""Test that the forest audit scales by adding partitions rather than enlarging them."""

import re

import pytest

from lonepine.operators.forest.audit import audit_forests
from lonepine.session import ROWS_PER_TASK
from tests.support import physical_plan


@pytest.mark.parametrize("trees", [100, 300])
def test_partition_count_scales_with_node_count(spark, configure, trees):
    configure({ROWS_PER_TASK: "30"})
    # Synthetic trees with a root and two leaves; the first tree has inconsistent node sizes.
    nodes = spark.range(3 * trees).selectExpr(
        "chr(65 + id div 1000) as symbol",
        "int(id div 3) as tree_no",
        "id % 3 + 1 as node_no",
        "if(id % 3 = 0, 0.5d, null) as threshold",
        "if(id % 3 = 0 and id > 0, 2L, 1L) as node_size",
    )
    audit = audit_forests(nodes, ["symbol"])
    partition_counts = re.findall(
        r"hashpartitioning\(.*tree_no#\d+, (\d+)\)", physical_plan(audit)
    )
    assert partition_counts == [str(trees // 10)]
    assert audit.collect() == [("A", trees, 3 * trees, 2 * trees, 1, 1, False)]
