"""Names given out do not depend on how the rows are partitioned."""

import pytest

from scanfiler import jobs
from tests.helpers import rows_of_spark


@pytest.mark.parametrize("name", ["resolve_collisions", "plan_renames"])
def test_same_result_under_other_partitioning(spark, medium, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        eight = rows_of_spark(getattr(jobs, name)(spark, medium))
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of_spark(getattr(jobs, name)(spark, medium))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert eight == three and eight
