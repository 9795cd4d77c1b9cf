"""Tests that a materialized star schema can be published without recomputation."""

from starmart.plans.publishing import built_star
from starmart.sources.warehouse import Warehouse
from starmart.star.schemas import STAR_TABLES
from tests.support import assert_rows_equal, run_sql_definition, measure_shuffle_bytes


def test_publishing_materialized_star_does_not_shuffle(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, "built_once", str(tmp_path))
    with built_star(spark, odd_dir) as star:
        assert measure_shuffle_bytes(spark, lambda: warehouse.publish(star)) == 0
    for name in STAR_TABLES:
        assert_rows_equal(warehouse.read(name), run_sql_definition(name, odd_dir))
