"""Check that scratch data is cleaned up once it is no longer needed."""

from shoplake.operators.graph import connected_components
from shoplake.scratch import scratch_scope
from tests.support import rows_of


def test_iteration_keeps_only_final_result_and_scope_exit_removes_it(spark, tmp_path):
    # Allow this session to set its own checkpoint directory.
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope():
        components_df = connected_components(
            spark.range(40).selectExpr("id AS a", "id + 1 AS b")
        )
        assert rows_of(components_df) == [(node, 0) for node in range(1, 41)]
        assert len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())
