from pathlib import Path

from marketlake.llm.components import connected_components
from marketlake.sources.files import new_scratch_path, scratch_scope
from tests.support import select_values_by_key, to_records


def test_long_chain_retains_only_last_two_iterations_in_scratch_space(spark):
    with scratch_scope(spark):
        roots = connected_components(
            spark.range(1, 8, 1, 1).selectExpr("id AS node", "id - 1 AS root")
        )
        [iterations_dir] = Path(
            new_scratch_path(spark, "probe").removeprefix("file:")
        ).parent.iterdir()
        remaining_dirs = {path.name for path in iterations_dir.iterdir()}
        assert len(remaining_dirs) == 2 and remaining_dirs.isdisjoint(
            {"pass-0", "pass-1"}
        )
        assert select_values_by_key(to_records(roots), "node", "root") == dict.fromkeys(
            range(1, 8), 0
        )
