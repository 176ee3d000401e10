"""Check that every job with reference SQL matches DuckDB on sample, dirty and empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake.catalog import get_jobs
from marketlake.schemas import INPUT_TABLES, LANDED_TABLES
from tests.support import (
    Workspace,
    assert_same_rows,
    to_records,
    run_sql,
    get_reference_sql,
)

JOBS_WITH_SQL = {
    name: job for name, job in get_jobs().items() if get_reference_sql(job)
}


def damaged(table, rows):
    """Shuffle the rows, null out about a sixth of the optional values, and add duplicates to landed tables."""
    rng = np.random.default_rng(0)
    indices = np.arange(rows.num_rows)
    # Redelivered rows are exact duplicates, so they share the null mask of the original row.
    mask_indices = (
        np.unique(rows[0], return_inverse=True)[1]
        if table in LANDED_TABLES
        else indices
    )

    def inject_nulls(column):
        return column.take(
            pa.array(indices, mask=rng.random(len(indices))[mask_indices] < 1 / 6)
        )

    rows = pa.table(
        {
            name: rows[name] if name in table.required else inject_nulls(rows[name])
            for name in table.columns
        }
    )
    duplicate_indices = rng.choice(
        indices, len(indices) if table in LANDED_TABLES else 0
    )
    return rows.take(rng.permutation(np.concatenate([indices, duplicate_indices])))


@pytest.fixture(scope="module", params=["sample", "damaged", "empty"])
def tables(request, spark, data_dir, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    workspace = Workspace(spark, tmp_path_factory.mktemp(request.param))
    for table in INPUT_TABLES if request.param == "damaged" else ():
        workspace.add(
            table,
            damaged(
                table, pq.read_table(data_root / "sf0.001" / f"{table.name}.parquet")
            ),
        )
    return workspace.data_dir


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per selected job. Jobs run concurrently because they are mostly idle on small tables."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job: to_records(job(spark, tables)), JOBS_WITH_SQL[name]
        )
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, tables, data_dir, name):
    expected = run_sql(tables, get_reference_sql(JOBS_WITH_SQL[name]))
    assert expected or tables != data_dir
    assert_same_rows(results[name].result(), expected)
