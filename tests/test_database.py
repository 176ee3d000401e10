import pytest
from marketlake.schemas import PRICE_SNAPSHOTS
from marketlake.sources.database import (
    SETTINGS_PREFIX,
    Database,
    get_configured_database,
    trial_database,
)
from tests.support import assert_same_rows, at_hour, make_df


@pytest.fixture
def database(spark):
    with trial_database(spark) as embedded_db:
        yield embedded_db


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_insert, attempts = Database._insert, []

    def insert_some_rows_twice(self, table, df):
        attempts.append(df.count())
        if len(attempts) == 1:
            original_insert(self, table, df.filter("id <= 5"))
        original_insert(self, table, df)

    monkeypatch.setattr(Database, "_insert", insert_some_rows_twice)
    bars_df = make_df(spark, PRICE_SNAPSHOTS, [{}] * 40)
    database.publish(PRICE_SNAPSHOTS, bars_df, "id")
    assert len(attempts) > 1
    assert_same_rows(database.read(PRICE_SNAPSHOTS, "id"), bars_df)


def test_connection_uses_session_config_and_hides_secrets_in_repr(spark, configure):
    assert get_configured_database(spark) is None
    # The URL and password are dummy test values.
    configure(
        {
            f"{SETTINGS_PREFIX}url": "jdbc:postgresql://db.example/x",
            f"{SETTINGS_PREFIX}password": "made-up",
        }
    )
    database = get_configured_database(spark)
    assert (database.url, database.properties) == (
        "jdbc:postgresql://db.example/x",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
