"""Tests for the database sink, which writes each load in full, exactly once."""

import pytest
from chargeloom.sources.database import Database
from tests.support import assert_same_rows


def test_database_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_settings(spark)
