"""Test scratch tables and their shared shuffle cleanup session config."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.helpers import rows
from tillcast.llm.scratch import _SHUFFLE_CLEANUP_CONF, scratch_tables


def test_closing_one_context_preserves_config_and_tables_of_overlapping_context(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(scratch_tables(spark))
        table = second.enter_context(scratch_tables(spark))(spark.range(2))
        first.close()
        assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true" and rows(table) == [
            (0,),
            (1,),
        ]
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"


def test_failed_job_deletes_tables_and_restores_config(spark):
    with pytest.raises(InterruptedError), scratch_tables(spark) as store:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in store(spark.range(2)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
        raise InterruptedError
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false" and not any(
        path.exists() for path in files
    )
