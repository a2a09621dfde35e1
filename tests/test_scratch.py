"""Tests that spooled data is deleted when its context exits and other scratch data is preserved."""

from contextlib import suppress

import pytest

from tracklake.sources.folder import Folder
from tracklake.sources.scratch import materialize, spooled


@pytest.mark.parametrize("fails", [False, True])
def test_spooled_deletes_only_its_own_directory(spark, fails):
    materialized_df = materialize(spark.range(10))
    with suppress(InterruptedError), spooled(materialized_df) as spooled_df:
        scratch_root, spool_dir, _ = spooled_df.inputFiles()[0].rsplit("/", 2)
        assert spooled_df.count() == 10 and Folder(spark, scratch_root).exists(
            spool_dir
        )
        if fails:
            raise InterruptedError
    assert materialized_df.count() == 10 and not Folder(spark, scratch_root).exists(
        spool_dir
    )
