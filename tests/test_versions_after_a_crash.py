"""A log entry that a crash left empty is no version, and the rerun replaces it."""

from pathlib import Path

import pytest
from parcelforge.sources.versions import ConcurrentRunError, VersionLog
from parcelforge.streaming.batches import publish_batch


def test_empty_entry_is_ignored_and_replaced(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    log.commit(0, "first")
    Path(tmp_path, "_log", f"{2:012d}").touch()
    assert log.latest() == (1, f"{tmp_path}/runs/first")
    written = []
    assert publish_batch(spark, str(tmp_path), 1, written.append)
    assert not publish_batch(spark, str(tmp_path), 1, written.append)
    assert len(written) == 1 and log.latest() == (2, written[0])
    with pytest.raises(ConcurrentRunError):
        log.commit(0, "late")
