"""Session settings that jobs change while they run."""

from __future__ import annotations

import pytest

from shelfwise.session import BROADCAST_CONF as LIMIT
from shelfwise.session import small_broadcasts


def test_tables_over_the_limit_are_shuffled(spark, capsys):
    def broadcasts():
        """Whether a join whose smaller side takes 800 kB broadcasts it."""
        spark.range(1_000_000).join(spark.range(100_000), "id").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    before = spark.conf.get(LIMIT)
    assert broadcasts()
    with small_broadcasts(spark, 500_000):
        assert not broadcasts()
    with small_broadcasts(spark, 1_000_000):
        assert broadcasts()
    assert spark.conf.get(LIMIT) == before


@pytest.mark.parametrize("own", ["-1", "1000"])
def test_a_lower_limit_of_the_session_stays(spark, own):
    before = spark.conf.get(LIMIT)
    spark.conf.set(LIMIT, own)
    try:
        with small_broadcasts(spark):
            assert spark.conf.get(LIMIT) == own
    finally:
        spark.conf.set(LIMIT, before)


def test_the_site_replay_broadcasts_small_tables_only(spark, monkeypatch):
    from shelfwise.plans import site

    seen = []

    def replay(*tables):
        seen.append(int(spark.conf.get(LIMIT)))
        raise InterruptedError

    monkeypatch.setattr(site, "replay_site", replay)
    for name in ("read_manifest", "scan_table", "source_fingerprint"):
        monkeypatch.setattr(site, name, lambda *_: None)
    with pytest.raises(InterruptedError):
        site.run_replay_site_log(spark, "no-such-folder")
    assert seen == [1 << 20]
