from __future__ import annotations

from sendworth.llm.frames import _STEP_SETTINGS, stored


def test_stored_preserves_session_config(spark):
    session = spark.newSession()
    original_conf = {name: session.conf.get(name) for name in _STEP_SETTINGS}
    assert stored(session.range(5).repartition(2)).count() == 5
    assert (
        {name: session.conf.get(name) for name in _STEP_SETTINGS}
        == original_conf
        != _STEP_SETTINGS
    )
