"""The recommended settings are settings this Spark knows."""

from __future__ import annotations

from logatlas.session import ANALYTICS_CONF


def test_every_setting_exists(spark):
    for key in ANALYTICS_CONF:
        assert spark.conf.get(key) is not None
