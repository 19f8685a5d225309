"""Helpers for Spark sessions, scoped settings and concurrent actions.

Jobs run on the session supplied by the caller and restore any settings they change.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_active_overrides: defaultdict[tuple[int, str], dict[object, str]] = defaultdict(dict)
_original_settings: dict[tuple[int, str], str | None] = {}


def build_session(
    app_name: str = "drawledger",
    master: str | None = None,
    enable_hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, catalog and current database, but its own temp views."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    if spark.catalog.currentDatabase() != session.catalog.currentDatabase():
        session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings within a ``with`` block.

    Multiple threads may override the same setting. The most recent active override takes
    precedence, and the original value is restored when the last context exits.
    """
    token = object()
    override_keys = {name: (id(spark), name) for name in settings}
    with _settings_lock:
        for name, key in override_keys.items():
            if not _active_overrides[key]:
                _original_settings[key] = spark.conf.get(name, None)
            spark.conf.set(name, settings[name])
            _active_overrides[key][token] = settings[name]
    try:
        yield
    finally:
        with _settings_lock:
            for name, key in override_keys.items():
                del _active_overrides[key][token]
                if _active_overrides[key]:
                    spark.conf.set(
                        name, next(reversed(_active_overrides[key].values()))
                    )
                else:
                    _restore_setting(spark, name, _original_settings.pop(key))


def cap_size_settings(spark: SparkSession, limits: Mapping[str, int]) -> dict[str, str]:
    """Return the session's size settings capped at ``limits`` bytes, keeping any lower values."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: str(min(parse_bytes(spark.conf.get(name)), limit))
        for name, limit in limits.items()
    }


def _restore_setting(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Actions inherit the caller's job group and scheduler pool. Errors propagate only after all
    actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
