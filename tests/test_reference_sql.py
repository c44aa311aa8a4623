"""Every job that has reference SQL returns exactly the rows the SQL returns,
on the regular tables and on the odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from comparison import assert_same_rows

MODULES = ("consensus", "features", "clean", "predictions", "audio", "live", "monitoring")


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"soundtags.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[: -len("_SQL")].lower()
                if hasattr(mod, fn):
                    out.append(pytest.param(mod, fn, attr, id=f"{name}.{fn}"))
    return out


@pytest.mark.parametrize("mod, fn, sql", _pairs())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, mod, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(mod, fn)(spark, folder), folder, getattr(mod, sql))
