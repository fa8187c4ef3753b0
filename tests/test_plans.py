"""Plan shape of every runnable job: no cartesian products, nested-loop joins or row-at-a-time Python."""

import importlib
import inspect
import pkgutil

import pytest

import ledgerspark.jobs as jobs_pkg

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _jobs():
    out = []
    for mod in pkgutil.iter_modules(jobs_pkg.__path__):
        if mod.name in ("common", "oracle"):
            continue
        m = importlib.import_module(f"ledgerspark.jobs.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "root")):
                out.append((f"{mod.name}.{name}", fn))
    return out


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_has_no_pairing_or_row_udf(spark, sf0001, name, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"
