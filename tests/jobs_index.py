"""Find a job function of the library by its name."""

import importlib
import pkgutil

import ledgerspark.jobs as jobs_pkg


def find_job(name: str):
    for mod in pkgutil.iter_modules(jobs_pkg.__path__):
        m = importlib.import_module(f"ledgerspark.jobs.{mod.name}")
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
