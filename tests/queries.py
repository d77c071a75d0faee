"""Looks up a query's library function by name."""

from mortalis.plans import analytics, audits, builds, extraction, reports, storage_jobs, surveillance

MODULES = (extraction, audits, builds, reports, analytics, storage_jobs, surveillance)


def query(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)
