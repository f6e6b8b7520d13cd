"""Reference SQL (DuckDB dialect) of every job that SQL can state, by job name.

Each job module keeps its reference query as an upper-case ``<JOB>_SQL``
constant beside the job; this module gathers them for the tests.
"""

from __future__ import annotations

from claimscope.plans import beneficiary, claims, distributions, evaluation, features, network, provider, review

_MODULES = [claims, beneficiary, provider, distributions, evaluation, network, features, review]
# Jobs whose function name differs from the name of their SQL constant.
_ALIASES = {"code_rollup": "CODE_ROLLUP_SQL", "code_numeric": "CODE_NUMERIC_SQL"}


def job(name: str):
    """The job function registered under ``name`` in its plan module."""
    target = {"code_rollup": "code_rollup_rows", "code_numeric": "code_numeric_rows"}.get(name, name)
    for m in _MODULES:
        fn = getattr(m, target, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL over views named like the input tables."""
    out: dict[str, str] = {}
    for m in _MODULES:
        for name, value in vars(m).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    for job, const in _ALIASES.items():
        out[job] = out.pop(const[: -len("_SQL")].lower())
    for helper in ("scores", "bene_ages", "stacked_claims", "benes", "inpatient"):
        out.pop(helper, None)
    return out
