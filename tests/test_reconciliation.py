"""Reconciliation checks whose answer depends on surrogate keys, checked by their rule."""

from ledgerspark.jobs import reconciliation as jrec
from ledgerspark.jobs.common import aging_inputs, AS_OF
from ledgerspark.plans import receivables as rc


def test_unmatched_rows_are_keys_above_the_smaller_side(spark, sf0001):
    inputs = aging_inputs(spark, sf0001)
    n_new = rc.aging_rows(*inputs, as_of=AS_OF).count()
    n_old = rc.legacy_rows(*inputs, as_of=AS_OF).count()
    got = jrec.unmatched_rows(spark, sf0001).collect()
    keys = sorted((r.summary_key_new or r.summary_key_old) for r in got)
    assert keys == list(range(min(n_new, n_old) + 1, max(n_new, n_old) + 1))
    side_new = n_new > n_old
    assert all((r.summary_key_new is not None) == side_new for r in got)
    assert all((r.company_old is None) == side_new for r in got)
