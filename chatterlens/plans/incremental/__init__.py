"""Tables maintained by incremental loads.

A load consists of all rows for one or more load dates. Each ``merge_*`` function merges a load's
raw lines into a store; :func:`chatterlens.plans.incremental.loads.apply_load` ensures that each
load is applied exactly once.
"""
