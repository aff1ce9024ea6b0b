"""keymend: audit and safely repair tables whose two keys should map one-to-one.

A mapping table holds rows ``(id, uuid, name, ...)`` that should pair each
account uuid with exactly one player name and back.  keymend finds the rows
that break this (duplicates, conflicting keys, dangling names, case drift),
reconciles the affected keys with an authority, predicts which rows a repair
deletes, and publishes a repaired table only when the actual deletions match
the prediction and both keys are unique.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so the work is planned by Catalyst and
runs wherever the session runs.

Layout:

* :mod:`keymend.functions` - key folding, uuid forms, white space, schemas.
* :mod:`keymend.sources` - table scans, reports, stage reuse, catalog swaps,
  the lookup log.
* :mod:`keymend.operators` - audits, authority reconciliation, repair rules,
  graph clusters and sketches.
* :mod:`keymend.plans` - end-to-end jobs (precheck, migrate, restore) and
  the per-table entry points in :mod:`keymend.plans.reports`.
* :mod:`keymend.streaming` - incremental versions for tables that keep
  receiving rows.
"""

__version__ = "0.1.0"
