"""Reports for data stewards, auditors and operations. Each takes DataFrames and returns one.

Arguments are named after the layer they expect, which may be computed or read from a store:

* ``landed``: raw records as received, with ``batch_at``;
* ``validated``: every landed record, with its validation result;
* ``log``: validated records excluding resent duplicates, like the stored ``validated`` table;
* ``clean`` and ``dimension``: one row per provider;
* ``history``: SCD Type 2 versions, each with a ``version_id`` or a pipeline-written ``scd_id``.

``stored.report`` runs a report by name against a store's tables.

Some window partitions hold one row per batch, run, month or source system. Their size scales with
elapsed time and the number of feeds, not with the number of records.
"""
