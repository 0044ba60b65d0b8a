"""DataFrame-to-DataFrame transformations.

Argument naming conventions:

``log``         raw query log rows, one per job and extract batch
``jobs``        the latest row for each job (``unify.current_jobs``); templates already added by
                ``statements.with_templates`` are not recomputed
``statements``  one row per default dataset and template (``statements.summarise_statements``), with
                catalog findings if the operator needs them (``statements.resolve_against_catalog``)
``listings``    one row per table and catalog snapshot (``unify.normalise_table_listings``)
``tables``      the listings from the latest snapshot
``catalog``     those tables with their columns (``unify.unified_catalog``)
"""
