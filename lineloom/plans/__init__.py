"""Per-plan catalogs, operation graphs and column lineage.

Every function takes a DataFrame of typed plans (one row per plan id, see
``lineloom.sources.plan_documents``) and returns a DataFrame keyed by ``plan_id``. Ids of
attributes, expressions and operations only mean something inside their plan, so every
join here includes ``plan_id``.
"""
